"""Encode texts piece by piece, so that a piece seen before costs one lookup.

Byte-level BPE never merges across a space that a visible character follows, so a text cut
before such spaces has the token ids of its pieces, one after another. Texts where a cut
would fall inside a run of white space are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_TEXT = 1 << 23  # so many characters are cut into pieces at once


class PieceEncoder:
    """Packed token ids of texts, little-endian and of type `kind`.

    encode: takes a list of texts, and whether each of them has one space, at its start, and
    a visible character after it; returns the packed ids of each. At most `keep` pieces are
    remembered.
    """

    def __init__(self, encode: Callable[[list[str], bool], list[bytes]], keep: int = 150_000, kind: str | np.dtype = "<u4") -> None:
        self._encode, self._keep, self._kind = encode, keep, np.dtype(kind)
        self._known: dict[str, bytes | None] = {}  # pieces that follow a space, without it

    def _learned(self, pieces: list[str]) -> list[bytes | None]:
        """Packed ids of distinct pieces; None for an empty piece or one that starts with white space."""
        found = [self._known.get(p, b"") for p in pieces]
        new = [p for p, ids in zip(pieces, found) if ids == b""]
        if not new:
            return found
        if len(self._known) + len(new) > self._keep:
            self._known = {p: ids for p, ids in zip(pieces, found) if ids != b""}
        plain = [p for p in new if p and not p[0].isspace()]
        if len(plain) < len(new):
            self._known.update(dict.fromkeys(new))
        for at in range(0, len(plain), 20_000):
            group = plain[at : at + 20_000]
            self._known.update(zip(group, self._encode([" " + p for p in group], True)))
        return [self._known[p] if ids == b"" else ids for p, ids in zip(pieces, found)]

    def forget(self) -> None:
        self._known = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and size < MOST_TEXT:
                size += len(texts[end])
                end += 1
            out += self._encode_cut(texts[at:end])
            at = end
        return out

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        firsts, pieces = cut.offsets.to_numpy()[:-1], cut.values
        follows = np.ones(len(pieces), bool)  # a text's first piece follows no space
        follows[firsts] = False
        coded = pieces.filter(pa.array(follows)).dictionary_encode()
        known = self._learned(coded.dictionary.to_pylist())
        table = [ids or b"" for ids in known] + self._encode(pieces.take(pa.array(firsts)).to_pylist(), False)
        entry = np.empty(len(pieces), np.int32)  # of each piece in the table
        entry[follows], entry[firsts] = coded.indices.to_numpy(), np.arange(len(known), len(table))

        lengths = np.fromiter(map(len, table), np.int64, len(table)) // self._kind.itemsize
        starts, counts = np.cumsum(lengths) - lengths, lengths[entry]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(table), self._kind)[np.repeat(starts[entry] - ends + counts, counts) + np.arange(ends[-1])].tobytes()
        bounds = (self._kind.itemsize * np.append(ends[firsts] - counts[firsts], ends[-1])).tolist()
        uncut = np.logical_or.reduceat(np.array([i is None for i in known] + [False] * len(texts))[entry], firsts).tolist()
        return [self._encode([t], False)[0] if whole else ids[a:b] for t, whole, a, b in zip(texts, uncut, bounds, bounds[1:])]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
