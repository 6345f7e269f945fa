"""Words of whole texts as flat NumPy arrays, for use inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

U64 = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 20  # bytes hashed at once, which bounds the arrays of a very long text
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Word hashes of many documents; document i owns hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _PIECE + 4096), base, U64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * _PIECE:
            _powers[base] = have
    return have[:n]


def _piece_hashes(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one piece, which begins and ends between words."""
    edge = np.diff(np.concatenate(([True], _BLANK[b], [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.concatenate((np.zeros(1, U64), np.cumsum((b.astype(U64) + U64(1)) * _power(_BASE, len(b)))))
    return start, mix((sums[end] - sums[start]) * _power(_INVERSE, len(b) + 1)[start])


def word_hashes(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Hashes of all words of all texts; a null text has none. fold_case lower-cases A-Z."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
    joined = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    del parts
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, U64)], 0
    while at < len(joined):
        stop = min(at + _PIECE, len(joined))
        while stop < len(joined) and not (blank := _BLANK[joined[stop : stop + 4096]]).any():
            stop = min(stop + 4096, len(joined))
        if stop < len(joined):
            stop += int(blank.argmax())
        piece = joined[at:stop]
        s, h = _piece_hashes(_LOWER[piece] if fold_case else piece)
        starts.append(s + at)
        hashes.append(h)
        at = stop
    first = np.searchsorted(np.concatenate(starts), np.concatenate(([0], ends)))
    return Words(np.concatenate(hashes), first.astype(np.int64))


def gram_hashes(words: Words, k: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of k consecutive words from every position, and which positions have k words
    of one document after them."""
    n = len(words.hashes)
    last = np.repeat(words.first[1:], words.counts) - k
    fits = np.arange(n) <= last
    if n < k:
        return np.zeros(n, U64), fits
    rolled = np.full(n - k + 1, seed, U64)
    for j in range(k):
        rolled = rolled * U64(_BASE ^ (seed << 17)) + words.hashes[j : n - k + 1 + j]
    return np.concatenate((mix(rolled), np.zeros(k - 1, U64))), fits


@pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of words of a text; 0 for null."""
    return texts.map(lambda t: len(t.encode().split()) if t else 0).astype("int64")
