"""Byte-pair encoding of texts by a trie of words, and decoding.

For any word, the encoding of each of its prefixes ends in one token, and that token follows
from the tokens of shorter prefixes: it is the one vocabulary entry that ends the prefix and
that BPE keeps apart from the last token before it. Distinct words are put into a trie in
sorted order, which visits it depth first, and every node keeps the last token of its prefix.
Words that share a prefix so share the work. Only the path from the root to the current word is
kept, with the encoding of each of its prefixes.

Defined results: null and empty texts have no tokens and decode to the empty text. Strings
of special tokens in a text become those tokens. Decoding replaces bytes that are not UTF-8
by U+FFFD and skips ids outside the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exposure_engine.llm.pieces import MOST_TEXT, PieceEncoder, packed
from exposure_engine.llm.worker import kept

MOST_PAIRS = 500_000
MOST_PIECES = 150_000
MOST_WORDS = 400_000
MOST_SHARED = 600_000  # pieces, and words, that a worker remembers from task to task


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the other bytes take code points from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTrie:
    """Encodes words written in byte symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self._ranks = {pair: i for i, pair in enumerate(merges)}
        self._parts: dict[str, tuple[str, str]] = {}
        for left, right in merges:
            self._parts.setdefault(left + right, (left, right))
        self._whole = {t: packed([i]) for t, i in vocabulary.items() if self._merge(t) == [t]}
        longest = max(map(len, vocabulary))
        self._tries = sorted(range(1, longest + 1), key=lambda n: (n == 1) * 4.5 or n)  # likely token lengths first
        self._sides: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def _merge(self, word: str) -> list[str]:
        """Plain BPE: merge the best-ranked neighbours until none has a rank."""
        parts = list(word)
        while len(parts) > 1:
            rank, i = min((self._ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _side(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at a token's left (0) or right (1) end while it is being merged, each
        with the rank of the merge that ends it."""
        known = self._sides.get((token, side))
        if known is None:
            piece, until = token, float("inf")
            known = self._sides[token, side] = [(piece, until)]
            while piece in self._parts:
                parts = self._parts[piece]
                piece, until = parts[side], self._ranks[parts]
                known.append((piece, until))
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether BPE of both tokens' text gives these two tokens: no piece at the end of the
        left one ever merges with a piece at the start of the right one. Of equal merges the
        leftmost comes first."""
        ranks = self._ranks
        return not any(
            (rank := ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._side(left, 1)
            for b, b_until in self._side(right, 0)
        )

    def forget(self) -> None:
        self._apart.clear()

    def encode_all(self, words: list[str]) -> dict[str, bytes]:
        """Packed token ids of distinct words."""
        out, whole, tries, apart = {}, self._whole, self._tries, self._apart
        if len(apart) > MOST_PAIRS:
            apart.clear()
        last, spelled, before = [""], [b""], ""  # last token and encoding of each prefix of the word before
        for word in sorted(words):
            end = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                end += 1
            del last[end + 1 :], spelled[end + 1 :]
            for end in range(end + 1, len(word) + 1):
                for n in tries:
                    if n > end:
                        continue
                    token = word[end - n : end]
                    ids = whole.get(token)
                    if ids is not None:
                        if n == end:
                            break
                        pair = (last[end - n], token)
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self._stay_apart(*pair)
                        if fits:
                            break
                else:
                    raise ValueError(f"the vocabulary does not cover {word!r}")
                last.append(token)
                spelled.append(spelled[end - n] + ids)
            out[word] = spelled[-1]
            before = word
        return out


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE definition (the text of its JSON file).

    At most so many pieces and words are remembered.
    """

    def __init__(self, definition: str, pieces: int = MOST_PIECES, words: int = MOST_WORDS) -> None:
        parts = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        self._trie = WordTrie(parts["model"]["vocab"], merges)
        self._words = Tokenizer.from_str(definition).pre_tokenizer  # cuts a text into words, in byte symbols
        self._special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        symbols = byte_symbols()
        self._space = next(c for c, b in symbols.items() if b == 32)
        known = {i: bytes(symbols[c] for c in t) for t, i in parts["model"]["vocab"].items() if all(c in symbols for c in t)}
        known |= {i: t.encode() for t, i in self._special.items()}
        tokens = [known.get(i, b"") for i in range(max(known) + 2)]  # the last one stands for unknown ids
        self._spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._ids: dict[str, bytes] = {}  # of words met lately; pieces differ in punctuation, but share words
        self._most_words = words
        self._pieces = PieceEncoder(self._encode_pieces, pieces)

    def _cut_words(self, texts: list[str], spaced: bool) -> list[list[str | int]]:
        """The words of every text, and the ids of special tokens between them."""
        if spaced and not (self._cut and self._cut.search(joined := "".join(texts))):
            words = [w for w, _ in self._words.pre_tokenize_str(joined)]
            starts = [i for i, w in enumerate(words) if w[0] == self._space]
            return [words[a:b] for a, b in zip(starts, [*starts[1:], len(words)])]
        cut: list[list[str | int]] = []
        for text in texts:
            words = []
            for part in self._cut.split(text) if self._cut else [text]:
                if part in self._special:
                    words.append(self._special[part])
                elif part:
                    words += [w for w, _ in self._words.pre_tokenize_str(part)]
            cut.append(words)
        return cut

    def _encode_pieces(self, texts: list[str], spaced: bool) -> list[bytes]:
        cut = self._cut_words(texts, spaced)
        words = {w for words in cut for w in words if isinstance(w, str)}
        new = words - self._ids.keys()
        if len(self._ids) + len(new) > self._most_words:
            self._ids = {w: self._ids[w] for w in words - new}
        self._ids.update(self._trie.encode_all(list(new)))
        ids = self._ids
        return [b"".join([ids[w] if isinstance(w, str) else packed([w]) for w in words]) for words in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, as unsigned 32-bit little-endian integers."""
        return self._pieces.encode(texts)

    def forget(self) -> None:
        """Free what encoding has remembered."""
        self._pieces.forget()
        self._trie.forget()
        self._ids = {}

    def decode(self, ids: bytes) -> str:
        i = np.minimum(np.frombuffer(ids, "<u4"), len(self._starts) - 1)
        lengths = self._lengths[i]
        before = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(self._starts[i] - before, lengths)
        return self._spelled[at].tobytes().decode("utf-8", "replace")


def _codec(file: str, pieces: int = MOST_PIECES, words: int = MOST_WORDS) -> BytePairCodec:
    """The codec of a file sent to the executors."""

    def make() -> BytePairCodec:
        with open(SparkFiles.get(file), encoding="utf-8") as f:
            return BytePairCodec(f.read(), pieces, words)

    return kept(("codec", file, pieces, words), make)


def sent_file(df: DataFrame, path: str) -> str:
    """Send a small local file of the driver to all executors; returns the name it has there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(documents: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`documents` with the binary column `ids` in place of `text`: packed token ids.

    definition: path of the BPE's JSON file on the driver.
    """
    return _with_text_as(documents, definition, text, ids, "binary", lambda codec, texts: codec.encode([t or "" for t in texts]))


def decode_ids(encoded: DataFrame, definition: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """`encoded` with the string column `text` in place of packed ids; null ids decode to the empty text."""
    return _with_text_as(encoded, definition, ids, text, "string", lambda codec, rows: [codec.decode(r or b"") for r in rows])


def _with_text_as(df: DataFrame, definition: str, old: str, new: str, kind: str, convert) -> DataFrame:
    file = sent_file(df, definition)
    rest = [c for c in df.columns if c not in (old, new)]
    picked = df.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{old}`"))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(file)
        for b in batches:
            for part in slices(b, len(rest)):
                made = pa.array(convert(codec, part.column(len(rest)).to_pylist()), pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], [*rest, new])
        codec.forget()  # the worker process goes on to other tasks

    schema = picked.select(*(F.col(f"`{c}`") for c in rest), F.lit(None).cast(kind).alias(new)).schema
    return picked.mapInArrow(of_task, schema)


def slices(batch: pa.RecordBatch, column: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `most` bytes in one column, so that long texts don't add up."""
    rows = max(1, int(batch.num_rows * most / max(1, batch.column(column).nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def gathered(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """All rows of the batches in batches with about `most` bytes in one column."""
    held, size = [], 0
    for b in batches:
        for part in slices(b, column, most):
            held.append(part)
            size += part.column(column).nbytes
            if size >= most:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def encoding_digests(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_tokens, and SHA-256 of its packed ids and of the text they decode to.

    Tasks of one worker process share what they remember of words, which is bounded.
    """
    file = sent_file(documents, definition)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(file, MOST_SHARED, MOST_SHARED)
        for part in gathered(batches, 1, MOST_TEXT):
            ids = codec.encode([t or "" for t in part.column(1).to_pylist()])
            digests = [hashlib.sha256(i).hexdigest() for i in ids], [hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids]
            yield pa.record_batch([part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), *map(pa.array, digests)], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = documents.select(key, F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")).schema
    return documents.select(key, text).mapInArrow(of_task, schema)
