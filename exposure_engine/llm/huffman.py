"""Token ids of a corpus in a compact binary form: canonical Huffman codes in checkpointed blocks.

One code table serves the whole corpus. It follows from global id counts, and code lengths alone
define it. No code is longer than LONGEST bits, or than what numbering all used ids
takes, if that is more. A block holds the ids of consecutive
documents as one bit stream, with the bit offset of every STRIDE-th id. Blocks decode without
each other, and the stretches between a block's checkpoints decode side by side by table.

Files are Parquet with one row per block: first (ids before the block), keys and counts of
its documents, bits, offsets. `code_lengths` is a small table beside them.

Defined results: a document without ids has a count of 0; null keys come first; rows that
repeat a key keep separate entries.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from exposure_engine.llm.bpe import byte_symbols, gathered, sent_file, slices
from exposure_engine.llm.pieces import MOST_TEXT, PieceEncoder
from exposure_engine.llm.staging import stored, storing
from exposure_engine.llm.worker import kept, release

LONGEST = 16
MOST_BITS = 25  # what a 32-bit window holds from any bit of its first byte on
STRIDE = 128
BLOCK_IDS = 1 << 18
SPANS = 1000
MOST_PIECES = 1_000_000
BLOCK = "first long, keys array<long>, counts array<long>, bits binary, offsets binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Length of each id's code, 0 for ids that don't occur; the best ones up to `longest` bits,
    or as many as so many ids need.

    Package-merge: in each of `longest` rounds, pairs of the cheapest packages join the ids
    again; an id's length is how often it is in the first 2n - 2 packages of the last round.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, len(used).bit_length())
    if longest > MOST_BITS:
        raise ValueError(f"{len(used)} different ids need codes of more than {MOST_BITS} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    own = [(int(counts[i]), n) for n, i in enumerate(order)]  # n < 0 marks a package
    levels, packages = [], []
    for _ in range(longest):
        merged = list(heapq.merge(own, packages, key=lambda x: x[0]))
        levels.append(merged)
        packages = [(merged[i][0] + merged[i + 1][0], -1) for i in range(0, len(merged) - 1, 2)]
    take, times = 2 * len(order) - 2, np.zeros(len(order) + 1, np.int64)
    for merged in reversed(levels):
        ids = [n for _, n in merged[:take] if n >= 0]  # the cheapest ids come first
        times[0] += 1
        times[len(ids)] -= 1
        take = 2 * (take - len(ids))
    lengths[order] = np.cumsum(times)[:-1]
    return lengths


class Codec:
    """Encodes and decodes id arrays with the canonical code of given lengths."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint64)
        ids = np.lexsort((np.arange(len(lengths)), lengths))
        ids = ids[lengths[ids] > 0]
        self._longest = int(lengths.max(initial=1))
        spans = np.uint64(1) << (np.uint64(self._longest) - self.lengths[ids])  # table entries that start with each code
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = starts >> (np.uint64(self._longest) - self.lengths[ids])
        entries = 1 << self._longest
        self._symbols = np.resize(np.repeat(ids, spans.astype(np.int64)), entries).astype(np.uint32) if len(ids) else np.zeros(entries, np.uint32)
        self._widths = lengths[self._symbols].astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream (highest bit first, in 64-bit words) and the bit offset of every STRIDE-th id."""
        width = self.lengths[ids]
        end = np.cumsum(width)
        start = end - width
        word, room = (start >> np.uint64(6)).astype(np.int64), np.uint64(64) - (start & np.uint64(63))
        code, over = self.codes[ids], width > room
        head = np.where(over, code >> np.where(over, width - room, 0).astype(np.uint64), code << np.where(over, 0, room - width).astype(np.uint64))
        words = np.zeros(int(end[-1]) // 64 + 2 if len(ids) else 1, np.uint64)
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(head, first)
            split = np.flatnonzero(over)
            words[word[split] + 1] |= code[split] << (np.uint64(64) - (width - room)[split])
        return words.astype(">u8").tobytes(), start[::STRIDE].astype("<u4").tobytes()

    def decode(self, bits: bytes, offsets: bytes, n: int) -> np.ndarray:
        """The n ids of a block."""
        stream = np.frombuffer(bits + b"\0" * 8, np.uint8).astype(np.uint32)
        windows = (stream[:-3] << 24) | (stream[1:-2] << 16) | (stream[2:-1] << 8) | stream[3:]  # 32 bits from every byte on
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        for i in range(STRIDE):
            at = np.minimum(at, 8 * (len(windows) - 1))  # the last stretch may be short
            entry = (windows[at >> 3] >> (32 - self._longest - (at & 7)).astype(np.uint32)) & ((1 << self._longest) - 1)
            out[i] = self._symbols[entry]
            at = at + self._widths[entry]
        return out.T.reshape(-1)[:n]


def id_counts(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id below `vocabulary` occurs."""
    kind = id_kind(vocabulary)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        counts = np.zeros(vocabulary, np.int64)
        for b in batches:
            for part in slices(b, 0):
                counts += np.bincount(np.frombuffer(b"".join(part.column(0).to_pylist()), kind), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    out = np.zeros(vocabulary, np.int64)
    counted = encoded.select("ids").mapInArrow(of_task, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for i, n in stored(counted, "id_counts").collect():  # one row per vocabulary entry
        out[i] = n
    return out


def span_starts(encoded: DataFrame) -> np.ndarray:
    """The number of ids before each span."""
    sizes = np.zeros(SPANS, np.int64)
    for span, n in encoded.groupBy("span").agg(F.sum("n")).collect():  # at most SPANS rows
        sizes[span] = n
    return np.cumsum(sizes) - sizes


def write_files(encoded: DataFrame, vocabulary: int, lengths: np.ndarray, path: str) -> None:
    """Write blocks of documents (see `tokenized`) to `path`, by ascending key within and across files."""
    starts, kind, spark = span_starts(encoded), id_kind(vocabulary), encoded.sparkSession
    sent = spark.sparkContext.broadcast(lengths)  # a byte per vocabulary entry

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        codec, held, first, n, at = Codec(sent.value), [], 0, 0, None

        def block() -> pa.RecordBatch:
            keys, ids = zip(*held)
            bits, offsets = codec.encode(np.frombuffer(b"".join(ids), kind))
            made = [[first], [list(keys)], [[len(i) // kind.itemsize for i in ids]], [bits], [offsets]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array(v, k) for v, k in zip(made, kinds)], ["first", "keys", "counts", "bits", "offsets"])

        for b in batches:
            for span, key, ids in zip(*(c.to_pylist() for c in b.columns)):
                start = first + n if span == at else int(starts[span])
                size = len(ids) // kind.itemsize
                if held and (n + size > BLOCK_IDS or start != first + n):
                    yield block()
                    held, n = [], 0
                if not held:
                    first = start
                held.append((key, ids))
                n, at = n + size, span
        if held:
            yield block()

    # a span is never divided among tasks, so each task knows where its ids start
    in_order = encoded.select("span", "key", "ids").repartitionByRange("span").sortWithinPartitions("span", "key")
    with storing(spark):
        in_order.mapInArrow(of_task, BLOCK).write.option("compression", "none").parquet(path)


def read_files(blocks: DataFrame, lengths: np.ndarray, of_ids, schema: str) -> DataFrame:
    """Decode blocks; of_ids turns (first, keys, counts, ids) of a block into a record batch of `schema`."""
    sent = blocks.sparkSession.sparkContext.broadcast(lengths)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        codec = Codec(sent.value)
        for b in batches:
            for i in range(b.num_rows):
                first, keys, counts, bits, offsets = (c[i].as_py() for c in b.columns)
                yield of_ids(first, keys, np.array(counts, np.int64), codec.decode(bits, offsets, sum(counts)))

    return blocks.select("first", "keys", "counts", "bits", "offsets").mapInArrow(of_task, schema)


def _library_encoder(file: str, kind: np.dtype) -> PieceEncoder:
    def make() -> PieceEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only wait for each other
        tokenizer = Tokenizer.from_file(SparkFiles.get(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        space = next(c for c, b in byte_symbols().items() if b == 32)
        vocabulary = tokenizer.get_vocab()
        opens = np.zeros(1 + max(vocabulary.values()), bool)
        opens[[i for t, i in vocabulary.items() if t.startswith(space)]] = True

        def encode(texts: list[str], spaced: bool) -> list[bytes]:
            if spaced:  # each text has one space, so its first token shows where it starts in all of them joined
                ids = np.array(tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, kind)
                starts = (np.flatnonzero(opens[ids]) * kind.itemsize).tolist()
                if len(starts) == len(texts):
                    data = ids.tobytes()
                    return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]
            return [np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        return PieceEncoder(encode, MOST_PIECES, kind)

    return kept(("tokenizer", file), make)


def id_kind(vocabulary: int) -> np.dtype:
    """The smallest type for ids below `vocabulary`."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def key_spans(documents: DataFrame, key: str) -> np.ndarray:
    """Keys at which the next span starts. Spans hold about equally many documents."""
    shares = [i / SPANS for i in range(1, SPANS)]
    edges = documents.agg(F.percentile_approx(key, shares, 10 * SPANS)).first()[0]
    return np.unique(np.array(edges or [], np.int64))


def tokenized(documents: DataFrame, definition: str, end: int, vocabulary: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns span, key, n and ids: the n ids of each text and the id `end`, packed as `id_kind`.

    A span is a range of keys; null keys are in the first. Texts stay in the tasks that read them:
    only their ids, which are smaller, are put in order later.
    definition: path of a byte-level BPE file of the tokenizers library on Spark's driver.
    """
    file, edges, kind = sent_file(documents, definition), key_spans(documents, key), id_kind(vocabulary)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = _library_encoder(file, kind), np.array([end], kind).tobytes()
        for part in gathered(batches, 1, MOST_TEXT):
            spans = np.searchsorted(edges, part.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
            ids = [i + last for i in encoder.encode(part.column(1).to_pylist())]
            counts = [len(i) // kind.itemsize for i in ids]
            yield pa.record_batch([pa.array(spans, pa.int32()), part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["span", "key", "n", "ids"])

    texts = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(of_task, "span int, key long, n long, ids binary")


def corpus_files(documents: DataFrame, definition: str, end: int, path: str, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Tokenize a corpus and write its files to `path`; returns the code lengths that decode them."""
    with open(definition, encoding="utf-8") as f:
        vocabulary = 1 + max(end, *Tokenizer.from_str(f.read()).get_vocab().values())
    encoded = stored(tokenized(documents, definition, end, vocabulary, key, text), "token_ids")
    lengths = code_lengths(id_counts(encoded, vocabulary))
    write_files(encoded, vocabulary, lengths, path)
    return lengths


def document_checksums(blocks: DataFrame, lengths: np.ndarray, key: str = "doc_id") -> DataFrame:
    """Per document in the files: key, start (ids before it), n_tokens and the CRC-32 of its packed ids."""

    def of_ids(first: int, keys: list, counts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        ends = np.cumsum(counts)
        data = memoryview(ids.astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(first + ends - counts), pa.array(counts), pa.array(sums, pa.int64())], [key, "start", "n_tokens", "ids_crc32"])

    return read_files(blocks, lengths, of_ids, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
