"""Passages that other documents hold too, by compacting a De Bruijn graph of words.

Every window of consecutive words is an edge of the graph, from its words without the last one
to its words without the first one. Edges that several documents hold get source coordinates:
the first document that has them, and where. Along a path that doesn't branch, the source
coordinates advance together with the document's own, so each such path is compacted into one
span with one source. A span whose source doesn't advance with it is cut there.

Documents are dealt into blocks by hash. A block asks about each of its distinct edges once, in
packed arrays, and its answers are joined back to it, so a passage that very many documents share
costs an entry per block. First all edges ask whether they repeat, then repeated ones ask for
their source.

Defined results: a null text has no words; a document with fewer words than a window keeps all
of them, and so does a row without a key; rows that repeat a key aren't sources for each other.
Keys are integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.staging import stored
from exposure_engine.llm.words import gram_hashes, word_hashes

WINDOW = 13
BLOCK_BYTES = 8 << 20
BUCKET_EDGES = 3_000_000
U64 = np.uint64
NO_KEY = np.iinfo(np.int64).max
ASKS = "bucket long, block long, edges binary, keys binary, places binary"
ANSWERS = "block long, bucket long, keys binary, places binary"


class Edges(NamedTuple):
    """The edges of a block: document and place of each one, its number among the distinct ones, and these, ordered by bucket."""

    owner: np.ndarray
    place: np.ndarray
    number: np.ndarray
    distinct: np.ndarray
    parts: list[tuple[int, slice]]


def block_edges(texts: pa.ChunkedArray, window: int, buckets: int) -> Edges:
    words = word_hashes(texts)
    grams, fits = gram_hashes(words, window)
    at = np.flatnonzero(fits)
    owner = words.owner[at]
    distinct, number = np.unique(grams[at], return_inverse=True)
    bucket = (distinct % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    ends = np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()
    parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    return Edges(owner, at - words.first[owner], rank[number], distinct[order], parts)


def first_holders(e: Edges, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every distinct edge: the smallest key in the block that holds it, its first place there, and whether other keys hold it too."""
    by = np.lexsort((e.place, keys[e.owner], e.number))
    number, key = e.number[by], keys[e.owner][by]
    start = np.flatnonzero(np.diff(number, prepend=-1))
    return key[start], e.place[by][start], np.maximum.reduceat(key, start) > key[start] if len(start) else start > 0


def _numbers(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def sources(dealt: DataFrame, window: int, buckets: int) -> DataFrame:
    """The answers to all blocks: for each distinct edge in order, the smallest key that holds it
    and its first place there; NO_KEY for edges that one document alone holds."""

    def asks(e: Edges, block: int, asked: np.ndarray, columns: tuple[np.ndarray, ...]) -> pa.Table:
        rows = [(i, block, e.distinct[p][asked[p]].tobytes(), *(c[p][asked[p]].tobytes() for c in columns)) for i, p in e.parts]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], ["bucket", "block", "edges", "keys", "places"])

    def ask_repeats(table: pa.Table) -> pa.Table:
        e = block_edges(table.column("text"), window, buckets)
        several = first_holders(e, _keys(table))[2]
        return asks(e, table.column("block")[0].as_py(), np.ones(len(e.distinct), bool), (several.astype(np.uint8), np.zeros((len(several), 0), np.uint8)))

    def repeats(table: pa.Table) -> pa.Table:
        edge, several = _numbers(table, "edges", "<u8"), _numbers(table, "keys", "u1")
        order, start, size = _grouped(edge)
        yes = np.empty(len(edge), bool)
        yes[order] = np.repeat((size > 1) | (np.maximum.reduceat(several[order], start) > 0), size)
        return _answers(table, (np.packbits, yes), (bytes, None))

    def ask_sources(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return pa.table({n: pa.array([], k) for n, k in zip(("bucket", "block", "edges", "keys", "places"), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))})
        e = block_edges(table.column("text"), window, buckets)
        key, place, _ = first_holders(e, _keys(table))
        return asks(e, table.column("block")[0].as_py(), repeated(e, answers), (key, place.astype(np.int32)))

    def first(table: pa.Table) -> pa.Table:
        edge, key, place = _numbers(table, "edges", "<u8"), _numbers(table, "keys", "<i8"), _numbers(table, "places", "<i4")
        order = np.lexsort((place, key, edge))
        _, start, size = _grouped(edge, order)
        out_key, out_place = np.empty_like(key), np.empty_like(place)
        out_key[order], out_place[order] = np.repeat(key[order][start], size), np.repeat(place[order][start], size)
        return _answers(table, (np.asarray, out_key), (np.asarray, out_place))

    known = stored(dealt.groupBy("block").applyInArrow(ask_repeats, ASKS).groupBy("bucket").applyInArrow(repeats, ANSWERS), "passage_repeats")
    asked = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(ask_sources, ASKS)
    found = stored(asked.groupBy("bucket").applyInArrow(first, ANSWERS), "passage_sources")
    bits = known.select("block", "bucket", F.col("keys").alias("repeated"))
    return found.join(bits, ["block", "bucket"])


def _keys(table: pa.Table) -> np.ndarray:
    return table.column("key").fill_null(NO_KEY).to_numpy()


def _grouped(edge: np.ndarray, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(edge, kind="stable") if order is None else order
    ordered = edge[order]
    start = np.flatnonzero(np.concatenate((np.ones(min(1, len(edge)), bool), ordered[1:] != ordered[:-1])))
    return order, start, np.diff(np.append(start, len(edge)))


def _answers(table: pa.Table, keys: tuple, places: tuple) -> pa.Table:
    """One row per question row, with its share of both result arrays."""
    cuts = np.cumsum([len(b) // 8 for b in table.column("edges").to_pylist()])[:-1]
    packed = [[pack(part).tobytes() for part in np.split(values, cuts)] if values is not None else [b""] * table.num_rows for pack, values in (keys, places)]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "keys": pa.array(packed[0], pa.binary()), "places": pa.array(packed[1], pa.binary())})


def repeated(e: Edges, answers: pa.Table, column: str = "keys") -> np.ndarray:
    """Which distinct edges of a block several documents hold."""
    bits = dict(zip(answers.column("bucket").to_pylist(), answers.column(column).to_pylist()))
    out = np.zeros(len(e.distinct), bool)
    for bucket, part in e.parts:
        out[part] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=part.stop - part.start)
    return out


def repeated_spans(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_words, n_removed, kept_text and spans.

    Words that a window covers which a document with a smaller key holds too are removed. A span
    has the first word and the number of words of a repeated path, and its source: key and first word.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // (6 * BUCKET_EDGES) + 1
    dealt = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    span = "struct<start:int,words:int,source:long,source_start:int>"

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, e = _keys(table), block_edges(table.column("text"), window, buckets)
        source, place = np.full(len(e.distinct), NO_KEY), np.zeros(len(e.distinct), np.int64)
        if answers.num_rows:
            several = repeated(e, answers, "repeated")
            found = {b: (k, p) for b, k, p in zip(*(answers.column(c).to_pylist() for c in ("bucket", "keys", "places")))}
            for bucket, part in e.parts:
                at = part.start + np.flatnonzero(several[part])
                source[at], place[at] = np.frombuffer(found[bucket][0], "<i8"), np.frombuffer(found[bucket][1], "<i4")
        source, place = source[e.number], place[e.number]
        gone = np.flatnonzero(source < np.where(keys == NO_KEY, np.iinfo(np.int64).min, keys)[e.owner])
        owner, own, source, place = e.owner[gone], e.place[gone], source[gone], place[gone]
        same = (np.diff(owner) == 0) & (np.diff(own) == 1) & (np.diff(source) == 0) & (np.diff(place) == 1)
        start = np.flatnonzero(np.concatenate((np.ones(min(1, len(gone)), bool), ~same)))
        words = np.diff(np.append(start, len(gone))) + window - 1
        spans = list(zip(own[start].tolist(), words.tolist(), source[start].tolist(), place[start].tolist()))
        first = np.searchsorted(owner[start], np.arange(table.num_rows + 1)).tolist()
        rows = []
        for i, t in enumerate(table.column("text")):
            all_words, mine = t.as_py().encode().split(), spans[first[i] : first[i + 1]]
            kept, at = [], 0
            for a, n, _, _ in mine:
                kept += all_words[at:a] if a > at else []
                at = max(at, a + n)
            kept += all_words[at:]
            rows.append((len(all_words), len(all_words) - len(kept), b" ".join(kept), [dict(zip(("start", "words", "source", "source_start"), s)) for s in mine]))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]))]
        columns = [pa.array([v.decode() for v in c] if k == pa.string() else list(c), k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)]
        return pa.table([table.column("key"), *columns], ["key", "n_words", "n_removed", "kept_text", "spans"])

    answers = sources(dealt, window, buckets)
    done = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, f"key long, n_words long, n_removed long, kept_text string, spans array<{span}>")
    return done.withColumnRenamed("key", key)
