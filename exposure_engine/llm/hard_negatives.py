"""Hard negatives: for an anchor and one of its positives, rows of other labels that score almost as well.

Scores are exact integer inner products, found by the method of Four Russians. For every eight
dimensions of an anchor, a table holds the sum of each of their 256 subsets. Candidates are
stored as bit planes: one byte says in which of eight dimensions a bit is set. The byte is the
index into the table; adding up the tables' answers plane by plane, doubled each time, gives the
whole product.

Anchors are taken in blocks of bounded size. For each block, Spark's tasks score all candidates
twice: first for the positives, then for the negatives that the positives' scores admit. A task
passes on only its best few rows per anchor.

Defined results: rows without a label or vector, or with a component that is null or not finite,
take no part; vectors of different length are compared in the dimensions both have; a row is
never its own positive, nor is one with the same id; repeated rows count each. Scaled components
of 2**24 or more raise an error, since sums could pass 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.llm.staging import stored, StoredParts

ANCHORS_AT_ONCE = 1024
_CANDIDATES_AT_ONCE = 1024
_NONE = -(1 << 62)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, each byte and each anchor, the sum of the anchor's
    components whose bit is set in the byte."""
    groups = anchors.shape[1] // 8
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    by_dimension = anchors.T.reshape(groups, 8, len(anchors))
    for bit in range(8):
        half = 1 << bit
        tables[:, half : 2 * half] = tables[:, :half] + by_dimension[:, bit : bit + 1]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns). `planes` has the
    candidates' bits by plane, sign first, as bytes of eight dimensions."""
    total = np.zeros((planes.shape[1], tables.shape[2]), np.int64)
    for number, plane in enumerate(planes):
        total *= 2
        for group in range(len(tables)):
            looked_up = tables[group].take(plane[:, group], axis=0)
            if number:
                total += looked_up
            else:
                total -= looked_up  # the sign's plane of two's complement
    return total


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Planes of the lowest `bits` bits of two's complement, highest first, eight dimensions a byte."""
    return np.stack([np.packbits(vectors >> b & 1, axis=1, bitorder="little") for b in range(bits - 1, -1, -1)])


def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(np.int64)
    return np.array([np.pad(np.asarray(v[:width], np.int64), (0, width - min(len(v), width))) for v in vectors])


def _packer(width: int, bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                planes = bit_planes(_padded(batch["vector"], width), bits)
                yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "planes": [p.tobytes() for p in planes.transpose(1, 0, 2)]})

    return of_task


def _chunks(batches: Iterator[pd.DataFrame], tables: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores of candidates, by rising id within a chunk."""
    for batch in batches:
        for at in range(0, len(batch), _CANDIDATES_AT_ONCE):
            part = batch.iloc[at : at + _CANDIDATES_AT_ONCE].sort_values("id")
            planes = np.frombuffer(b"".join(part["planes"]), np.uint8).reshape(len(part), bits, len(tables))
            yield part["id"].to_numpy(), part["label"].to_numpy(), scores(tables, planes.transpose(1, 0, 2))


class _Best:
    """The k best candidates of each column seen so far: highest score, then smallest id."""

    def __init__(self, k: int, columns: int) -> None:
        self.score = np.full((k, columns), _NONE)
        self.id = np.zeros((k, columns), np.int64)

    def add(self, ids: np.ndarray, score: np.ndarray) -> None:
        """`score` (candidates by columns) is used up; _NONE marks candidates that don't count."""
        columns = np.arange(score.shape[1])
        found_score, found_id = [self.score], [self.id]
        for _ in range(len(self.score)):
            first = score.argmax(axis=0)  # the first of equals, so the smallest id
            found_score.append(score[first, columns][None])
            found_id.append(ids[first][None])
            score[first, columns] = _NONE
        all_score, all_id = np.concatenate(found_score), np.concatenate(found_id)
        order = np.lexsort((all_id, -all_score), axis=0)[: len(self.score)]
        self.score, self.id = np.take_along_axis(all_score, order, 0), np.take_along_axis(all_id, order, 0)

    def rows(self) -> pd.DataFrame:
        kept = self.score > _NONE
        return pd.DataFrame({"column": np.nonzero(kept)[1], "id": self.id[kept], "score": self.score[kept]})


def _positives(anchors: pd.DataFrame, vectors: np.ndarray, bits: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    own_id, own_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(k, len(own_id))
        for ids, labels, score in _chunks(batches, subset_sums(vectors), bits):
            score[(labels[:, None] != own_label) | (ids[:, None] == own_id)] = _NONE
            best.add(ids, score)
        yield best.rows()

    return of_task


def _negatives(anchors: pd.DataFrame, vectors: np.ndarray, bits: int, k: int, owner: np.ndarray, least: np.ndarray, most: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """`owner` is the anchor of each positive; `least` and `most` bound its negatives' scores."""
    own_label = anchors["label"].to_numpy()

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(k, len(owner))
        for ids, labels, score in _chunks(batches, subset_sums(vectors), bits):
            score[labels[:, None] == own_label] = _NONE
            for at in range(0, len(owner), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                admitted = score[:, owner[part]]
                admitted[(admitted < least[part]) | (admitted > most[part])] = _NONE
                within = _Best(k, admitted.shape[1])
                within.score, within.id = best.score[:, part], best.id[:, part]
                within.add(ids, admitted)
                best.score[:, part], best.id[:, part] = within.score, within.id
        yield best.rows()

    return of_task


def _first(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each column over all tasks, with their rank."""
    order = Window.partitionBy("column").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Per anchor (rows for which the SQL condition `is_anchor` holds), positive and rank:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components are scaled and rounded down. Positives are the best-scoring rows of the anchor's
    label. Negatives have another label and a score from `least_percent` to 100 percent of the
    positive's.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))) & ~F.isnan(x.cast("double")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.expr(is_anchor).alias("is_anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    size = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    n, width, largest = rows.agg(F.count_if("is_anchor"), F.max(F.size("vector")), F.max(size)).first()
    if (largest or 0) >= 1 << 24:
        raise ValueError(f"a scaled component of {largest} is too large for exact scores")
    width, bits = -(-max(width or 0, 1) // 8) * 8, int(largest or 0).bit_length() + 1
    packed = stored(rows.mapInPandas(_packer(width, bits), "id long, label long, planes binary"), "bit_planes")
    blocks = -(-n // ANCHORS_AT_ONCE)
    anchors = stored(
        rows.where("is_anchor").withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(blocks, 1)))).select("block", "id", "label", "vector"), "anchors"
    )

    found = "column long, id long, score long"
    results = StoredParts(spark, "hard_negatives", "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        own = anchors.where(F.col("block") == block).select("id", "label", "vector").toPandas().sort_values("id", ignore_index=True)
        if own.empty:
            continue
        components = _padded(own["vector"], width)
        near = _first(packed.mapInPandas(_positives(own[["id", "label"]], components, bits, positives), found), positives).toPandas()
        if near.empty:
            continue
        score, owner = near["score"].to_numpy(), near["column"].to_numpy()
        least = -(-least_percent * score // 100)
        far = _first(packed.mapInPandas(_negatives(own[["id", "label"]], components, bits, negatives, owner, least, score), found), negatives)
        pairs = pd.DataFrame({"column": near.index, "anchor_id": own["id"].to_numpy()[owner], "positive_id": near["id"], "positive_score": score})
        named = far.join(F.broadcast(spark.createDataFrame(pairs)), "column")  # one row per positive of the block
        results.add(named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return results.read()
