"""Exact duplicates: texts that are identical once A-Z is lower-cased.

Groups of copies can be as large as a third of the corpus. Their digests are found first
with a frequent-items summary (Misra-Gries) of every task, and each such group is settled
on the map side by a small broadcast table of winners. All other digests, each held by a
small share of the rows, meet in an ordinary shuffle.

Defined results: a null text counts as empty; of equal texts the row with the largest id
stays, a null id being smallest; rows that repeat both id and text are copies of each other
and one of them stays. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from exposure_engine.llm.staging import stored

COUNTERS = 2000


@pandas_udf(BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the text in UTF-8 with A-Z lower-cased."""
    return texts.map(lambda t: hashlib.sha256((t or "").encode().lower()).digest())


def summarize(counts: Counter, more: Counter, counters: int) -> Counter:
    """Misra-Gries merge: at most `counters` items stay, each count too low by at most
    rows / (counters + 1)."""
    counts.update(more)
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({k: c - cut for k, c in counts.items() if c > cut})


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most `counters` digests, among them every one held by over 2 / counters of the rows."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            counts = summarize(counts, Counter(b.column(0).to_pylist()), counters)
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"])

    found = digests.select("digest").mapInArrow(of_task, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") * counters > digests.count()).select("digest")


def copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per row of `documents`: its key, keep_id, group_size, kept and the digest."""
    digests = stored(
        documents.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest")).withColumn("row", F.monotonically_increasing_id()),
        "exact_copies",
    )
    last = [F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size")]
    frequent = digests.join(F.broadcast(frequent_digests(digests, counters)), "digest")
    winners = stored(frequent.groupBy("digest").agg(*last), "exact_copies")  # a row per frequent digest, at most `counters`
    hot = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    group = Window.partitionBy("digest")
    cold = rest.withColumns({"last": F.max(F.struct("id", "row")).over(group), "group_size": F.count("*").over(group)})
    return hot.unionByName(cold).select(
        F.col("id").alias(key),
        F.col("last.id").alias("keep_id"),
        "group_size",
        (F.col("last.row") == F.col("row")).alias("kept"),
        "digest",
    )


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """`documents` with one row of each group of equal texts."""
    kept = copy_groups(documents, key, text, counters).where("kept").select(F.col(key).alias("__id"), F.col("digest").alias("__digest"))
    marked = documents.withColumn("__own", text_digest(F.col(text)))
    same = F.col(key).eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__digest"))
    again = Window.partitionBy("__id", "__digest").orderBy("__id")
    return marked.join(kept, same).withColumn("__n", F.row_number().over(again)).where("__n = 1").select(*(F.col(f"`{c}`") for c in documents.columns))
