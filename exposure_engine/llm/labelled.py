"""Labelled texts for fitting a classifier: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 4_000


def is_held_out(key: Column) -> Column:
    """A fifth of all keys, by CRC-32 of the key as text; their labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", most: int = MOST_LABELLED) -> DataFrame:
    """Columns text and label of at most `most` labelled rows that aren't held out, picked by the hash of their key."""
    known = labels.where(F.col(label).isNotNull() & ~is_held_out(F.col(key))).select(F.col(key).alias("__key"), F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("__key"), "__key", "label").limit(most)
    return documents.select(F.col(key).alias("__key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(picked), "__key").select("text", "label")
