"""From raw documents to token ids: quality filter, exact and near duplicates, mix, BPE.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written and read
again before the next stage. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.llm import bpe, exact_copies, mixing, near_copies, quality, queries
from exposure_engine.llm.labelled import labelled_sample
from exposure_engine.llm.staging import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the folder's labels."""
    model = quality.fit_sample(labelled_sample(docs, queries.labels(spark, folder), "quality"))
    return quality.with_quality(docs, model, score="__quality").where(f"__quality >= {queries.GOOD_FROM}").drop("__quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target share of words."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of texts."""
    return bpe.encode_texts(docs, queries.byte_bpe())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
