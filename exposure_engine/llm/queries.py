"""The corpus operations over the tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.llm import bpe, exact_copies, fingerprints, huffman, main_text, mixing, near_copies, passages, quality, sharding, toxicity
from exposure_engine.llm.labelled import is_held_out, labelled_sample
from exposure_engine.session import new_run_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
SHARDS = 8
END_ID = 2
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_bpe() -> str:
    """Path of the byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    groups = exact_copies.copy_groups(documents(spark, folder))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    drawn = mixing.draw_mix(documents(spark, folder), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text and the text they decode to, as digests."""
    return bpe.encoding_digests(documents(spark, folder), byte_bpe())


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_edits(documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with near equal bytes in every shard."""
    placed = sharding.shard_documents(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the corpus's token files, read back from them."""
    path = new_run_folder(spark, "token_files")
    lengths = huffman.corpus_files(documents(spark, folder), byte_bpe(), END_ID, path)
    return huffman.document_checksums(spark.read.schema(huffman.BLOCK).parquet(path), lengths)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every text is, learned from the labels that aren't held out."""
    docs = documents(spark, folder)
    model = quality.fit_sample(labelled_sample(docs, labels(spark, folder), "quality"))
    return _judged(quality.with_quality(docs.select("doc_id", "text"), model), GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every text is, learned from the labels that aren't held out."""
    docs = documents(spark, folder)
    model = toxicity.fit_sample(labelled_sample(docs, labels(spark, folder), "toxic"))
    return _judged(toxicity.with_toxicity(docs.select("doc_id", "text"), model), TOXIC_FROM)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which texts are near copies of each other, directly or through others."""
    return near_copies.near_copy_groups(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the passages that earlier documents hold."""
    left = passages.repeated_spans(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what the site puts around it."""
    pages = main_text.with_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
