"""Tracking logs as file streams, and the sinks the streaming jobs write to.

Sources read a folder that receives new Parquet files, with the table's declared schema.
Every job keeps its progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch and neither loses nor repeats input files.

No job uses a watermark: late rows (touches days after their assignment, page views
hours late, repeats a day later) must never be dropped, so stateful keys are kept at
the grain of the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exposure_engine.sources.schemas import SOURCE_SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in folder, read with table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def append_to_table(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once per input file (file sink with its commit log)."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def upsert_by_batch(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write an update-mode aggregate: every micro-batch's changed rows go to their own
    folder ``batch=<id>``; a replayed batch overwrites its own folder, so each batch lands
    once. Readers take each key's row from the latest batch (see latest_rows)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of every key from an upsert_by_batch table."""
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in (*keys, "batch")]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
