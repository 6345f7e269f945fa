"""Streaming versions of the exposure jobs.

Each job is a Structured Streaming query over arriving log files plus a function that
reads its maintained result. Aggregates that need a distinct count keep their state at
(result key, distinct value) grain and finish with a small batch aggregate at read time,
because a streaming distinct count has no exact incremental form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.functions.timecols import ntz, truncate_to_hour
from exposure_engine.streaming.logs import append_to_table, latest_rows, read_stream, run_to_end, upsert_by_batch


# -- sessions that viewed given pages ------------------------------------------------


def page_hit_sessions_stream(page_views: DataFrame, pages: tuple[int, ...], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct non-null sessions with a view of one of the pages in [start, end]; each session once."""
    hits = page_views.where(
        F.col("page_spot_id").isin(list(pages))
        & F.col("time_stamp").between(ntz(start), ntz(end))
        & F.col("session_id").isNotNull()
    )
    return hits.select("session_id").dropDuplicates(["session_id"])


def collect_page_hit_sessions(
    spark: SparkSession, folder: str, out: str, checkpoint: str, pages, start, end, files_per_trigger: int | None = None
) -> DataFrame:
    run_to_end(append_to_table(page_hit_sessions_stream(read_stream(spark, folder, "page_views", files_per_trigger), pages, start, end), out, checkpoint))
    return spark.read.parquet(out)


# -- hourly touches ------------------------------------------------------------------


def hourly_touch_counts_stream(touches: DataFrame) -> DataFrame:
    """Touch rows per hour, experiment and tracking record (the state of the hourly counts)."""
    return touches.groupBy(
        truncate_to_hour(F.col("created")).alias("hour_start"), "feature_id", "treatment_tracking_id"
    ).agg(F.count(F.lit(1)).alias("rows"))


def read_hourly_touches(spark: SparkSession, path: str) -> DataFrame:
    """Per hour and experiment: touch rows (repeats included) and distinct touched records."""
    per_record = latest_rows(spark, path, ["hour_start", "feature_id", "treatment_tracking_id"])
    return per_record.groupBy("hour_start", "feature_id").agg(
        F.sum("rows").alias("touch_rows"), F.count(F.lit(1)).alias("touched_records")
    )


def maintain_hourly_touches(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(upsert_by_batch(hourly_touch_counts_stream(read_stream(spark, folder, "touches", files_per_trigger)), out, checkpoint))
    return read_hourly_touches(spark, out)


# -- per-session page counts ---------------------------------------------------------

CHECKOUT_FIRST, CHECKOUT_LAST = 21, 25


def session_page_counts_stream(page_views: DataFrame) -> DataFrame:
    """Views and last view time per session and page (the state of the session counts)."""
    return (
        page_views.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "page_spot_id")
        .agg(F.count(F.lit(1)).alias("views"), F.max("time_stamp").alias("last_view"))
    )


def read_session_page_counts(spark: SparkSession, path: str) -> DataFrame:
    per_page = latest_rows(spark, path, ["session_id", "page_spot_id"])
    checkout = F.col("page_spot_id").between(CHECKOUT_FIRST, CHECKOUT_LAST)
    return per_page.groupBy("session_id").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("distinct_pages"),
        F.coalesce(F.sum(F.when(checkout, F.col("views"))), F.lit(0)).alias("checkout_views"),
        F.max("last_view").alias("last_view"),
    )


def maintain_session_page_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(upsert_by_batch(session_page_counts_stream(read_stream(spark, folder, "page_views", files_per_trigger)), out, checkpoint))
    return read_session_page_counts(spark, out)


# -- exact-repeat removal ------------------------------------------------------------


def dedup_stream(rows: DataFrame) -> DataFrame:
    """Every distinct whole row once, however late its repeat arrives (nulls compare equal).

    No watermark bounds the state, since a watermark would drop a late original along
    with late repeats; the state holds one key per distinct row, so run it with the
    RocksDB state store (see exposure_engine.session.RECOMMENDED_CONF).
    """
    return rows.dropDuplicates()


def ingest_distinct(spark: SparkSession, folder: str, table: str, out: str, checkpoint: str, files_per_trigger: int | None = None):
    """Start appending the distinct rows of a streamed log to a table (returns the running query)."""
    return append_to_table(dedup_stream(read_stream(spark, folder, table, files_per_trigger)), out, checkpoint)
