"""Profiles of visitors and sessions, computed from the session and page logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.labels import MOBILE_DEVICE, TABLET_DEVICE, default_device, device_usage, uses_device
from exposure_engine.operators.exposures import identified_sessions
from exposure_engine.sources.tables import Sources


def visitor_device_profile(sources: Sources) -> DataFrame:
    """Per identified visitor: session count, device use over all sessions, and the device
    (and its name) of the visitor's session with the smallest id."""
    per_visitor = identified_sessions(sources.sessions).groupBy("real_visitor_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.max(uses_device(F.col("device_type_id"), MOBILE_DEVICE)).alias("m"),
        F.max(uses_device(F.col("device_type_id"), TABLET_DEVICE)).alias("t"),
        F.min_by(F.col("device_type_id"), F.col("session_id")).alias("first_device"),
    )
    names = sources.as_broadcast(
        "device_types",
        sources.device_types.select(
            F.col("device_type_id").alias("initial_device_type_id"), F.col("device_type").alias("initial_device_type")
        ),
    )
    return (
        per_visitor.select(
            "real_visitor_id",
            "session_count",
            device_usage(F.col("m"), F.col("t")).alias("used_device_type"),
            default_device(F.col("first_device")).alias("initial_device_type_id"),
        )
        .join(names, "initial_device_type_id", "left")
        .select("real_visitor_id", "session_count", "used_device_type", "initial_device_type_id", "initial_device_type")
    )


def session_timeline(sessions: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per session with page views: when it began and ended, its first and last page, and which
    visit of its visitor it was. Sessions of unidentified visitors have no visit number."""
    seen = F.struct("time_stamp", "navigation_id")
    spans = page_views.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("time_stamp").alias("started"),
        F.max("time_stamp").alias("ended"),
        F.min_by("page_spot_id", seen).alias("entry_page"),
        F.max_by("page_spot_id", seen).alias("exit_page"),
        F.count_distinct("navigation_id").alias("views"),
    )
    visits = sessions.select("session_id", "real_visitor_id").join(spans, "session_id")
    known = F.coalesce(F.col("real_visitor_id") != 0, F.lit(False))
    # unidentified sessions, the hot key, are dealt by their own id and numbered for nothing
    visitor = Window.partitionBy(F.when(known, F.col("real_visitor_id")).otherwise(-F.col("session_id")), known).orderBy("started", "session_id")
    return visits.select(
        "session_id", "real_visitor_id", *spans.columns[1:],
        F.when(known, F.row_number().over(visitor).cast("long")).alias("visit_number"),
        F.when(known, F.lag("session_id").over(visitor)).alias("previous_session_id"),
    )
