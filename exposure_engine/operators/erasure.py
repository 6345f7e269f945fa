"""Erasing persons: finding every row about them in the tracking logs.

A person is all visitor ids that are linked through shopper accounts. From them the erasure
follows the logs' own references: sessions, then subsessions and page views, then assignments,
then what was recorded for those assignments alone. Ids are matched by semi and anti joins on
distinct keys, so no log is multiplied, and rows that refer to nothing stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.operators.exposures import SUBSESSION_TRACKING
from exposure_engine.sources.tables import Sources

ERASED = "__erased"


def persons_behind(shoppers: DataFrame, components: DataFrame, requested: Column) -> DataFrame:
    """All visitor ids of the persons who have a shopper_key for which `requested` holds."""
    asked = shoppers.where(requested).select("visitor_id").distinct()
    persons = components.join(asked, "visitor_id", "left_semi").select("component_id").distinct()
    return components.join(persons, "component_id", "left_semi").select("visitor_id")


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """rows with the column ERASED: whether their key is among the (distinct, non-null) keys."""
    found = keys.select(F.col(keys.columns[0]).alias("__key"), F.lit(True).alias(ERASED))
    marked = rows.join(found, F.col(key) == F.col("__key"), "left").drop("__key")
    return marked.withColumn(ERASED, F.coalesce(ERASED, F.lit(False)))


def _erased(marked: DataFrame, key: str) -> DataFrame:
    return marked.where(ERASED).select(key).where(F.col(key).isNotNull()).distinct()


def marked_logs(sources: Sources, visitors: DataFrame, requested: Column) -> dict[str, DataFrame]:
    """The seven logs with a column that says which rows are about these visitors or requested accounts."""
    own_keys = sources.shoppers.join(visitors, "visitor_id", "left_semi").select("shopper_key")
    keys = own_keys.union(sources.shoppers.where(requested).select("shopper_key")).where("shopper_key IS NOT NULL").distinct()
    shoppers = _marked(sources.shoppers, keys, "shopper_key").withColumnRenamed(ERASED, "__by_key")
    shoppers = _marked(shoppers, visitors, "visitor_id").withColumn(ERASED, F.col(ERASED) | F.col("__by_key")).drop("__by_key")

    sessions = _marked(sources.sessions, visitors, "real_visitor_id")
    gone = _erased(sessions, "session_id")
    subsessions = _marked(sources.subsessions, gone, "session_id")
    tracked = _marked(sources.assignments, _erased(subsessions, "subsession_id"), "tracking_id")
    assignments = tracked.withColumn(ERASED, F.col(ERASED) & (F.col("tracking_type_id") == SUBSESSION_TRACKING))
    kept = assignments.where(~F.col(ERASED)).select("treatment_tracking_id").distinct()
    records = _erased(assignments, "treatment_tracking_id").join(kept, "treatment_tracking_id", "left_anti")
    return {
        "shoppers": shoppers,
        "sessions": sessions,
        "subsessions": subsessions,
        "page_views": _marked(sources.page_views, gone, "session_id"),
        "assignments": assignments,
        "assignment_variants": _marked(sources.assignment_variants, records, "treatment_tracking_id"),
        "touches": _marked(sources.touches, records, "treatment_tracking_id"),
    }
