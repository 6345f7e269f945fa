"""A visitor's exposures as unbroken spells of one variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def variant_spells(stage: DataFrame) -> DataFrame:
    """One row per spell: a longest run of a visitor's subsessions, by exposure time and then id,
    with the same variant of an experiment. Returning to an earlier variant starts a new spell.

    switched_in_session: the spell began in the session of the visitor's subsession before it.
    """
    visitor = ["feature_id", "real_visitor_id"]
    in_order = Window.partitionBy(*visitor).orderBy("fv_date", "subsession_id")
    before = F.lag(F.struct("feature_value_id", "session_id")).over(in_order)
    rows = stage.select(*visitor, "subsession_id", "session_id", "feature_value_id", "fv_date", before.alias("before"))
    starts = F.col("before").isNull() | (F.col("before.feature_value_id") != F.col("feature_value_id"))
    rows = rows.withColumn("spell", F.count_if(starts).over(in_order).cast("int"))
    return rows.groupBy(*visitor, "spell").agg(
        F.max("feature_value_id").alias("feature_value_id"),
        F.min("fv_date").alias("first_date"),
        F.max("fv_date").alias("last_date"),
        F.count("*").alias("subsessions"),
        F.coalesce(F.bool_or(starts & (F.col("before.session_id") == F.col("session_id"))), F.lit(False)).alias("switched_in_session"),
    )
