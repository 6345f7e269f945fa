"""Rolling the subsession stage up to sessions and visitors.

Hopper codes, highest wins: 3 two variants on one subsession, 2 different variants
within a session, 1 different variants in different sessions, 0 one variant throughout.

A visitor's *first* subsession F is the smallest subsession id by default (not the
earliest time). Rather than aggregating and joining back to the stage, each rollup
carries F's columns with min_by over the ordering key: the session level keeps each
session's first row, the visitor level the first of those. Every carried column is a
fixed-width value, so both levels stay hash aggregates with map-side partial
aggregation, which also absorbs visitors with very many sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.labels import MOBILE_DEVICE, TABLET_DEVICE, uses_device
from exposure_engine.spec import FIRST_BY_TIME, ExperimentSpec

# Stage columns of the first subsession that the visitor level needs.
FIRST_COLUMNS = [
    "subsession_id",
    "session_id",
    "feature_value_id",
    "fv_is_control",
    "fv_is_alt_control",
    "fv_date",
    "fv_count",
    "device_type_id",
    "se_exclusion_type",
    "partner_program_promo_id",
    "is_new",
    "exclusion_type_id",
]


def first_order(spec: ExperimentSpec) -> Column:
    """The key whose minimum marks a visitor's first subsession."""
    if spec.first_by == FIRST_BY_TIME:
        return F.struct(F.col("fv_date"), F.col("subsession_id"))
    return F.col("subsession_id")


def _distinct_over_one(c: str) -> Column:
    # count(distinct c) > 1 for a never-null column, in one pass without a distinct aggregate
    return F.min(c) != F.max(c)


def _carry_feature(keys: list[str]) -> list[Column]:
    # a single-experiment run does not group by feature_id but keeps it as a column,
    # so the experiment name is later looked up by an equi-join
    return [] if "feature_id" in keys else [F.max("feature_id").alias("feature_id")]


def session_rollup(stage: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """One row per session of the stage: first subsession, exclusion, session hopper code,
    largest variant and device, plus the first subsession's carried columns."""
    order = F.col("subsession_id") if order is None else order
    present = [c for c in FIRST_COLUMNS if c in stage.columns]
    return stage.groupBy(*keys, "session_id", "real_visitor_id").agg(
        *_carry_feature(keys),
        F.min("subsession_id").alias("subsession_id"),
        F.max("se_exclusion_type").alias("session_exclusion_type"),
        F.when(F.max("fv_count") > 1, F.lit(3))
        .when(_distinct_over_one("feature_value_id"), F.lit(2))
        .otherwise(F.lit(0))
        .alias("session_hopper"),
        F.max("feature_value_id").alias("feature_value_id"),
        F.max("device_type_id").alias("device_type_id"),
        F.min(order).alias("first_order"),
        *[F.min_by(F.col(c), order).alias(f"first_{c}") for c in present],
    )


def largest_shopper_key(shoppers: DataFrame) -> DataFrame:
    """Per visitor, the largest non-null shopper key (null if none).

    Partially aggregated before the shuffle, so a visitor with very many shopper rows
    costs one row per task.
    """
    return shoppers.groupBy("visitor_id").agg(F.max("shopper_key").alias("shopper_key"))


def visitor_shopper_keys(shoppers: DataFrame) -> DataFrame:
    """Per visitor of shoppers: the largest non-null key and the number of distinct keys."""
    return shoppers.groupBy("visitor_id").agg(
        F.max("shopper_key").alias("shopper_key"),
        F.count_distinct("shopper_key").alias("key_count"),
    )


def visitor_rollup(sessions: DataFrame, keys: list[str], shoppers: DataFrame) -> DataFrame:
    """One row per visitor over the session rollup: first subsession, shopper key, device use,
    exclusion and hopper code, plus the first subsession's carried columns."""
    first = [c[len("first_"):] for c in sessions.columns if c.startswith("first_") and c != "first_order"]
    v = sessions.groupBy(*keys, "real_visitor_id").agg(
        *_carry_feature(keys),
        F.min("subsession_id").alias("min_fv_subsession_id"),
        F.max(uses_device(F.col("device_type_id"), MOBILE_DEVICE)).alias("uses_small_mobile"),
        F.max(uses_device(F.col("device_type_id"), TABLET_DEVICE)).alias("uses_tablet"),
        F.max("session_exclusion_type").alias("session_exclusion_type"),
        F.when(F.max("session_hopper") >= 2, F.max("session_hopper"))
        .when(_distinct_over_one("feature_value_id"), F.lit(1))
        .otherwise(F.lit(0))
        .alias("is_filtered_out"),
        *[F.min_by(F.col(f"first_{c}"), F.col("first_order")).alias(f"first_{c}") for c in first],
    )
    keys_by_visitor = largest_shopper_key(shoppers).withColumnRenamed("visitor_id", "real_visitor_id")
    return v.join(keys_by_visitor, "real_visitor_id", "left")


def visitor_rollup_columns(visitors: DataFrame) -> DataFrame:
    return visitors.select(
        "real_visitor_id",
        "min_fv_subsession_id",
        "shopper_key",
        "uses_small_mobile",
        "uses_tablet",
        "session_exclusion_type",
        "is_filtered_out",
    )


def first_exposure(stage: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """Each visitor's first stage row, all stage columns unchanged (one row per visitor)."""
    order = F.col("subsession_id") if order is None else order
    cols = [c for c in stage.columns if c not in (*keys, "real_visitor_id")]
    return stage.groupBy(*keys, "real_visitor_id").agg(*[F.min_by(F.col(c), order).alias(c) for c in cols])


def rank_exposures_by_time(stage: DataFrame, keys: list[str]) -> DataFrame:
    """Number each visitor's subsessions 1, 2, ... by exposure time, ties by smaller subsession id."""
    w = Window.partitionBy(*keys, "real_visitor_id").orderBy("fv_date", "subsession_id")
    return stage.withColumn("exposure_rank", F.row_number().over(w))
