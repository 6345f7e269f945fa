"""Readouts over published visitor tables and the subsession stages.

Every report is a grouped aggregate over visitor- or subsession-grain rows; shares and
running totals are computed afterwards over the aggregated rows, whose number is
bounded by the number of arms, variants, experiments or days, never by visitors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _share(count: str, *over: str) -> Column:
    # count divided by the total of count over the aggregated rows sharing `over`
    return (F.col(count) / F.sum(count).over(Window.partitionBy(*over))).cast("double")


def arm_visitor_counts(published: DataFrame) -> DataFrame:
    agg = published.groupBy("test_sub_id", "control_test").agg(
        F.max("test_sub_name").alias("test_sub_name"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("is_hopper") > 0).alias("hoppers"),
    )
    return agg.select("test_sub_id", "control_test", "test_sub_name", "visitors", "hoppers", _share("visitors").alias("share"))


def hopper_code_counts(published: DataFrame) -> DataFrame:
    return published.groupBy("test_id", "is_hopper").agg(F.count(F.lit(1)).alias("visitors"))


def all_experiments_arm_counts(published: DataFrame) -> DataFrame:
    agg = published.groupBy("test_id", "test_sub_id", "control_test").agg(
        F.max("test_name").alias("test_name"), F.count(F.lit(1)).alias("visitors")
    )
    return agg.select("test_id", "test_name", "test_sub_id", "control_test", "visitors", _share("visitors", "test_id").alias("share"))


def daily_first_exposures(published: DataFrame) -> DataFrame:
    agg = published.groupBy(F.to_date("touch_date").alias("exposure_date"), "control_test").agg(
        F.count(F.lit(1)).alias("visitors")
    )
    running = Window.partitionBy("control_test").orderBy("exposure_date").rowsBetween(Window.unboundedPreceding, 0)
    return agg.withColumn("cumulative_visitors", F.sum("visitors").over(running))


def device_usage_by_arm(published: DataFrame) -> DataFrame:
    return published.groupBy("control_test", "used_device_type", "initial_device_type").agg(F.count(F.lit(1)).alias("visitors"))


def channel_group_by_arm(published: DataFrame) -> DataFrame:
    agg = published.groupBy("control_test", "channel_group", "channel").agg(F.count(F.lit(1)).alias("visitors"))
    return agg.withColumn("share", _share("visitors", "control_test"))


def region_by_arm(published: DataFrame) -> DataFrame:
    return published.groupBy("control_test", "region", "website_country").agg(F.count(F.lit(1)).alias("visitors"))


def new_visitor_share_by_arm(published: DataFrame) -> DataFrame:
    agg = published.groupBy("control_test").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("is_new")).alias("new_visitors"),
        F.count_if(F.col("is_new").isNull()).alias("unknown_new"),
        F.count("is_new").alias("known"),
    )
    share = F.when(F.col("known") > 0, F.col("new_visitors") / F.col("known")).cast("double")
    return agg.select("control_test", "visitors", "new_visitors", "unknown_new", share.alias("new_share"))


def shopper_share_by_arm(published: DataFrame) -> DataFrame:
    agg = published.groupBy("control_test").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("shopper_key").alias("with_shopper")
    )
    return agg.withColumn("shopper_share", (F.col("with_shopper") / F.col("visitors")).cast("double"))


def promo_entry_counts(published: DataFrame) -> DataFrame:
    return published.groupBy("partner_program_promo_id", "control_test").agg(
        F.max("website_country").alias("website_country"),
        F.max("channel").alias("channel"),
        F.count(F.lit(1)).alias("visitors"),
    )


def touch_rate_by_variant(assigned_stage: DataFrame, touched_stage: DataFrame) -> DataFrame:
    """Per variant of the assigned stage: its subsessions, how many of them the touched stage
    holds with the same variant, and the ratio."""
    touched = touched_stage.select("subsession_id", "feature_value_id", F.lit(1).alias("t"))
    joined = assigned_stage.select("subsession_id", "feature_value_id").join(
        touched, ["subsession_id", "feature_value_id"], "left"
    )
    agg = joined.groupBy("feature_value_id").agg(F.count(F.lit(1)).alias("assigned"), F.count("t").alias("touched"))
    return agg.withColumn("touch_rate", (F.col("touched") / F.col("assigned")).cast("double"))


def mode_difference_visitors(touched: DataFrame, assigned: DataFrame) -> DataFrame:
    t = touched.select("visitor_id", F.col("test_sub_id").alias("touched_sub_id"), F.lit(True).alias("in_t"))
    a = assigned.select("visitor_id", F.col("test_sub_id").alias("assigned_sub_id"), F.lit(True).alias("in_a"))
    j = t.join(a, "visitor_id", "full_outer")
    status = (
        F.when(F.col("in_t") & F.col("in_a"), F.lit("both"))
        .when(F.col("in_t"), F.lit("touched_only"))
        .otherwise(F.lit("assigned_only"))
    )
    same = F.when(F.col("in_t") & F.col("in_a"), F.col("touched_sub_id") == F.col("assigned_sub_id"))
    return j.select("visitor_id", status.alias("status"), same.alias("same_variant"), "touched_sub_id", "assigned_sub_id")


def publication_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per experiment, how two published results differ: visitors in both, those of them whose
    arm, hopper code or either changed, and visitors in one result only."""

    def side(published: DataFrame, name: str) -> DataFrame:
        return published.select("test_id", "visitor_id", F.struct("control_test", "is_hopper").alias(name))

    both = side(before, "b").join(side(after, "a"), ["test_id", "visitor_id"], "full_outer")
    published = F.col("b").isNotNull() & F.col("a").isNotNull()
    arm = published & ~F.col("b.control_test").eqNullSafe(F.col("a.control_test"))
    hopper = published & ~F.col("b.is_hopper").eqNullSafe(F.col("a.is_hopper"))
    return both.groupBy("test_id").agg(
        F.count_if(published).alias("published"),
        F.count_if(arm).alias("arm_changed"),
        F.count_if(hopper).alias("hopper_changed"),
        F.count_if(arm | hopper).alias("changed"),
        F.count_if(F.col("b").isNull()).alias("added"),
        F.count_if(F.col("a").isNull()).alias("removed"),
    )


def visitor_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: visitors of an experiment's later result, and how many were added, removed or have
    any column changed since the earlier one."""

    def side(published: DataFrame, name: str) -> DataFrame:
        return published.select("visitor_id", F.struct(*published.columns).alias(name))

    both = side(before, "b").join(side(after, "a"), "visitor_id", "full_outer")
    return both.agg(
        F.count("a").alias("visitors"),
        F.count_if(F.col("b").isNull()).alias("added"),
        F.count_if(F.col("a").isNull()).alias("removed"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull() & ~F.col("a").eqNullSafe(F.col("b"))).alias("changed"),
    )


def experiments_per_visitor_histogram(published: DataFrame) -> DataFrame:
    per_visitor = published.groupBy("visitor_id").agg(F.count_distinct("test_id").alias("experiment_count"))
    return per_visitor.groupBy("experiment_count").agg(F.count(F.lit(1)).alias("visitors"))


def experiment_overlap_pairs(published: DataFrame) -> DataFrame:
    """Visitors shared by every pair of experiments, and how many of them sit in the same arm.

    No pairs are formed per visitor. Each visitor is reduced to the sorted list of
    (experiment, arm) it was published under; visitors with the same list are counted
    together, and only these distinct lists, far fewer than visitors, are expanded into
    experiment pairs.
    """
    memberships = published.groupBy("visitor_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("test_id").alias("e"), F.col("control_test").alias("arm")))).alias("m")
    )
    profiles = memberships.groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    a = profiles.select("m", "n", F.posexplode("m").alias("i", "x"))
    b = a.select("m", F.col("i").alias("j"), F.col("x").alias("y"))
    pairs = a.join(b, "m").where(F.col("i") < F.col("j"))
    return pairs.groupBy(F.col("x.e").alias("test_id_a"), F.col("y.e").alias("test_id_b")).agg(
        F.sum("n").alias("shared_visitors"),
        F.sum(F.when(F.col("x.arm") == F.col("y.arm"), F.col("n")).otherwise(F.lit(0))).alias("same_arm"),
    )


def page_reach_by_arm(published: DataFrame, reached_visitors: DataFrame) -> DataFrame:
    """Per arm: published visitors, how many reached (are in reached_visitors), and the share."""
    flagged = published.join(reached_visitors.select("visitor_id", F.lit(1).alias("r")), "visitor_id", "left")
    agg = flagged.groupBy("control_test").agg(F.count(F.lit(1)).alias("visitors"), F.count("r").alias("reached"))
    return agg.withColumn("reach_share", (F.col("reached") / F.col("visitors")).cast("double"))


def page_filter_effect(unfiltered: DataFrame, filtered: DataFrame) -> DataFrame:
    all_v = unfiltered.groupBy("control_test").agg(F.count(F.lit(1)).alias("all_visitors"))
    page_v = filtered.groupBy("control_test").agg(F.count(F.lit(1)).alias("page_visitors"))
    both = (
        unfiltered.select("visitor_id", "control_test")
        .join(filtered.select("visitor_id", "control_test"), ["visitor_id", "control_test"])
        .groupBy("control_test")
        .agg(F.count(F.lit(1)).alias("both_visitors"))
    )
    out = all_v.join(page_v, "control_test", "full_outer").join(both, "control_test", "left")
    return out.select(
        "control_test",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("all_visitors", "page_visitors", "both_visitors")],
    )


def variant_daily_assignments(assigned_stage: DataFrame) -> DataFrame:
    return assigned_stage.groupBy("feature_value_id", F.to_date("fv_date").alias("assign_date")).agg(
        F.count(F.lit(1)).alias("subsessions"), F.count_if(F.col("fv_count") > 1).alias("multi_variant")
    )
