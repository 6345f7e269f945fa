"""Named readouts of the standard experiment, as jobs of (spark, source_root).

Each readout is computed from the lazy visitor-table plan, so Catalyst plans the whole
readout, from the raw logs to the report, as one query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import balance, effects, exposures, outcomes, pages, reports, spells
from exposure_engine.operators.end_dates import published_by_end_date
from exposure_engine.plans.standard import (
    CHECKOUT_PAGES,
    STANDARD,
    STANDARD_ASSIGNED,
    WINDOW_START,
    sources,
)
from exposure_engine.plans.visitor_table import build_stages, visitor_table
from exposure_engine.sources.tables import Sources, load_sources


def _touched(src: Sources) -> DataFrame:
    return visitor_table(src, STANDARD)


def _all(src: Sources) -> DataFrame:
    return visitor_table(src, STANDARD.replace(feature_id=None))


def arm_visitor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published visitors per variant and arm of the main experiment."""
    return reports.arm_visitor_counts(_touched(sources(spark, root)))


def hopper_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published visitors per experiment and hopper code."""
    return reports.hopper_code_counts(_all(sources(spark, root)))


def all_experiments_arm_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published visitors per experiment, variant and arm."""
    return reports.all_experiments_arm_counts(_all(sources(spark, root)))


def daily_first_exposures(spark: SparkSession, root: str) -> DataFrame:
    """New visitors per day of first exposure and arm, with running totals."""
    return reports.daily_first_exposures(_touched(sources(spark, root)))


def device_usage_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_usage_by_arm(_touched(sources(spark, root)))


def channel_group_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_group_by_arm(_touched(sources(spark, root)))


def region_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_by_arm(_touched(sources(spark, root)))


def new_visitor_share_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_visitor_share_by_arm(_touched(sources(spark, root)))


def shopper_share_by_arm(spark: SparkSession, root: str) -> DataFrame:
    return reports.shopper_share_by_arm(_touched(sources(spark, root)))


def promo_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.promo_entry_counts(_touched(sources(spark, root)))


def touch_rate_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Per variant, the share of assigned subsessions that were also touched."""
    src = sources(spark, root)
    assigned = exposures.subsession_stage(src, STANDARD_ASSIGNED)
    touched = exposures.subsession_stage(src, STANDARD)
    return reports.touch_rate_by_variant(assigned, touched)


def mode_difference_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Touched and assigned published tables compared visitor by visitor."""
    src = sources(spark, root)
    return reports.mode_difference_visitors(visitor_table(src, STANDARD), visitor_table(src, STANDARD_ASSIGNED))


def experiment_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.experiment_overlap_pairs(_all(sources(spark, root)))


def experiments_per_visitor_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.experiments_per_visitor_histogram(_all(sources(spark, root)))


def checkout_visitors(src: Sources) -> DataFrame:
    """Identified visitors with any session that viewed a checkout page in the window."""
    hits = pages.page_hit_sessions(src.page_views, CHECKOUT_PAGES, STANDARD.window_start, STANDARD.window_end)
    sess = exposures.identified_sessions(src.sessions).select("session_id", F.col("real_visitor_id").alias("visitor_id"))
    return sess.join(hits, "session_id", "left_semi").select("visitor_id").distinct()


def page_reach_by_arm(spark: SparkSession, root: str) -> DataFrame:
    """Per arm, the share of published visitors who reached a checkout page in the window."""
    src = sources(spark, root)
    return reports.page_reach_by_arm(_touched(src), checkout_visitors(src))


def page_filter_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per arm, published visitors without and with the checkout page filter."""
    src = sources(spark, root)
    return reports.page_filter_effect(visitor_table(src, STANDARD), visitor_table(src, STANDARD.replace(pages=CHECKOUT_PAGES)))


def variant_daily_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Assigned subsessions per variant and day of their rounded first assignment."""
    return reports.variant_daily_assignments(exposures.subsession_stage(sources(spark, root), STANDARD_ASSIGNED))


def cumulative_end_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published visitors and hoppers per arm for every window end date from the start date on."""
    return published_by_end_date(sources(spark, root), STANDARD, WINDOW_START)


def stage_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment with variants: rows through the touched job's stages."""
    src = sources(spark, root)
    st = build_stages(src, STANDARD.replace(feature_id=None))
    ids = src.variants.select("feature_id").distinct()
    sub = st.subsessions.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("subsessions"), F.count_distinct("real_visitor_id").alias("visitors")
    )
    vis = st.visitor_stage.groupBy(F.col("test_id").alias("feature_id")).agg(
        F.count(F.lit(1)).alias("attributed"), F.count_if(F.col("session_exclusion_type") == 0).alias("not_excluded")
    )
    pub = st.published.groupBy(F.col("test_id").alias("feature_id")).agg(F.count(F.lit(1)).alias("published"))
    out = ids.join(sub, "feature_id", "left").join(vis, "feature_id", "left").join(pub, "feature_id", "left")
    counts = ["subsessions", "visitors", "attributed", "not_excluded", "published"]
    return out.select("feature_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


# -- what visitors did after their exposure --------------------------------------------

OUTCOME_PERIOD = dt.timedelta(days=7)


LOG_END = dt.datetime(2025, 5, 1)


def _steady(src: Sources) -> DataFrame:
    """Visitors of every experiment who met one variant throughout."""
    return _all(src).where(F.col("is_hopper") == 0)


def _minutes(src: Sources) -> DataFrame:
    return outcomes.views_per_minute(src.page_views, src.sessions, CHECKOUT_PAGES)


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Steady visitors with their views and checkouts after exposure."""
    src = sources(spark, root)
    return outcomes.with_outcomes(_steady(src), _minutes(src), OUTCOME_PERIOD)


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Checkout rate and page views per variant against control, with standard errors."""
    return outcomes.readout(_outcomes(spark, root))


def segment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Checkout rate per variant against control within device, channel, region and new-visitor segments."""
    return outcomes.segment_readout(_outcomes(spark, root))


def experiment_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How the checkout effect of one experiment depends on the visitor's arm in another."""
    return outcomes.interactions(_outcomes(spark, root))


def variant_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's exposures per experiment as unbroken spells of one variant."""
    return spells.variant_spells(exposures.subsession_stage(sources(spark, root), STANDARD.replace(feature_id=None)))


def arm_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Assigned visitors per variant of every experiment against the planned traffic split."""
    splits = load_sources(spark, root, tables=("variant_splits",)).variant_splits
    src = sources(spark, root)
    return balance.arm_balance(visitor_table(src, STANDARD_ASSIGNED.replace(feature_id=None)), src.variants, splits)


def adjusted_readout(spark: SparkSession, root: str) -> DataFrame:
    """Page views per variant against control, cleared of what views before exposure foretell."""
    src = sources(spark, root)
    return effects.adjusted_readout(outcomes.counted_between(_steady(src), _minutes(src), -OUTCOME_PERIOD, dt.timedelta(0), OUTCOME_PERIOD))


def running_readout(spark: SparkSession, root: str) -> DataFrame:
    """Checkout rate per variant against control for every day, with p-values that allow looking daily."""
    return effects.running_readout(_outcomes(spark, root), OUTCOME_PERIOD, LOG_END.date() - dt.timedelta(days=1))


def time_to_checkout(spark: SparkSession, root: str) -> DataFrame:
    """How soon after exposure visitors reach checkout, per variant and day."""
    src = sources(spark, root)
    return effects.time_to_goal(outcomes.with_first_goal(_steady(src), _minutes(src)), LOG_END)


def page_effects(spark: SparkSession, root: str) -> DataFrame:
    """Which pages each variant's visitors see more or less often than control's."""
    src = sources(spark, root)
    return effects.page_effects(_steady(src), src.page_views, src.sessions, OUTCOME_PERIOD)
