"""Attributing visitors to their entry: promo, channel, region, device names and experiment names.

All lookups here are small, size-checked dimensions joined at visitor grain. Inner
joins drop visitors whose entry does not resolve; the device name is a left join, so
an unknown device keeps the visitor with a null name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.labels import arm_label, default_device, device_usage
from exposure_engine.functions.timecols import ntz
from exposure_engine.sources.schemas import VISITOR_TABLE
from exposure_engine.sources.tables import Sources
from exposure_engine.spec import ExperimentSpec

# Test type of a visitor-level experiment table.
VISITOR_TEST_TYPE = 1

# Reasons a visitor's first subsession cannot be attributed, in the order they are checked.
ENTRY_OK = "ok"
ENTRY_EXCLUDED = "excluded_entry"
ENTRY_NO_PROMO = "no_promo"
ENTRY_NO_CHANNEL = "no_channel"
ENTRY_NO_REGION = "no_region"


def _promos(sources: Sources) -> DataFrame:
    p = sources.promos.select(
        F.col("partner_program_promo_id").alias("first_partner_program_promo_id"),
        "website_country",
        "channel_id",
        "region",
    )
    return sources.as_broadcast("promos", p)


def _channels(sources: Sources) -> DataFrame:
    return sources.as_broadcast("channels", sources.channels.select("channel_id", "channel_group", "channel"))


def attach_entry(visitors: DataFrame, sources: Sources) -> DataFrame:
    """Keep visitors whose first session is valid (exclusion_type_id exactly 0) and whose
    entry promo, its channel and its region all resolve; add country, channel and region."""
    v = visitors.where(F.col("first_exclusion_type_id") == 0)
    v = v.join(_promos(sources), "first_partner_program_promo_id")
    v = v.join(_channels(sources), "channel_id")
    return v.where(F.col("region").isNotNull())


def entry_status(visitors: DataFrame, sources: Sources) -> DataFrame:
    """Every visitor with the first failing entry check, or 'ok'."""
    promos = _promos(sources).withColumn("promo_found", F.lit(True))
    channels = _channels(sources).select("channel_id", F.lit(True).alias("channel_found"))
    v = visitors.join(promos, "first_partner_program_promo_id", "left").join(channels, "channel_id", "left")
    status = (
        F.when(~F.coalesce(F.col("first_exclusion_type_id") == 0, F.lit(False)), F.lit(ENTRY_EXCLUDED))
        .when(F.col("promo_found").isNull(), F.lit(ENTRY_NO_PROMO))
        .when(F.col("channel_found").isNull(), F.lit(ENTRY_NO_CHANNEL))
        .when(F.col("region").isNull(), F.lit(ENTRY_NO_REGION))
        .otherwise(F.lit(ENTRY_OK))
    )
    return v.withColumn("entry_status", status)


def visitor_stage_columns(visitors: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """The nineteen visitor-stage columns from an attributed visitor rollup."""
    return visitors.select(
        F.lit(VISITOR_TEST_TYPE).alias("test_type_id"),
        F.col("real_visitor_id").alias("visitor_id"),
        "shopper_key",
        F.col("first_is_new").alias("is_new"),
        F.col("first_partner_program_promo_id").alias("partner_program_promo_id"),
        "website_country",
        "channel_group",
        "channel",
        "region",
        default_device(F.col("first_device_type_id")).alias("initial_device_type_id"),
        device_usage(F.col("uses_small_mobile"), F.col("uses_tablet")).alias("used_device_type"),
        F.col("feature_id").alias("test_id"),
        F.col("first_feature_value_id").alias("test_sub_id"),
        arm_label(F.col("first_fv_is_control"), F.col("first_fv_is_alt_control")).alias("control_test"),
        "is_filtered_out",
        F.col("first_subsession_id").alias("first_subsession_id"),
        F.col("first_fv_date").alias("touch_date"),
        ntz(spec.stamp).alias("record_update_stamp"),
        "session_exclusion_type",
    )


def not_excluded(visitor_stage: DataFrame) -> DataFrame:
    """Drop visitors with any excluded session in the stage."""
    return visitor_stage.where(F.col("session_exclusion_type") == 0)


def attach_names(visitor_stage: DataFrame, sources: Sources) -> DataFrame:
    """Published rows: not-excluded visitors with experiment, variant and device names.

    A missing experiment or variant row drops the visitor; an unknown device keeps it.
    """
    experiments = sources.as_broadcast(
        "experiments", sources.experiments.select(F.col("feature_id").alias("test_id"), F.col("description").alias("test_name"))
    )
    variants = sources.as_broadcast(
        "variants",
        sources.variants.select(F.col("feature_value_id").alias("test_sub_id"), F.col("description").alias("test_sub_name")),
    )
    devices = sources.as_broadcast(
        "device_types",
        sources.device_types.select(
            F.col("device_type_id").alias("initial_device_type_id"), F.col("device_type").alias("initial_device_type")
        ),
    )
    v = not_excluded(visitor_stage).join(experiments, "test_id").join(variants, "test_sub_id")
    v = v.join(devices, "initial_device_type_id", "left")
    v = v.withColumn("exposed_to_test", F.lit(1)).withColumnRenamed("is_filtered_out", "is_hopper")
    return v.select(*VISITOR_TABLE.fieldNames())
