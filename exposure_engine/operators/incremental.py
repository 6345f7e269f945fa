"""Merging new rows into a stored subsession stage.

Every column of the stage is a minimum, a maximum, a lookup or a distinct count. New
assignments, variants and touches can only add combinations, so a stage row merges with the
row that the new combinations alone would give. For the distinct count, the stored stage also
holds the set of each subsession's variants, which the experiment's few variants bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exposure_engine.operators.exposures import combinations, experiment_keys, finish_stage
from exposure_engine.sources.schemas import STORED_STAGE
from exposure_engine.sources.tables import Sources, conform
from exposure_engine.spec import ExperimentSpec

_LARGEST = ("feature_value_id", "fv_is_control", "fv_is_alt_control")
_SMALLEST = ("fv_date", "first_recorded", "first_touch")
_KEYS = ["feature_id", "subsession_id"]


def stage_with_variants(sources: Sources, spec: ExperimentSpec, after: dt.datetime | None = None) -> DataFrame:
    """The subsession stage of the window (or of its part after `after`), ready to be stored or merged.

    With spec.touch_groups, each group of touches has a stage of its own, told apart by these columns.
    """
    keys, groups = experiment_keys(spec), spec.touch_groups
    feature = [] if keys else [F.max("feature_id").alias("feature_id")]
    per_subsession = combinations(sources, spec, after).groupBy(*keys, *groups, "subsession_id").agg(
        *feature,
        *[F.max(c).alias(c) for c in (*_LARGEST, "session_id", "partner_program_promo_id")],
        F.min("first_touch" if spec.touched else "recorded_date").alias("first_exposure"),
        F.min("recorded_date").alias("first_recorded"),
        F.min("first_touch").alias("first_touch"),
        F.collect_set("feature_value_id").alias("variants"),
    )
    counted = per_subsession.withColumn("fv_count", F.size("variants"))
    stored = StructType([*STORED_STAGE, *[sources.touches.schema[c] for c in groups]])
    return conform(finish_stage(counted, sources, spec, keys, extra=["variants", *groups]), stored)


def merge_stages(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per experiment and subsession of either stage. Each has at most one row per key."""
    both = old.alias("o").join(new.alias("n"), _KEYS, "full")
    variants = F.array_union(F.coalesce("o.variants", F.array().cast("array<long>")), F.coalesce("n.variants", F.array().cast("array<long>")))

    def merged(c: str) -> F.Column:
        if c == "variants":
            return variants
        if c == "fv_count":
            return F.size(variants)
        pick = F.greatest if c in _LARGEST else F.least if c in _SMALLEST else F.coalesce
        return pick(F.col(f"n.{c}"), F.col(f"o.{c}"))

    return both.select(*[F.col(c) if c in _KEYS else merged(c).alias(c) for c in STORED_STAGE.fieldNames()])
