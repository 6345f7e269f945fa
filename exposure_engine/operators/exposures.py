"""The subsession stage: one row per subsession exposed to an experiment.

A *combination* is one in-window assignment joined to one of its variants of the
experiment, to the subsession it tracked, to that subsession's identified session and,
in touched mode, to the touches of the experiment on the same tracking record. The
stage groups combinations by subsession.

Plan shape. The assignment, variant and touch inputs meet on treatment_tracking_id;
the experiment's variants (a small, size-checked dimension) are broadcast into the
variant table first, so only that experiment's rows are shuffled. Touches are reduced
to their first time per record before the join, so repeated touches do not fan out.
The combinations are then shuffled once by subsession id and grouped without another
exchange; only then is the session looked up, one row per subsession, which leaves the
stage hash-partitioned by session_id for the session rollup and the page filter.
Session and subsession attributes (promo, device, is_new, exclusion) ride along in the
stage, so the visitor level never has to join the large session tables again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.labels import alt_control_flag, control_flag, exclusion_flag, non_permanent
from exposure_engine.functions.timecols import ntz, round_to_minute
from exposure_engine.sources.schemas import SUBSESSION_STAGE
from exposure_engine.sources.tables import Sources, conform
from exposure_engine.spec import ExperimentSpec

# Target type of visitor-targeted assignments and tracking type of subsession-tracked ones.
VISITOR_TARGET = 1
SUBSESSION_TRACKING = 2

# Columns the stage carries beyond its declared eleven, for later attribution.
CARRIED = ["first_recorded", "first_touch", "partner_program_promo_id", "is_new", "exclusion_type_id"]


def experiment_keys(spec: ExperimentSpec) -> list[str]:
    """Grouping keys that separate experiments.

    A single-experiment run needs none (feature_id is constant), which lets every
    grouping reuse the partitioning of the join before it.
    """
    return [] if spec.feature_id is not None else ["feature_id"]


def is_counted(spec: ExperimentSpec, after: dt.datetime | None = None) -> Column:
    """Whether an assignment is visitor-targeted, subsession-tracked, non-permanent and recorded in the window.

    The window is inclusive at both ends; its end is midnight at the start of end_date.
    With after, only assignments recorded strictly after that instant count (the later
    part of a window being merged into a stored stage). All predicates reach the scan.
    """
    recorded = F.col("recorded_date")
    in_window = recorded.between(ntz(spec.window_start), ntz(spec.window_end))
    if after is not None:
        in_window = in_window & (recorded > ntz(after))
    return (
        non_permanent(F.col("permanent_treatment"))
        & (F.col("target_type_id") == VISITOR_TARGET)
        & (F.col("tracking_type_id") == SUBSESSION_TRACKING)
        & in_window
    )


def in_window_assignments(assignments: DataFrame, spec: ExperimentSpec, after: dt.datetime | None = None) -> DataFrame:
    """The assignments that count, with the subsession they tracked."""
    return assignments.where(is_counted(spec, after)).select(
        "treatment_tracking_id", F.col("tracking_id").alias("subsession_id"), "recorded_date"
    )


def experiment_variants(variants: DataFrame, feature_id: int | None) -> DataFrame:
    """The variants of one experiment (or all), with their control and alternate-control flags."""
    v = variants if feature_id is None else variants.where(F.col("feature_id") == feature_id)
    return v.select(
        "feature_value_id",
        "feature_id",
        control_flag(F.col("value"), F.col("feature_value_type_id")).alias("fv_is_control"),
        alt_control_flag(F.col("feature_value_type_id")).alias("fv_is_alt_control"),
    )


def assigned_variants(sources: Sources, feature_id: int | None) -> DataFrame:
    """Distinct (tracking record, variant) pairs of the experiment, with the variant's flags.

    Repeated rows are dropped before the record's assignments meet them, already in the tasks
    that read them, so a record holding a large share of the log shuffles one row per task. The
    join then emits at most one row per assignment and distinct variant, never assignment copies
    times variant copies.
    """
    v = sources.as_broadcast("variants", experiment_variants(sources.variants, feature_id))
    pairs = sources.assignment_variants.select("treatment_tracking_id", "feature_value_id").join(v, "feature_value_id")
    return pairs.distinct()


def first_touches(touches: DataFrame, feature_id: int | None, keys: list[str]) -> DataFrame:
    """Earliest touch per tracking record (and experiment, when several are computed).

    Touch time is not limited to the window. Touches carrying another experiment's id
    do not match, because the join key includes the experiment.
    """
    t = touches if feature_id is None else touches.where(F.col("feature_id") == feature_id)
    return t.groupBy("treatment_tracking_id", *keys).agg(F.min("created").alias("first_touch"))


def combinations(sources: Sources, spec: ExperimentSpec, after: dt.datetime | None = None) -> DataFrame:
    """Assignment x variant (x touch) rows of the experiment, with their subsession."""
    keys = experiment_keys(spec)
    c = in_window_assignments(sources.assignments, spec, after).join(
        assigned_variants(sources, spec.feature_id), "treatment_tracking_id"
    )
    if spec.touched:
        touches = first_touches(sources.touches, spec.feature_id, [*keys, *spec.touch_groups])
        c = c.join(touches, ["treatment_tracking_id", *keys])
    else:
        c = c.withColumn("first_touch", F.lit(None).cast("timestamp_ntz"))
    subs = sources.subsessions.select("subsession_id", "session_id", "partner_program_promo_id")
    return c.join(subs, "subsession_id")


def identified_sessions(sessions: DataFrame, clean_only: bool = False) -> DataFrame:
    """Sessions of identified visitors: real_visitor_id neither 0 nor null.

    With clean_only, excluded sessions (any exclusion_type_id other than exactly 0)
    are removed up front as well.
    """
    s = sessions.where(F.col("real_visitor_id") != 0)
    if clean_only:
        s = s.where(F.col("exclusion_type_id") == 0)
    return s


def subsession_stage(sources: Sources, spec: ExperimentSpec) -> DataFrame:
    """One row per exposed subsession, with the declared stage columns plus the carried ones.

    Every aggregate is a min, max or distinct count, so repeated input rows change nothing.
    Each max is independent: a subsession holding control 10 and treatment 11 gets
    variant 11 and the control flag, and counts two variants.
    """
    keys = experiment_keys(spec)
    exposure_time = "first_touch" if spec.touched else "recorded_date"
    feature = [] if "feature_id" in keys else [F.max("feature_id").alias("feature_id")]
    per_subsession = combinations(sources, spec).groupBy(*keys, "subsession_id").agg(
        F.max("feature_value_id").alias("feature_value_id"),
        *feature,
        F.max("fv_is_control").alias("fv_is_control"),
        F.max("fv_is_alt_control").alias("fv_is_alt_control"),
        F.max("session_id").alias("session_id"),
        F.max("partner_program_promo_id").alias("partner_program_promo_id"),
        F.min(exposure_time).alias("first_exposure"),
        F.min("recorded_date").alias("first_recorded"),
        F.min("first_touch").alias("first_touch"),
        F.count_distinct("feature_value_id").cast("int").alias("fv_count"),
    )
    return finish_stage(per_subsession, sources, spec, keys)


def finish_stage(
    per_subsession: DataFrame, sources: Sources, spec: ExperimentSpec, keys: list[str], extra: list[str] = ()
) -> DataFrame:
    """Look up each subsession's identified session, one row per subsession, and round the exposure time.

    Columns named in extra are kept as they are.
    """
    sessions = identified_sessions(sources.sessions, spec.clean_sessions_only)
    stage = per_subsession.join(sessions, "session_id")
    return stage.select(
        *[k for k in keys if k != "feature_id"],
        *[c for c in SUBSESSION_STAGE.fieldNames() if c not in ("fv_date", "se_exclusion_type")],
        round_to_minute(F.col("first_exposure")).alias("fv_date"),
        exclusion_flag(F.col("exclusion_type_id")).alias("se_exclusion_type"),
        *CARRIED,
        *extra,
    )


def stage_columns(stage: DataFrame) -> DataFrame:
    """The declared eleven stage columns, in order."""
    return conform(stage, SUBSESSION_STAGE)
