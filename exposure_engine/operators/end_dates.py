"""Published visitors for every end date of a window, from one sweep over the days of change.

A visitor's published row depends on the subsessions recorded so far. It can only change on the
days on which one of them enters the window. So each visitor is followed over those days, and
only entering, leaving and changing arms are passed on. Their running total gives the count of
every end date; nothing is repeated per end date.

Two facts keep the sweep to running minimums and maximums. A visitor hops exactly if they have
met two variants. And the first subsession's arm follows from the flags gathered so far on the
subsession with the smallest id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.labels import arm_label, exclusion_flag
from exposure_engine.functions.timecols import date_lit
from exposure_engine.operators.attribution import attach_entry
from exposure_engine.operators.exposures import combinations, identified_sessions
from exposure_engine.sources.tables import Sources
from exposure_engine.spec import ExperimentSpec


def _entry_days(sources: Sources, spec: ExperimentSpec, first_end: dt.date) -> DataFrame:
    """Per subsession and end date from which more of it counts: what is new, with its session."""
    day = F.to_date("recorded_date")
    # a window ends at the first instant of its end date, inclusive
    enters = F.when(F.col("recorded_date") == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    rows = combinations(sources, spec).groupBy("subsession_id", F.greatest(enters, date_lit(first_end)).alias("end_date"))
    rows = rows.agg(
        *[F.max(c).alias(c) for c in ("session_id", "partner_program_promo_id", "feature_id", "feature_value_id", "fv_is_control", "fv_is_alt_control")],
        F.min("feature_value_id").alias("smallest_variant"),
    )
    return rows.join(identified_sessions(sources.sessions, spec.clean_sessions_only), "session_id")


def _followed(entered: DataFrame) -> DataFrame:
    """Per visitor and day of change, their state from then on and the day of the next change."""
    so_far = Window.partitionBy("subsession_id").orderBy("end_date")
    flags = entered.withColumns({c: F.max(c).over(so_far) for c in ("fv_is_control", "fv_is_alt_control")})
    visitor = Window.partitionBy("real_visitor_id")
    until = visitor.orderBy("end_date")  # all rows of a day count on that day
    # the newest row of the smallest subsession id
    first = F.struct(-F.col("subsession_id"), F.col("end_date"))
    carried = F.struct("partner_program_promo_id", "exclusion_type_id", "fv_is_control", "fv_is_alt_control")
    state = flags.select(
        "real_visitor_id", "end_date", "feature_id",
        F.max_by(carried, first).over(until).alias("first"),
        F.max(exclusion_flag(F.col("exclusion_type_id"))).over(until).alias("excluded"),
        (F.min("smallest_variant").over(until) != F.max("feature_value_id").over(until)).alias("hopper"),
        F.lead("end_date").over(until).alias("next"),
    )
    # rows of one day are alike but for the day that follows; the last of them has it
    return state.where(F.col("next").isNull() | (F.col("next") > F.col("end_date")))


def published_by_end_date(sources: Sources, spec: ExperimentSpec, first_end: dt.date) -> DataFrame:
    """Per end date from first_end to spec.end_date and arm: visitors that a run with that end
    date would publish, and how many of them hop. Runs publish the first exposure by id, of one experiment."""
    states = _followed(_entry_days(sources, spec, first_end)).where(F.col("excluded") == 0)
    states = states.withColumns({f"first_{c}": F.col(f"first.{c}") for c in ("partner_program_promo_id", "exclusion_type_id")})
    named = sources.as_broadcast("experiments", sources.experiments.select("feature_id"))
    states = attach_entry(states, sources).join(named, "feature_id", "left_semi")
    arm = arm_label(F.col("first.fv_is_control"), F.col("first.fv_is_alt_control")).alias("control_test")
    steps = F.array(F.struct(F.col("end_date"), F.lit(1).alias("step")), F.struct(F.col("next").alias("end_date"), F.lit(-1).alias("step")))
    changes = states.select(arm, F.col("hopper").cast("int").alias("hopper"), F.explode(steps).alias("s")).where(F.col("s.end_date").isNotNull())
    changes = changes.groupBy("control_test", "s.end_date").agg(F.sum("s.step").alias("visitors"), F.sum(F.col("s.step") * F.col("hopper")).alias("hoppers"))

    # from here on there is at most one row per arm and end date
    dates = F.explode(F.sequence(date_lit(first_end), date_lit(spec.end_date))).alias("end_date")
    grid = changes.select("control_test").distinct().select("control_test", dates)
    running = Window.partitionBy("control_test").orderBy("end_date")
    totals = grid.join(changes, ["control_test", "end_date"], "left").select(
        "end_date", "control_test", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in ("visitors", "hoppers")]
    )
    return totals.where(F.col("visitors") > 0)
