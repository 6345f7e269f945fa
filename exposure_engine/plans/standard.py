"""The shop's standard exposure readout, as named jobs of (spark, source_root).

The standard readout covers the main experiment, 4001, over the window 2025-03-08 to
2025-04-19 in touched mode, stamped with run time 2025-05-02 00:00:00; its page-filtered
variants use the checkout pages 21 to 25. Jobs that publish or audit write into a
fresh folder under the session's shared root (see exposure_engine.session).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.functions.labels import arm_label
from exposure_engine.functions.timecols import minute_boundaries
from exposure_engine.operators import attribution, exposures, pages, visitors
from exposure_engine.operators.profiles import visitor_device_profile as device_profile
from exposure_engine.plans import job
from exposure_engine.plans.visitor_table import build_stages, visitor_rollup as rollup_visitors, visitor_table
from exposure_engine.session import new_run_folder
from exposure_engine.sources.audit import read_audit
from exposure_engine.sources.published import read_published
from exposure_engine.sources.tables import Sources, load_sources
from exposure_engine.spec import ASSIGNED, FIRST_BY_TIME, PAGE_WINDOW_ID_BOUNDS, ExperimentSpec

MAIN_EXPERIMENT = 4001
WINDOW_START = dt.date(2025, 3, 8)
WINDOW_END = dt.date(2025, 4, 19)
RUN_TS = dt.datetime(2025, 5, 2)
CHECKOUT_PAGES = (21, 22, 23, 24, 25)

STANDARD = ExperimentSpec(MAIN_EXPERIMENT, WINDOW_START, WINDOW_END, run_ts=RUN_TS)
STANDARD_ASSIGNED = STANDARD.replace(mode=ASSIGNED)


def sources(spark: SparkSession, root: str) -> Sources:
    return load_sources(spark, root)


class Workspace:
    """Result root, audit log and scratch of one call, under the shared root."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        base = new_run_folder(spark, label)
        self.results = f"{base}/published"
        self.audit = f"{base}/audit"
        self.scratch = f"{base}/scratch"


def _published_by_job(spark: SparkSession, root: str, spec: ExperimentSpec, label: str) -> DataFrame:
    ws = Workspace(spark, label)
    job.run_visitor_job(spark, sources(spark, root), spec, ws.results, ws.audit, ws.scratch)
    return read_published(spark, ws.results, spec.feature_id)


def _all_published_by_job(spark: SparkSession, root: str, spec: ExperimentSpec, label: str) -> DataFrame:
    ws = Workspace(spark, label)
    job.run_all_experiments(spark, sources(spark, root), spec, ws.results, ws.audit, ws.scratch)
    return read_published(spark, ws.results)


# -- subsession stage and its parts ------------------------------------------------


def touched_subsession_stage(spark: SparkSession, root: str) -> DataFrame:
    """Subsessions touched in the main experiment within the window."""
    return exposures.stage_columns(exposures.subsession_stage(sources(spark, root), STANDARD))


def assigned_subsession_stage(spark: SparkSession, root: str) -> DataFrame:
    """Subsessions assigned in the main experiment within the window, touched or not."""
    return exposures.stage_columns(exposures.subsession_stage(sources(spark, root), STANDARD_ASSIGNED))


def _touched_stage(spark: SparkSession, root: str) -> tuple[Sources, DataFrame]:
    src = sources(spark, root)
    return src, exposures.subsession_stage(src, STANDARD)


def first_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each touched visitor's stage row with the smallest subsession id."""
    _, stage = _touched_stage(spark, root)
    first = visitors.first_exposure(exposures.stage_columns(stage), [])
    return first.select(
        "real_visitor_id", "subsession_id", "session_id", "feature_value_id", "feature_id", "fv_is_control",
        "fv_is_alt_control", "fv_date", "fv_count", "device_type_id", "se_exclusion_type",
    )


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per session of the touched stage: first subsession, exclusion, hopper code, variant, device."""
    _, stage = _touched_stage(spark, root)
    return visitors.session_rollup(stage, []).select(
        "session_id", "real_visitor_id", "subsession_id", "session_exclusion_type", "session_hopper",
        "feature_value_id", "device_type_id",
    )


def visitor_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor of the touched stage: first subsession, shopper key, devices, exclusion, hopper code."""
    src, stage = _touched_stage(spark, root)
    return visitors.visitor_rollup_columns(rollup_visitors(stage, src, STANDARD))


def visitor_stage(spark: SparkSession, root: str) -> DataFrame:
    """Touched visitors attributed to their first subsession, before later exclusions."""
    return build_stages(sources(spark, root), STANDARD).visitor_stage


def exposures_ranked_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's touched subsessions numbered by exposure time."""
    _, stage = _touched_stage(spark, root)
    ranked = visitors.rank_exposures_by_time(stage, [])
    return ranked.select("real_visitor_id", "subsession_id", "session_id", "feature_value_id", "fv_date",
                         F.col("exposure_rank").cast("int").alias("exposure_rank"))


def touch_delay_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per touched subsession: first assignment, first touch, and minute boundaries between them."""
    _, stage = _touched_stage(spark, root)
    return stage.select(
        "subsession_id",
        "first_recorded",
        "first_touch",
        minute_boundaries(F.col("first_recorded"), F.col("first_touch")).alias("minute_boundaries"),
    )


def visitor_entry_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Whether each touched visitor's first subsession resolves to a clean session, promo, channel and region."""
    src, stage = _touched_stage(spark, root)
    v = attribution.entry_status(rollup_visitors(stage, src, STANDARD), src)
    return v.select(F.col("real_visitor_id").alias("visitor_id"), "first_subsession_id", "entry_status")


# -- page filter -------------------------------------------------------------------


def page_hit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that viewed a checkout page within the window."""
    src = load_sources(spark, root, tables=("page_views",))
    return pages.page_hit_sessions(src.page_views, CHECKOUT_PAGES, STANDARD.window_start, STANDARD.window_end)


def page_filtered_subsessions(spark: SparkSession, root: str) -> DataFrame:
    """Touched-stage subsessions of sessions that viewed a checkout page in the window."""
    src, stage = _touched_stage(spark, root)
    spec = STANDARD.replace(pages=CHECKOUT_PAGES)
    return exposures.stage_columns(pages.apply_page_filter(stage, src.page_views, spec))


def navigation_id_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Navigation ids probed in the first two minutes of the window's two dates."""
    src = load_sources(spark, root, tables=("page_views",))
    return pages.navigation_id_bounds(src.page_views, WINDOW_START, WINDOW_END)


# -- published visitor tables ------------------------------------------------------


def visitor_table_touched(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: run the audited touched job for the main experiment and read back what it published."""
    return _published_by_job(spark, root, STANDARD, "visitor_table_touched")


def visitor_table_assigned(spark: SparkSession, root: str) -> DataFrame:
    return _published_by_job(spark, root, STANDARD_ASSIGNED, "visitor_table_assigned")


def visitor_table_touched_pages(spark: SparkSession, root: str) -> DataFrame:
    return _published_by_job(spark, root, STANDARD.replace(pages=CHECKOUT_PAGES), "visitor_table_touched_pages")


def visitor_table_assigned_pages(spark: SparkSession, root: str) -> DataFrame:
    return _published_by_job(spark, root, STANDARD_ASSIGNED.replace(pages=CHECKOUT_PAGES), "visitor_table_assigned_pages")


def visitor_table_id_bounds(spark: SparkSession, root: str) -> DataFrame:
    spec = STANDARD.replace(pages=CHECKOUT_PAGES, page_window=PAGE_WINDOW_ID_BOUNDS)
    return _published_by_job(spark, root, spec, "visitor_table_id_bounds")


def visitor_table_clean_sessions_only(spark: SparkSession, root: str) -> DataFrame:
    return _published_by_job(spark, root, STANDARD.replace(clean_sessions_only=True), "visitor_table_clean_sessions_only")


def visitor_table_without_alt_control(spark: SparkSession, root: str) -> DataFrame:
    return visitor_table(sources(spark, root), STANDARD.replace(drop_alt_control=True))


def visitor_table_first_by_time(spark: SparkSession, root: str) -> DataFrame:
    return visitor_table(sources(spark, root), STANDARD.replace(first_by=FIRST_BY_TIME))


def visitor_table_all_experiments(spark: SparkSession, root: str) -> DataFrame:
    return _all_published_by_job(spark, root, STANDARD, "visitor_table_all_experiments")


def visitor_table_all_experiments_assigned(spark: SparkSession, root: str) -> DataFrame:
    return _all_published_by_job(spark, root, STANDARD_ASSIGNED, "visitor_table_all_experiments_assigned")


def visitor_table_all_experiments_pages(spark: SparkSession, root: str) -> DataFrame:
    return _all_published_by_job(spark, root, STANDARD.replace(pages=CHECKOUT_PAGES), "visitor_table_all_experiments_pages")


def visitor_table_by_time_pages(spark: SparkSession, root: str) -> DataFrame:
    spec = STANDARD.replace(pages=CHECKOUT_PAGES, first_by=FIRST_BY_TIME)
    return _published_by_job(spark, root, spec, "visitor_table_by_time_pages")


# -- run control: audit, replace, restart, text entry point -------------------------


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit row of one completed standard touched run with xday 7 and no pages."""
    ws = Workspace(spark, "run_audit")
    result = job.run_visitor_job(spark, sources(spark, root), STANDARD.replace(xday=7), ws.results, ws.audit, ws.scratch)
    return read_audit(spark, ws.audit).where(F.col("run_id") == result.run_id)


# A window with no assignments at all, used to show that an empty rerun still replaces.
EMPTY_DAY = dt.date(2026, 1, 1)


def publish_rerun_replace(spark: SparkSession, root: str) -> DataFrame:
    """Three runs under one result root: 4001, then 4002, then 4001 over an empty window.

    Everything readable under the root afterwards is the 4002 result; 4001's folder
    remains, empty, with the full schema.
    """
    ws = Workspace(spark, "publish_rerun_replace")
    src = sources(spark, root)
    job.run_visitor_job(spark, src, STANDARD, ws.results, ws.audit, ws.scratch)
    job.run_visitor_job(spark, src, STANDARD.replace(feature_id=4002), ws.results, ws.audit, ws.scratch)
    empty = STANDARD.replace(start_date=EMPTY_DAY, end_date=EMPTY_DAY)
    job.run_visitor_job(spark, src, empty, ws.results, ws.audit, ws.scratch)
    return read_published(spark, ws.results)


def restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped after its subsession stage, then started again, publishes the full result."""
    ws = Workspace(spark, "restart_after_stop")
    src = sources(spark, root)
    try:
        job.run_visitor_job(spark, src, STANDARD, ws.results, ws.audit, ws.scratch, stop_after=job.STAGE_SUBSESSIONS)
    except job.JobStopped:
        pass
    job.run_visitor_job(spark, src, STANDARD, ws.results, ws.audit, ws.scratch)
    return read_published(spark, ws.results, MAIN_EXPERIMENT)


def entry_point_run(spark: SparkSession, root: str) -> DataFrame:
    """The text entry point called as '2025-03-08', '2025-04-19', '4001', '1', '30', '3'.

    A one-character page list means no page filter, so this publishes the flagship rows.
    """
    ws = Workspace(spark, "entry_point_run")
    return job.run_from_text(
        spark, root, "2025-03-08", "2025-04-19", "4001", "1", "30", "3", ws.results, ws.audit, ws.scratch, run_ts=RUN_TS
    )


# -- lookups -----------------------------------------------------------------------


def variant_arm_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every variant classified as control, alternate control or treatment."""
    src = load_sources(spark, root, tables=("variants",))
    v = exposures.experiment_variants(src.variants, None)
    return v.select("feature_value_id", "feature_id", "fv_is_control", "fv_is_alt_control",
                    arm_label(F.col("fv_is_control"), F.col("fv_is_alt_control")).alias("control_test"))


def visitor_shopper_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's shopper account: the largest of their keys, and how many keys they have."""
    src = load_sources(spark, root, tables=("shoppers",))
    return visitors.visitor_shopper_keys(src.shoppers)


def visitor_device_profile(spark: SparkSession, root: str) -> DataFrame:
    """Device use of every identified visitor over all their sessions."""
    return device_profile(sources(spark, root))


def touched_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Tracking records whose assigned experiment was touched, with first and last touch, all experiments."""
    src = load_sources(spark, root, tables=("assignment_variants", "variants", "touches"))
    recs = src.assignment_variants.join(
        src.as_broadcast("variants", src.variants.select("feature_value_id", "feature_id")), "feature_value_id"
    ).select("treatment_tracking_id", "feature_id").distinct()
    touch = src.touches.groupBy("treatment_tracking_id", "feature_id").agg(
        F.min("created").alias("first_touch"), F.max("created").alias("last_touch")
    )
    return touch.join(recs, ["treatment_tracking_id", "feature_id"], "left_semi")
