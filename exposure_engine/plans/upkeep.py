"""Named data-quality, identity and distribution jobs, as functions of (spark, source_root).

Jobs that must leave a table behind write it into a fresh folder under the session's
shared root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposure_engine.functions.timecols import epoch_seconds
from exposure_engine.operators import distributions, erasure, exposures, identity, incremental, profiles, quality, reports, traffic
from exposure_engine.plans import job
from exposure_engine.plans.standard import CHECKOUT_PAGES, MAIN_EXPERIMENT, STANDARD, WINDOW_END, WINDOW_START, sources
from exposure_engine.plans.visitor_table import visitor_table
from exposure_engine.session import FileSystem, new_run_folder
from exposure_engine.sources.audit import next_run_id
from exposure_engine.sources.bucketed import BucketedTable
from exposure_engine.sources.published import publish_experiments, publish_visitors, read_published, return_to_version, stored_versions
from exposure_engine.sources.schemas import STORED_STAGE
from exposure_engine.sources.tables import load_sources

TOP_PAGES = 20


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


# -- validation and hygiene ----------------------------------------------------------


def source_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: rows, null and repeated first-column values, exact repeats.

    Every table's stored schema is verified against its declaration first; the report
    is written as a table.
    """
    src = load_sources(spark, root, verify=True)
    return _written(spark, quality.source_validation(src), f"{new_run_folder(spark, 'source_validation')}/report")


def quarantine_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Split tracking records into a clean table and a quarantine table with reasons; returns the quarantine."""
    src = load_sources(spark, root, tables=("assignments", "assignment_variants", "variants", "subsessions"))
    base = new_run_folder(spark, "quarantine_assignments")
    classified = _written(spark, quality.classify_assignments(src), f"{base}/classified")
    quality.clean_assignments(classified).write.parquet(f"{base}/clean")
    return _written(spark, quality.quarantined_assignments(classified), f"{base}/quarantine")


def duplicate_assignment_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_assignment_report(load_sources(spark, root, tables=("assignments",)).assignments)


def orphan_reference_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_reference_counts(sources(spark, root))


def multi_variant_tracking_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_variant_tracking_report(load_sources(spark, root, tables=("assignment_variants", "variants")))


def mismatched_touch_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.mismatched_touch_report(load_sources(spark, root, tables=("touches", "assignment_variants", "variants")))


def late_page_view_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_page_view_report(load_sources(spark, root, tables=("page_views",)).page_views)


def dedup_page_views(spark: SparkSession, root: str) -> DataFrame:
    """The navigation log without exact repeats, written partitioned by view date."""
    pv = load_sources(spark, root, tables=("page_views",)).page_views
    out = quality.dedup_rows(pv).withColumn("view_date", F.to_date("time_stamp"))
    stored = _written(spark, out, f"{new_run_folder(spark, 'dedup_page_views')}/page_views", partition_by="view_date")
    return stored.select(*pv.columns)


def dedup_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The assignment log with exact repeats removed, written as a table."""
    a = load_sources(spark, root, tables=("assignments",)).assignments
    return _written(spark, quality.dedup_rows(a), f"{new_run_folder(spark, 'dedup_assignments')}/assignments")


def shared_shopper_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_shopper_keys(load_sources(spark, root, tables=("shoppers",)).shoppers)


# -- persons -------------------------------------------------------------------------


def visitor_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Visitor ids linked through shared shopper accounts, with their component and its size."""
    shoppers = load_sources(spark, root, tables=("shoppers",)).shoppers
    return identity.visitor_components(spark, shoppers, new_run_folder(spark, "visitor_identity_components"))


def person_arm_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Persons of the main experiment whose linked visitor ids were published in different arms."""
    src = sources(spark, root)
    comps = identity.visitor_components(spark, src.shoppers, new_run_folder(spark, "person_arm_conflicts"))
    return identity.person_arm_conflicts(visitor_table(src, STANDARD), comps)


# Accounts whose owners asked to be forgotten; stands in for a list of requests.
ERASURE_REQUESTS = "shopper_key % 50 = 0"


def erase_persons(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven logs without the rows about persons who asked to be forgotten, remove the
    persons from every published table, and report the rows of each log."""
    src = sources(spark, root)
    folder = new_run_folder(spark, "erase_persons")
    requested = F.expr(ERASURE_REQUESTS)
    components = identity.visitor_components(spark, src.shoppers, f"{folder}/components")
    visitors = _written(spark, erasure.persons_behind(src.shoppers, components, requested), f"{folder}/erased_visitors")

    results, audit = f"{folder}/published", f"{folder}/audit"
    ids = job.run_all_experiments(spark, src, STANDARD, results, audit, f"{folder}/scratch")
    left = read_published(spark, results).join(visitors, "visitor_id", "left_anti")
    publish_experiments(spark, left, results, ids, next_run_id(spark, audit), keep=1)  # earlier versions hold the persons too

    counts = []
    for log, marked in erasure.marked_logs(src, visitors, requested).items():
        stored = _written(spark, marked, f"{folder}/marked/{log}")
        _written(spark, stored.where(~F.col(erasure.ERASED)).drop(erasure.ERASED), f"{folder}/logs/{log}.parquet")
        rows, erased = stored.agg(F.count("*"), F.count_if(erasure.ERASED)).first()
        counts.append((log, rows, erased, rows - erased))
    for scratch in ("marked", "components", "erased_visitors"):  # they say who was erased
        FileSystem(spark).delete_own(f"{folder}/{scratch}")
    return spark.createDataFrame(counts, "table_name string, row_count long, erased long, kept long")


# -- publishing by versions ------------------------------------------------------------

WEEKLY_ENDS = tuple(WINDOW_END - dt.timedelta(weeks=w) for w in range(5, -1, -1))


def publish_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Publish the main experiment week by week, then return readers to the week before the last.

    One row per version ever published, with what it changed; only the newest versions are stored.
    """
    src, results = sources(spark, root), f"{new_run_folder(spark, 'publish_rollback')}/published"
    log = []
    for version, end in enumerate(WEEKLY_ENDS, 1):
        publish_visitors(spark, visitor_table(src, STANDARD.replace(end_date=end)), results, MAIN_EXPERIMENT, run_id=version)
        now = read_published(spark, results, MAIN_EXPERIMENT)
        before = read_published(spark, results, MAIN_EXPERIMENT, version - 1) if version > 1 else now.limit(0)
        log.append((version, end, *reports.visitor_changes(before, now).first()))
    return_to_version(spark, results, MAIN_EXPERIMENT, len(WEEKLY_ENDS) - 1)
    stored, current = stored_versions(spark, results, MAIN_EXPERIMENT)
    columns = "version int, end_date date, visitors long, added long, removed long, changed long, stored boolean, current boolean"
    return spark.createDataFrame([(*row, row[0] in stored, row[0] == current) for row in log], columns)


# -- sessions --------------------------------------------------------------------------


def session_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each session began and ended, its first and last page, and which visit it was."""
    src = load_sources(spark, root, tables=("sessions", "page_views"))
    return profiles.session_timeline(src.sessions, src.page_views)


def invalid_traffic_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each session is invalid traffic, those of unknown status included."""
    return traffic.invalid_traffic_scores(load_sources(spark, root, tables=("sessions",)).sessions)


# -- distributions -------------------------------------------------------------------


def _delay_seconds(spark: SparkSession, root: str) -> DataFrame:
    stage = exposures.subsession_stage(sources(spark, root), STANDARD)
    return stage.select(
        "feature_value_id", (epoch_seconds(F.col("first_touch")) - epoch_seconds(F.col("first_recorded"))).alias("s")
    )


def exposure_delay_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 95th percentile and maximum of assignment-to-touch seconds per variant."""
    q = distributions.exact_quantiles(
        spark, _delay_seconds(spark, root), "feature_value_id", "s", [0.5, 0.95], new_run_folder(spark, "exposure_delay")
    )
    return q.select(
        "feature_value_id", F.col("n").alias("subsessions"), F.col("q50").alias("median_seconds"),
        F.col("q95").alias("p95_seconds"), F.col("max_v").alias("max_seconds"),
    )


def approx_touch_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    q = distributions.approx_quantiles(_delay_seconds(spark, root), "feature_value_id", "s", [0.5, 0.95])
    return q.select("feature_value_id", F.col("n").alias("subsessions"), F.col("q50").alias("median_seconds"),
                    F.col("q95").alias("p95_seconds"))


def _identified_links(src) -> DataFrame:
    """Assignments of subsession-tracked records linked to identified visitors."""
    a = src.assignments.where(F.col("tracking_type_id") == exposures.SUBSESSION_TRACKING).select(
        "treatment_tracking_id", F.col("tracking_id").alias("subsession_id"), "recorded_date"
    )
    subs = src.subsessions.select("subsession_id", "session_id")
    sess = exposures.identified_sessions(src.sessions).select("session_id", "real_visitor_id")
    return a.join(subs, "subsession_id").join(sess, "session_id")


def approx_distinct_visitors_per_variant(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct identified visitors per variant over the whole assignment log."""
    src = load_sources(spark, root, tables=("assignments", "assignment_variants", "variants", "subsessions", "sessions"))
    links = src.assignment_variants.join(_identified_links(src), "treatment_tracking_id")
    per_variant = links.groupBy("feature_value_id").agg(distributions.approx_distinct("real_visitor_id").alias("visitors"))
    v = src.as_broadcast("variants", src.variants.select("feature_value_id", "feature_id"))
    return per_variant.join(v, "feature_value_id").select("feature_value_id", "feature_id", "visitors")


def approx_sessions_per_page(spark: SparkSession, root: str) -> DataFrame:
    pv = load_sources(spark, root, tables=("page_views",)).page_views
    return pv.groupBy("page_spot_id").agg(
        F.count(F.lit(1)).alias("views"), distributions.approx_distinct("session_id").alias("sessions")
    )


def top_pages_by_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The pages viewed by the most distinct sessions (a top-k report), checkout pages flagged."""
    pv = load_sources(spark, root, tables=("page_views",)).page_views
    counts = pv.groupBy("page_spot_id").agg(F.count_distinct("session_id").alias("sessions"))
    top = counts.orderBy(F.desc("sessions"), F.asc("page_spot_id")).limit(TOP_PAGES)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("page_spot_id"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "page_spot_id", "sessions",
        F.col("page_spot_id").isin(list(CHECKOUT_PAGES)).alias("is_checkout"),
    )


# First and last activity date of the daily readout: the window's dates before its end.
ACTIVITY_FIRST = WINDOW_START
ACTIVITY_LAST = WINDOW_END - dt.timedelta(days=1)


def approx_daily_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct identified visitors with an assignment per day, all experiments."""
    src = load_sources(spark, root, tables=("assignments", "subsessions", "sessions"))
    links = _identified_links(src).withColumn("activity_date", F.to_date("recorded_date"))
    links = links.where(F.col("activity_date").between(F.lit(ACTIVITY_FIRST.isoformat()).cast("date"), F.lit(ACTIVITY_LAST.isoformat()).cast("date")))
    return links.groupBy("activity_date").agg(distributions.approx_distinct("real_visitor_id").alias("visitors"))


# -- incremental stage ---------------------------------------------------------------

# The stored part of the window in the upsert demonstration ends here (inclusive).
UPSERT_SPLIT = dt.date(2025, 3, 31)
UPSERT_BUCKETS = 16


def subsession_stage_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the touched stage for the window up to the split date, then merge the later
    assignments into it by subsession id; the result equals the full-window stage."""
    src = sources(spark, root)
    first = STANDARD.replace(end_date=UPSERT_SPLIT)
    folder = new_run_folder(spark, "subsession_stage_upsert")
    stage = BucketedTable(spark, folder, STORED_STAGE, "subsession_id", UPSERT_BUCKETS)
    stage.replace(incremental.stage_with_variants(src, first), list(range(UPSERT_BUCKETS)))
    stage.update(incremental.stage_with_variants(src, STANDARD, after=first.window_end), incremental.merge_stages)
    return exposures.stage_columns(stage.read())
