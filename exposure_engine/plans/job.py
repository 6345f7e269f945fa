"""The audited visitor job: stage by stage, with a run audit row and a published result.

Each stage is written as a Parquet table in the run's own folder under the shared root
and read back, which cuts the lineage (a lost executor recomputes from the stored
stage, not from the raw logs), gives exact stage counts without recomputation, and
lets the audit time every stage. The published folder is replaced only after every
stage has succeeded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.plans.visitor_table import exposure_stage, page_filtered_stage, published_rows, visitor_stage
from exposure_engine.session import FileSystem
from exposure_engine.sources.audit import RunAudit, minute_boundaries_between, next_run_id, write_versions
from exposure_engine.sources.published import publish_experiments, publish_visitors, read_published
from exposure_engine.sources.tables import Sources, load_sources
from exposure_engine.spec import ExperimentSpec, parse_run_args

STAGE_SUBSESSIONS = "subsessions"
STAGE_PAGES = "pages"
STAGE_VISITORS = "visitors"


class JobStopped(RuntimeError):
    """Raised when a run is asked to stop after a given stage; nothing has been published."""


@dataclass
class JobResult:
    run_id: int
    result_root: str
    audit_path: str
    counts: dict


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _now() -> dt.datetime:
    return dt.datetime.now()


def run_visitor_job(
    spark: SparkSession,
    sources: Sources,
    spec: ExperimentSpec,
    result_root: str,
    audit_path: str,
    scratch_root: str,
    stop_after: str | None = None,
) -> JobResult:
    """Run one experiment's visitor job and publish its table under result_root.

    The spec has been validated when it was built, so a bad mode or window fails
    before anything is read or written. stop_after ends the run after the named stage,
    leaving its audit row at completed 0 and the previous published result in place.
    """
    if spec.feature_id is None:
        raise ValueError("run_visitor_job publishes one experiment; use run_all_experiments")
    audit = RunAudit.open(spark, audit_path, spec)
    scratch = f"{scratch_root.rstrip('/')}/{audit.run_id}"
    fs = FileSystem(spark)

    t = _now()
    stage = _materialize(spark, exposure_stage(sources, spec), f"{scratch}/{STAGE_SUBSESSIONS}")
    n_sub = stage.count()
    audit.record(subsession_cnt=n_sub, time_subsession=minute_boundaries_between(t, _now()))
    if stop_after == STAGE_SUBSESSIONS:
        raise JobStopped(f"run {audit.run_id} stopped after the subsession stage")

    t = _now()
    filtered = stage
    n_after = n_sub
    if spec.pages:
        filtered = _materialize(spark, page_filtered_stage(stage, sources, spec), f"{scratch}/{STAGE_PAGES}")
        n_after = filtered.count()
    audit.record(after_page_filtering_cnt=n_after, time_pagespots_filters=minute_boundaries_between(t, _now()))
    if stop_after == STAGE_PAGES:
        raise JobStopped(f"run {audit.run_id} stopped after the page filter")

    t = _now()
    vstage = _materialize(spark, visitor_stage(filtered, sources, spec), f"{scratch}/{STAGE_VISITORS}")
    counts = vstage.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("session_exclusion_type") == 0).alias("kept")).first()
    audit.record(visitor_count=counts["n"], time_visitor_table=minute_boundaries_between(t, _now()))
    if stop_after == STAGE_VISITORS:
        raise JobStopped(f"run {audit.run_id} stopped after the visitor stage")

    t = _now()
    publish_visitors(spark, published_rows(vstage, sources), result_root, spec.feature_id, audit.run_id)
    audit.record(final_count=counts["kept"], time_table_creation=minute_boundaries_between(t, _now()), completed=1)
    fs.delete_own(scratch)
    return JobResult(
        audit.run_id,
        result_root,
        audit_path,
        {"subsession_cnt": n_sub, "after_page_filtering_cnt": n_after, "visitor_count": counts["n"], "final_count": counts["kept"]},
    )


def experiment_ids(sources: Sources) -> list[int]:
    """Every experiment that has variants (a small, bounded list from a dimension)."""
    return [r[0] for r in sources.variants.select("feature_id").distinct().orderBy("feature_id").collect()]


def run_all_experiments(
    spark: SparkSession, sources: Sources, spec: ExperimentSpec, result_root: str, audit_path: str, scratch_root: str
) -> list[int]:
    """Run the job for every experiment at once: one plan, one folder and one audit row per experiment.

    Each experiment is computed from its own stage, exactly as if run alone.
    """
    spec = spec.replace(feature_id=None)
    ids = experiment_ids(sources)
    first_id = next_run_id(spark, audit_path)
    audits = {
        fid: RunAudit.open(spark, audit_path, spec.replace(feature_id=fid), run_id=first_id + i, write=False)
        for i, fid in enumerate(ids)
    }
    write_versions(spark, audit_path, list(audits.values()))
    scratch = f"{scratch_root.rstrip('/')}/{first_id}"

    def per_feature(df: DataFrame, *aggs) -> dict:
        return {r["feature_id"]: r for r in df.groupBy("feature_id").agg(*aggs).collect()}

    t = _now()
    stage = _materialize(spark, exposure_stage(sources, spec), f"{scratch}/{STAGE_SUBSESSIONS}")
    n_sub = per_feature(stage, F.count(F.lit(1)).alias("n"))
    minutes = minute_boundaries_between(t, _now())
    for fid, a in audits.items():
        n = n_sub[fid]["n"] if fid in n_sub else 0
        a.row.update(subsession_cnt=n, after_page_filtering_cnt=n, time_subsession=minutes)
    write_versions(spark, audit_path, list(audits.values()))

    if spec.pages:
        t = _now()
        stage = _materialize(spark, page_filtered_stage(stage, sources, spec), f"{scratch}/{STAGE_PAGES}")
        left = per_feature(stage, F.count(F.lit(1)).alias("n"))
        minutes = minute_boundaries_between(t, _now())
        for fid, a in audits.items():
            a.row.update(after_page_filtering_cnt=left[fid]["n"] if fid in left else 0, time_pagespots_filters=minutes)
        write_versions(spark, audit_path, list(audits.values()))

    t = _now()
    vstage = _materialize(spark, visitor_stage(stage, sources, spec), f"{scratch}/{STAGE_VISITORS}")
    vc = per_feature(
        vstage.withColumnRenamed("test_id", "feature_id"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("session_exclusion_type") == 0).alias("kept"),
    )
    minutes = minute_boundaries_between(t, _now())
    for fid, a in audits.items():
        r = vc.get(fid)
        a.row.update(visitor_count=r["n"] if r else 0, time_visitor_table=minutes)
    write_versions(spark, audit_path, list(audits.values()))

    t = _now()
    publish_experiments(spark, published_rows(vstage, sources), result_root, ids, first_id)
    minutes_publish = minute_boundaries_between(t, _now())
    for fid, a in audits.items():
        r = vc.get(fid)
        a.row.update(final_count=r["kept"] if r else 0, time_table_creation=minutes_publish, completed=1)
    write_versions(spark, audit_path, list(audits.values()))
    FileSystem(spark).delete_own(scratch)
    return ids


def run_from_text(
    spark: SparkSession,
    source_root: str,
    start_date: str,
    end_date: str,
    feature_id: str,
    fvt: str,
    xday: str | None,
    pages: str | None,
    result_root: str,
    audit_path: str,
    scratch_root: str,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """The single entry point taking the six classic text parameters; returns the published rows.

    The parameters are parsed and checked before any data is read.
    """
    spec = parse_run_args(start_date, end_date, feature_id, fvt, xday, pages, run_ts=run_ts)
    sources = load_sources(spark, source_root)
    run_visitor_job(spark, sources, spec, result_root, audit_path, scratch_root)
    return read_published(spark, result_root, spec.feature_id)
