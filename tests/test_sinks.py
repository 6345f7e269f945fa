"""Publishing, rerun replacement, stop and restart, and the run audit."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from exposure_engine.plans import job, standard
from exposure_engine.plans.visitor_table import visitor_table
from exposure_engine.sources.audit import read_audit, read_audit_log
from exposure_engine.sources.published import publish_visitors, read_published, return_to_version, stored_versions
from exposure_engine.sources.schemas import VISITOR_TABLE
from exposure_engine.sources.tables import load_sources


@pytest.fixture()
def ws():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return {"results": f"{base}/published", "audit": f"{base}/audit", "scratch": f"{base}/scratch"}


def _run(spark, src, spec, ws, **kw):
    return job.run_visitor_job(spark, src, spec, ws["results"], ws["audit"], ws["scratch"], **kw)


def test_rerun_replaces_only_its_experiment_even_when_empty(spark, ws):
    src = load_sources(spark, data_dir("sf0.01"))
    _run(spark, src, standard.STANDARD, ws)
    other = standard.STANDARD.replace(feature_id=4002)
    _run(spark, src, other, ws)
    empty_day = dt.date(2026, 1, 1)
    _run(spark, src, standard.STANDARD.replace(start_date=empty_day, end_date=empty_day), ws)
    everything = read_published(spark, ws["results"])
    assert rows_of(everything) == rows_of(visitor_table(src, other))
    stored, current = stored_versions(spark, ws["results"], 4001)
    emptied = spark.read.parquet(stored[current])
    assert emptied.count() == 0
    assert set(emptied.columns) == set(VISITOR_TABLE.fieldNames()) - {"test_id"}


def test_stopped_run_keeps_previous_result_and_audit_open(spark, ws):
    src = load_sources(spark, data_dir("sf0.01"))
    first = _run(spark, src, standard.STANDARD, ws)
    before = rows_of(read_published(spark, ws["results"], 4001))
    with pytest.raises(job.JobStopped):
        _run(spark, src, standard.STANDARD, ws, stop_after=job.STAGE_SUBSESSIONS)
    assert rows_of(read_published(spark, ws["results"], 4001)) == before
    again = _run(spark, src, standard.STANDARD, ws)
    assert rows_of(read_published(spark, ws["results"], 4001)) == before
    audit = {r["run_id"]: r for r in read_audit(spark, ws["audit"]).collect()}
    assert len(audit) == 3
    stopped = [r for rid, r in audit.items() if rid not in (first.run_id, again.run_id)][0]
    assert stopped["completed"] == 0 and stopped["subsession_cnt"] == first.counts["subsession_cnt"]
    assert audit[again.run_id]["completed"] == 1
    assert again.run_id > stopped["run_id"] > first.run_id


def test_audit_counts_and_versions(spark, ws):
    src = load_sources(spark, data_dir("sf0.01"))
    res = _run(spark, src, standard.STANDARD.replace(xday=7), ws)
    row = read_audit(spark, ws["audit"]).where(F.col("run_id") == res.run_id).first()
    st = standard.touched_subsession_stage(spark, data_dir("sf0.01")).count()
    vs = standard.visitor_stage(spark, data_dir("sf0.01"))
    assert row["subsession_cnt"] == st == row["after_page_filtering_cnt"]
    assert row["visitor_count"] == vs.count()
    assert row["final_count"] == vs.where("session_exclusion_type = 0").count()
    assert row["xday"] == 7 and row["pages"] is None and row["fvt"] == 1 and row["completed"] == 1
    assert min(row[c] for c in ("time_subsession", "time_pagespots_filters", "time_visitor_table", "time_table_creation")) >= 0
    versions = [r["completed"] for r in read_audit_log(spark, ws["audit"]).orderBy("version").collect()]
    assert versions[0] == 0 and versions[-1] == 1 and len(versions) == 5


def test_page_run_records_counts_before_and_after_filter(spark, ws):
    src = load_sources(spark, data_dir("sf0.01"))
    res = _run(spark, src, standard.STANDARD.replace(pages=standard.CHECKOUT_PAGES), ws)
    assert res.counts["after_page_filtering_cnt"] < res.counts["subsession_cnt"]


def test_bad_parameters_fail_before_writing(spark, ws):
    with pytest.raises(ValueError):
        job.run_from_text(spark, data_dir("sf0.01"), "2025-03-08", "2025-04-19", "4001", "7", None, None,
                          ws["results"], ws["audit"], ws["scratch"])
    assert not os.path.exists(ws["results"]) and not os.path.exists(ws["audit"])


def test_all_experiments_one_folder_and_audit_row_each(spark, ws):
    src = load_sources(spark, data_dir("sf0.001"))
    ids = job.run_all_experiments(spark, src, standard.STANDARD, ws["results"], ws["audit"], ws["scratch"])
    folders = {d for d in os.listdir(ws["results"]) if d.startswith("test_id=")}
    assert folders == {f"test_id={i}" for i in ids}
    audit = read_audit(spark, ws["audit"])
    assert audit.count() == len(ids) and audit.where("completed = 1").count() == len(ids)
    one = read_published(spark, ws["results"], 4001)
    assert rows_of(one) == rows_of(visitor_table(src, standard.STANDARD))


def _versions(spark, n):
    return [spark.createDataFrame([(1, v)], "test_id long, visitor_id long").select(*[F.col(f.name) if f.name in ("test_id", "visitor_id") else F.lit(None).cast(f.dataType).alias(f.name) for f in VISITOR_TABLE]) for v in range(n)]


def test_versions_are_kept_dropped_and_returned_to(spark, ws):
    root = ws["results"]
    for run, rows in enumerate(_versions(spark, 5)):
        publish_visitors(spark, rows, root, 1, run)
    stored, current = stored_versions(spark, root, 1)
    assert sorted(stored) == [3, 4, 5] and current == 5
    assert sorted(os.listdir(f"{root}/test_id=1")) == ["run=2", "run=3", "run=4"]
    return_to_version(spark, root, 1, 4)
    assert [r.visitor_id for r in read_published(spark, root).collect()] == [3]
    assert [r.visitor_id for r in read_published(spark, root, 1, version=5).collect()] == [4]
    with pytest.raises(ValueError, match="not stored"):
        return_to_version(spark, root, 1, 1)


@pytest.mark.parametrize("gap", ["write", "switch"])
def test_a_run_stopped_while_publishing_leaves_the_earlier_result(spark, ws, monkeypatch, gap):
    before, after = _versions(spark, 2)
    publish_visitors(spark, before, ws["results"], 1, 1)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        if gap == "write":
            broken.setattr("exposure_engine.sources.published._switch", stop)
        else:
            broken.setattr("exposure_engine.session.FileSystem.write_new", stop)
        publish_visitors(spark, after, ws["results"], 1, 2)
    assert [r.visitor_id for r in read_published(spark, ws["results"]).collect()] == [0]
    publish_visitors(spark, after, ws["results"], 1, 3)
    assert [r.visitor_id for r in read_published(spark, ws["results"]).collect()] == [1]
