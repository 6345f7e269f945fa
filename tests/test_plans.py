"""Physical plan shape: filters reach the scans, no cartesian products, no Python in the job."""

from conftest import data_dir
from exposure_engine.plans import standard
from exposure_engine.plans.visitor_table import visitor_table
from exposure_engine.sources.tables import load_sources


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    plan = _plan(visitor_table(src, standard.STANDARD.replace(pages=standard.CHECKOUT_PAGES)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(recorded_date,2025-03-08T00:00)" in plan
    assert "In(page_spot_id, [21,22,23,24,25])" in plan
    assert "NOT (real_visitor_id" in plan


def test_no_projection_reads_unused_columns(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    plan = _plan(visitor_table(src, standard.STANDARD))
    assert "ReadSchema: struct<treatment_tracking_id:bigint,feature_id:bigint,created:timestamp_ntz>" in plan
