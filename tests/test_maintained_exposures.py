"""Stored results that follow arriving rows, on the hand-worked example."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import test_worked_example
from conftest import rows_of
from exposure_engine.operators import incremental
from exposure_engine.operators.exposures import stage_columns
from exposure_engine.operators.reports import publication_changes
from exposure_engine.plans.visitor_table import build_stages
from exposure_engine.sources.bucketed import MOST_PARTS, BucketedTable
from exposure_engine.streaming.exposures import RECORD_LOGS, LateTouchEffect, MaintainedExposures, run_on_arrivals
from test_worked_example import SPEC

example = test_worked_example.example


def _part(sources, condition):
    return {log: sources.tables[log].where(condition) for log in RECORD_LOGS}


@pytest.mark.parametrize("feature_id", [1, None])
def test_visitors_are_updated_and_removed(spark, example, tmp_path, feature_id):
    spec = SPEC.replace(feature_id=feature_id)
    kept = MaintainedExposures(spark, example, spec, str(tmp_path), buckets=4)
    # the rows that exclude visitor 7, move visitor 4 to another variant, and show 6 a second one come last
    late = F.col("treatment_tracking_id").isin(6, 10, 12)
    kept.apply(_part(example, ~late))
    before = {r.visitor_id: r.is_hopper for r in kept.visitors().collect()}
    assert before == {1: 0, 2: 0, 3: 0, 4: 0, 5: 2, 6: 0, 7: 0, 10: 0}
    # late rows arrive log by log, touches first
    for log in reversed(RECORD_LOGS):
        kept.apply({log: example.tables[log].where(late)})
    final = build_stages(example, spec)
    for _ in range(2):
        assert rows_of(kept.visitors()) == rows_of(final.published)
        assert rows_of(kept.stage()) == rows_of(stage_columns(final.subsessions))
        kept.apply(_part(example, F.lit(True)))  # every row once more changes nothing
    assert {r.visitor_id for r in kept.visitors().collect()} == {1, 2, 3, 4, 5, 6, 10}


def test_a_restart_goes_on_from_the_checkpoint(spark, example, tmp_path):
    inputs = {log: str(tmp_path / "in" / log) for log in RECORD_LOGS}
    for part in (F.col("treatment_tracking_id") % 2 == 0, F.col("treatment_tracking_id") % 2 == 1):
        for log, rows in _part(example, part).items():
            rows.coalesce(1).write.mode("append").parquet(inputs[log])
        kept = MaintainedExposures(spark, example, SPEC, str(tmp_path / "kept"), buckets=2)
        seen = []
        run_on_arrivals(spark, inputs, str(tmp_path / "checkpoint"), lambda rows: (seen.append(rows["assignments"].count()), kept.apply(rows)))
        assert sum(seen) == 10
    assert rows_of(kept.visitors()) == rows_of(build_stages(example, SPEC).published)


def test_late_touches(spark, example, tmp_path):
    effect = LateTouchEffect(spark, example, SPEC, str(tmp_path), dt.timedelta(days=2), buckets=2)
    effect.apply({"touches": example.touches})
    # only visitor 3 was touched late, 23 days after the assignment
    assert [tuple(r) for r in effect.changes().collect()] == [(1, 6, 0, 0, 0, 1, 0)]


def test_each_touch_is_put_together_once(spark, example, tmp_path, monkeypatch):
    grace, seen, whole = dt.timedelta(days=2), [], incremental.stage_with_variants
    monkeypatch.setattr(incremental, "stage_with_variants", lambda sources, spec: (seen.append(sources.touches.count()), whole(sources, spec))[1])
    effect = LateTouchEffect(spark, example, SPEC, str(tmp_path), grace, buckets=2)
    known = example.touches.join(example.assignments, "treatment_tracking_id", "left_semi").where(F.col("feature_id") == 1)
    first = example.assignments.groupBy("treatment_tracking_id").agg(F.min("recorded_date").alias("first"))
    late = known.join(first, "treatment_tracking_id").where(F.col("created") > F.col("first") + F.lit(grace)).select(*known.columns)
    on_time = known.exceptAll(late)
    for part in (late, on_time):  # late touches may even arrive first
        effect.apply({"touches": part})
    assert late.count() and sum(seen) == known.count()
    before, after = (build_stages(example.with_table("touches", t), SPEC).published for t in (on_time, known))
    assert rows_of(effect.changes()) == rows_of(publication_changes(before, after))


def test_touches_in_time_and_late_ones_are_put_together_at_once(spark, example, tmp_path, monkeypatch):
    calls, whole = [], incremental.stage_with_variants
    monkeypatch.setattr(incremental, "stage_with_variants", lambda sources, spec: (calls.append(1), whole(sources, spec))[1])
    # every touch comes twice, and once more a month later
    later = example.touches.withColumn("created", F.col("created") + F.expr("INTERVAL 30 DAYS"))
    touches = example.touches.unionAll(example.touches).unionAll(later)
    effect = LateTouchEffect(spark, example, SPEC.replace(feature_id=None), str(tmp_path), dt.timedelta(days=2), buckets=2)
    effect.apply({"touches": touches})
    assert len(calls) == 1
    first = example.assignments.groupBy("treatment_tracking_id").agg(F.min("recorded_date").alias("first"))
    on_time = touches.join(first, "treatment_tracking_id").where(F.col("created") <= F.col("first") + F.expr("INTERVAL 2 DAYS"))
    before, after = (build_stages(example.with_table("touches", t), SPEC.replace(feature_id=None)).published for t in (on_time.select(*touches.columns), touches))
    assert rows_of(effect.changes()) == rows_of(publication_changes(before, after))


def test_a_change_rewrites_only_its_buckets(spark, tmp_path):
    schema = spark.range(0).selectExpr("id", "id AS n").schema
    table = BucketedTable(spark, str(tmp_path), schema, "id", 8)
    table.replace(spark.range(100).selectExpr("id", "0L AS n"), list(range(8)))
    before = table._manifest.read()
    touched = table.update(spark.createDataFrame([(5, 1)], schema), lambda old, new: old.join(new, "id", "left_anti").unionByName(new))
    after = table._manifest.read()
    assert len(touched) == 1 and [b for b in after if after[b] != before[b]] == [str(touched[0])]
    assert rows_of(table.read()) == sorted([(i, int(i == 5)) for i in range(100)], key=repr)
    table.update(spark.createDataFrame([(5, 1)], schema), lambda old, new: old.limit(0))
    assert table.read(touched).count() == 0 and table.read().count() < 100


def test_added_rows_leave_stored_ones_alone(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, n long").schema
    table = BucketedTable(spark, str(tmp_path), schema, "id", 2)
    assert table.append(spark.createDataFrame([], schema)) == [] and table.read().count() == 0
    table.replace(spark.createDataFrame([(1, 0), (None, 0)], schema), [0, 1])
    # earlier manifests name a single folder for each bucket
    table._manifest.change(lambda folders: {b: parts[0] for b, parts in folders.items()})
    stored = set(table.read().inputFiles())
    for n in range(1, MOST_PARTS):
        touched = table.append(spark.createDataFrame([(1, n // 2)], schema))
        assert len(touched) == 1 and stored < set(table.read().inputFiles())
    assert table.read(touched).where("id = 1").count() == MOST_PARTS
    table.append(spark.createDataFrame([(1, 1)], schema))  # one part too many: all are put together, without repeats
    assert len(table.read(touched).inputFiles()) == 1
    assert rows_of(table.read()) == sorted([(None, 0), *((1, n) for n in range(MOST_PARTS // 2))], key=repr)


def test_a_batch_does_not_rewrite_the_stored_logs(spark, example, tmp_path):
    kept = MaintainedExposures(spark, example, SPEC, str(tmp_path), buckets=2)
    kept.apply(_part(example, F.col("treatment_tracking_id") % 2 == 0))
    before = {log: set(table.read().inputFiles()) for log, table in kept._logs.items()}
    kept.apply(_part(example, F.lit(True)))  # rows of the first batch arrive again
    for log, table in kept._logs.items():
        assert before[log] and before[log] < set(table.read().inputFiles())
    assert rows_of(kept.visitors()) == rows_of(build_stages(example, SPEC).published)


def test_a_small_batch_is_passed_on_in_few_parts(spark, example, tmp_path, monkeypatch):
    parts, refresh = [], MaintainedExposures._refresh
    monkeypatch.setattr(MaintainedExposures, "_refresh", lambda self, changes: (parts.append(changes.rdd.getNumPartitions()), refresh(self, changes)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        MaintainedExposures(spark, example, SPEC, str(tmp_path), buckets=2).apply(_part(example, F.lit(True)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts[0] < 20
    assert not list((tmp_path / "changed").iterdir())
