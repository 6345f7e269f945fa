"""Invariants of the exposure job: keys, repeats, modes, partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from exposure_engine.operators import exposures, quality
from exposure_engine.operators.end_dates import published_by_end_date
from exposure_engine.plans import standard
from exposure_engine.plans.visitor_table import build_stages, visitor_table
from exposure_engine.sources.tables import load_sources


def test_keys_are_unique(spark):
    st = build_stages(load_sources(spark, data_dir("odd")), standard.STANDARD)
    for df, key in ((st.subsessions, "subsession_id"), (st.visitor_stage, "visitor_id"), (st.published, "visitor_id")):
        assert df.count() == df.select(key).distinct().count()


def test_repeated_input_rows_change_nothing(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    doubled = src
    for t in ("assignments", "assignment_variants", "touches", "page_views", "shoppers"):
        doubled = doubled.with_table(t, src.tables[t].unionAll(src.tables[t]))
    spec = standard.STANDARD.replace(pages=standard.CHECKOUT_PAGES)
    assert rows_of(visitor_table(doubled, spec)) == rows_of(visitor_table(src, spec))


def test_touched_subsessions_are_assigned_subsessions(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    touched = exposures.subsession_stage(src, standard.STANDARD).select("subsession_id")
    assigned = exposures.subsession_stage(src, standard.STANDARD_ASSIGNED).select("subsession_id")
    assert touched.exceptAll(assigned).count() == 0


def test_xday_and_partition_count_do_not_change_rows(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    base = rows_of(visitor_table(src, standard.STANDARD))
    shuffled = src.with_table("assignments", src.assignments.repartition(7, F.rand(3)))
    assert rows_of(visitor_table(shuffled, standard.STANDARD.replace(xday=99))) == base


def test_every_hopper_code_occurs(spark):
    pub = visitor_table(load_sources(spark, data_dir("sf0.01")), standard.STANDARD.replace(feature_id=None))
    assert {r[0] for r in pub.select("is_hopper").distinct().collect()} == {0, 1, 2, 3}


def test_each_experiment_equals_its_own_run(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    together = visitor_table(src, standard.STANDARD.replace(feature_id=None))
    for fid in (4001, 4002):
        alone = visitor_table(src, standard.STANDARD.replace(feature_id=fid))
        assert rows_of(together.where(F.col("test_id") == fid)) == rows_of(alone)


def test_counts_by_end_date_match_separate_runs(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    spec = standard.STANDARD.replace(end_date=dt.date(2025, 3, 31))
    by_end = published_by_end_date(src, spec, dt.date(2025, 3, 10)).collect()
    assert {r.end_date for r in by_end} == {dt.date(2025, 3, day) for day in range(10, 32)}
    for day in (10, 11, 17, 31):
        end = dt.date(2025, 3, day)
        alone = visitor_table(src, spec.replace(end_date=end)).groupBy("control_test")
        alone = alone.agg(F.count("*").alias("visitors"), F.count_if(F.col("is_hopper") > 0).alias("hoppers"))
        assert sorted((r.control_test, r.visitors, r.hoppers) for r in by_end if r.end_date == end) == rows_of(alone)


def test_hot_tracking_record_joins_once_per_distinct_variant(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    in_window = exposures.in_window_assignments(src.assignments, standard.STANDARD)
    hot = in_window.join(exposures.assigned_variants(src, standard.MAIN_EXPERIMENT), "treatment_tracking_id")
    ttid = hot.select("treatment_tracking_id").first()[0]
    # one tracking record repeated 60 times in the assignment log and 40 times in the variant log
    a = src.assignments.where(F.col("treatment_tracking_id") == ttid)
    av = src.assignment_variants.where(F.col("treatment_tracking_id") == ttid)
    heavy = src.with_table("assignments", src.assignments.unionAll(a.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(59)))).drop("copy")))
    heavy = heavy.with_table("assignment_variants", src.assignment_variants.unionAll(av.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(39)))).drop("copy")))
    pairs = exposures.in_window_assignments(heavy.assignments, standard.STANDARD).join(
        exposures.assigned_variants(heavy, standard.MAIN_EXPERIMENT), "treatment_tracking_id"
    )
    rows = pairs.where(F.col("treatment_tracking_id") == ttid).count()
    assignments = exposures.in_window_assignments(heavy.assignments, standard.STANDARD).where(F.col("treatment_tracking_id") == ttid).count()
    variants = av.select("feature_value_id").distinct().count()
    assert rows <= assignments * variants
    assert rows_of(exposures.subsession_stage(heavy, standard.STANDARD)) == rows_of(exposures.subsession_stage(src, standard.STANDARD))


def test_a_profile_is_the_same_however_many_tasks_share_it(spark, monkeypatch):
    rows = [(None, 1), (None, 1), (None, None), (1, 1), (1, 1), (1, 2), (2, None), (3, None)]
    shoppers = spark.createDataFrame(rows, "visitor_id long, shopper_key long")
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    profile = quality.table_profile("shoppers", shoppers, len(rows))
    assert [tuple(r) for r in profile.collect()] == [("shoppers", 8, 3, 2, 2)]
    assert [tuple(r) for r in quality.table_profile("none", shoppers.limit(0), 0).collect()] == [("none", 0, 0, 0, 0)]
