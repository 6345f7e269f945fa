"""Readouts of what visitors did after exposure, spells and planned shares, on rows worked out by hand."""

import datetime as dt
import math

import pytest

from exposure_engine.operators import balance, outcomes, spells
from exposure_engine.sources.schemas import SOURCE_SCHEMAS

WEEK = dt.timedelta(days=7)
PUBLISHED = (
    "test_id long, visitor_id long, test_sub_id long, control_test string, touch_date timestamp_ntz, "
    "initial_device_type string, channel_group string, region string, is_new boolean"
)


def at(day: int, hms: str = "10:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{day:02d} {hms}")


@pytest.fixture(scope="module")
def after(spark):
    """Three visitors of experiment 1 (two in control) and one of them in experiment 2 as well.
    The clocks of some zones change on 9 March, within the first visitor's week."""
    visitors = [
        (1, 7, 10, "C", at(5), "Phone", "paid", "North", True),
        (1, 8, 10, "C", at(5), "Phone", "paid", "North", False),
        (1, 9, 11, "T", at(6), None, "paid", "North", None),
        (2, 9, 21, "T", at(8), None, "paid", "North", None),
    ]
    sessions = [(70, 7, 1, 0, True), (71, 7, 1, 3, False), (80, 8, 1, 0, True), (90, 9, 1, 0, True), (99, 0, 1, 0, True), (98, None, 1, 0, True)]
    views = [
        (1, at(5, "09:59:59.999999"), 70, 21),  # before the exposure
        (2, at(5), 70, 1),
        (2, at(5), 70, 1),  # a repeated row
        (3, at(12, "09:59:59.999999"), 71, 25),  # the last moment, in an excluded session
        (4, at(12), 70, 22),  # one week later, too late
        (5, at(7), 90, 23),
        (6, at(9), 90, 26),
        (7, at(9), 90, 2),
        (8, at(9), 99, 21),
        (9, at(9), 98, 21),
        (10, at(9), None, 21),
    ]
    minutes = outcomes.views_per_minute(
        spark.createDataFrame(views, SOURCE_SCHEMAS["page_views"]), spark.createDataFrame(sessions, SOURCE_SCHEMAS["sessions"]), (21, 22, 23, 24, 25)
    )
    return outcomes.with_outcomes(spark.createDataFrame(visitors, PUBLISHED), minutes, WEEK)


def test_views_count_within_the_period(after):
    assert sorted((r.test_id, r.visitor_id, r.views, r.goals) for r in after.collect()) == [(1, 7, 2, 1), (1, 8, 0, 0), (1, 9, 3, 1), (2, 9, 2, 0)]


def test_readout_compares_with_pooled_control(after):
    rows = {(r.test_id, r.test_sub_id, r.metric): tuple(r)[4:] for r in outcomes.readout(after).collect()}
    assert rows[1, 10, "page_views"] == (2, 1.0, 2.0, None, None)
    assert rows[1, 10, "checkout"] == (2, 0.5, 0.5, None, None)
    assert rows[1, 11, "page_views"] == (1, 3.0, None, 2.0, None)
    assert rows[2, 21, "checkout"] == (1, 0.0, None, None, None)  # no control


def test_standard_error(spark):
    rows = [(1, 10, "C", 0, v) for v in (1, 2, 3, 4)] + [(1, 11, "T", 1, v) for v in (5, 5, 8)] + [(1, 12, "C", 0, 10)]
    out = {(r.test_sub_id, r.metric): r for r in outcomes.readout(spark.createDataFrame(rows, "test_id long, test_sub_id long, control_test string, goals long, views long")).collect()}
    treated = out[11, "page_views"]
    assert (treated.mean, treated.variance, treated.difference) == (6.0, 3.0, 2.0)
    assert treated.standard_error == pytest.approx(math.sqrt(3 / 3 + 12.5 / 5))
    assert out[11, "checkout"].difference == 1.0 and out[12, "page_views"].variance is None


def test_segments_add_up_and_null_is_one(after):
    rows = outcomes.segment_readout(after).collect()
    got = {(r.test_id, r.test_sub_id, r.dimension, r.segment): tuple(r)[5:] for r in rows}
    assert got[1, 10, "new", "true"] == (1, 1, 1.0, None)
    assert got[1, 11, "region", "North"] == (1, 1, 1.0, 0.5)
    assert got[1, 11, "device", None] == (1, 1, 1.0, None)  # control has no visitor without a device
    for dimension in ("device", "channel", "region", "new"):
        assert sum(r.visitors for r in rows if r.dimension == dimension) == 4


def test_interactions_begin_with_the_later_exposure(spark):
    # visitor, arm and outcome in experiment 1 (exposed on the 5th), arm and outcome in experiment 2 (on the 6th)
    pairs = [(1, "C", 1, "C", 0), (2, "C", 0, "T", 1), (3, "T", 0, "C", 1), (4, "T", 0, "T", 1), (5, "T", 1, "T", 0), (6, "AC", 1, "T", 1)]
    rows = [r for v, a, x, b, y in pairs for r in ((1, v, a, at(5), x), (2, v, b, at(6), y))] + [(3, 1, "T", at(7), 1)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in outcomes.interactions(spark.createDataFrame(rows, "test_id long, visitor_id long, control_test string, touch_date timestamp_ntz, goals long")).collect()}
    assert got[1, 2] == (5, 0.0, 1.0, 1.0, 0.5, -1.5, pytest.approx(math.sqrt(0.25 / 2)))
    assert got[1, 3] == (1, None, 1.0, None, None, None, None)


def test_spells(spark):
    # subsession, session, variant, exposure
    seen = [(5, 1, 10, at(1)), (4, 1, 10, at(2)), (3, 2, 11, at(2, "11:00:00")), (1, 2, 10, at(3)), (2, 3, 10, at(3))]
    rows = [(1, 7, *s) for s in seen] + [(2, 7, 9, 2, 20, at(2))]
    stage = spark.createDataFrame(rows, "feature_id long, real_visitor_id long, subsession_id long, session_id long, feature_value_id long, fv_date timestamp_ntz")
    assert sorted(tuple(r) for r in spells.variant_spells(stage).collect()) == [
        (1, 7, 1, 10, at(1), at(2), 2, False),
        (1, 7, 2, 11, at(2, "11:00:00"), at(2, "11:00:00"), 1, False),
        (1, 7, 3, 10, at(3), at(3), 2, True),  # back to an earlier variant, within a session
        (2, 7, 1, 20, at(2), at(2), 1, False),
    ]


@pytest.mark.parametrize(
    "x, freedom, tail", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (9.487729, 4, 0.05), (29.588298, 10, 0.001), (0, 3, 1), (1, 0, 0), (900, 7, 0)]
)
def test_chi_square_tail(x, freedom, tail):
    assert balance.chi_square_tail(x, freedom) == pytest.approx(tail, abs=1e-7)


def test_planned_shares(spark):
    variants = [(10, 1), (11, 1), (12, 1), (20, 2), (21, 2), (30, 3), (31, 3), (40, 4)]
    weights = [(10, 50), (11, 50), (20, 1), (21, 3), (30, 0), (31, None), (999, 5)]
    visitors = [(1, 10, 60), (1, 11, 40), (2, 20, 50), (2, 21, 50), (3, 30, 1)]
    published = spark.createDataFrame([(t, s) for t, s, n in visitors for _ in range(n)], "test_id long, test_sub_id long")
    rows = balance.arm_balance(
        published, spark.createDataFrame(variants, "feature_value_id long, feature_id long"), spark.createDataFrame(weights, SOURCE_SCHEMAS["variant_splits"])
    )
    got = {r.test_sub_id: tuple(r)[2:] for r in rows.collect()}
    assert got[10] == (60, 0.6, 0.5, 4.0, False)
    assert got[12] == (0, 0.0, 0.0, 4.0, False)  # not planned, and nobody saw it
    assert got[20] == (50, 0.5, 0.25, pytest.approx(25 + 25 / 3), True)
    assert got[30] == (1, 1.0, None, None, None) and got[31] == (0, 0.0, None, None, None)
    assert 40 not in got
    extra = balance.arm_balance(published.unionAll(spark.createDataFrame([(1, 12)], published.schema)), spark.createDataFrame(variants, "feature_value_id long, feature_id long"), spark.createDataFrame(weights, SOURCE_SCHEMAS["variant_splits"]))
    assert {r.broken for r in extra.collect() if r.test_id == 1} == {True}


def test_views_are_dealt_out_before_they_are_counted(spark):
    views = spark.createDataFrame([(1, dt.datetime(2025, 3, 8, 10, 0, s), 5, 21) for s in (1, 1, 2)], SOURCE_SCHEMAS["page_views"])
    sessions = spark.createDataFrame([(5, 7, 1, 0, True)], SOURCE_SCHEMAS["sessions"])
    counted = outcomes.views_per_minute(views, sessions, (21,))
    assert [tuple(r) for r in counted.collect()] == [(7, dt.datetime(2025, 3, 8, 10, 0), 1, 1)]
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert "RepartitionByExpression" in plan or "REPARTITION_BY_COL" in plan
    assert "Expand" not in plan  # no row is copied for a second count
