"""Adjusted, daily, timed and per-page comparisons of arms, on few visitors."""

import datetime as dt
import math

import pytest

from exposure_engine.operators import effects, outcomes
from exposure_engine.sources.schemas import SOURCE_SCHEMAS

WEEK = dt.timedelta(days=7)


def at(day: int, hms: str = "10:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{day:02d} {hms}")


def test_views_before_exposure_are_adjusted_for(spark):
    # every visitor sees twice as many pages as before, and treated ones three more
    rows = [(1, 10, "C", [b, 2 * b]) for b in (0, 1, 5)] + [(1, 11, "T", [b, 2 * b + 3]) for b in (0, 1, 5)] + [(2, 21, "T", [4, 1])]
    got = {r.test_sub_id: r for r in effects.adjusted_readout(spark.createDataFrame(rows, "test_id long, test_sub_id long, control_test string, views array<long>")).collect()}
    assert (got[11].slope, got[11].mean, got[11].adjusted_mean, got[11].difference) == pytest.approx((2, 7, 7, 3))
    assert (got[11].adjusted_variance, got[11].standard_error) == pytest.approx((0, 0), abs=1e-9)
    assert got[10].difference is None and (got[21].slope, got[21].adjusted_variance, got[21].difference) == (0, None, None)


def test_daily_p_values_never_rise(spark):
    days = [at(1, "00:00:00"), at(1, "00:01:00"), at(3)]
    rows = [(1, 10, "C", d, 0) for d in days for _ in range(400)] + [(1, 11, "T", days[0], i % 2) for i in range(400)] + [(1, 11, "T", days[2], 0)] * 400
    got = effects.running_readout(spark.createDataFrame(rows, "test_id long, test_sub_id long, control_test string, touch_date timestamp_ntz, goals long"), WEEK, dt.date(2025, 3, 11))
    got = {r.day.day: r for r in got.collect()}
    # a week from midnight is over at the end of the day before
    assert {day: (r.visitors, r.control_visitors, r.rate) for day, r in got.items()} == {7: (400, 400, 0.5), 8: (400, 800, 0.5), 9: (400, 800, 0.5), 10: (800, 1200, 0.25), 11: (800, 1200, 0.25)}
    v, t = 0.25 / 400, 0.0025
    assert got[7].p_value == pytest.approx(1 / (math.sqrt(v / (v + t)) * math.exp(t * 0.25 / (2 * v * (v + t)))), rel=1e-9)
    assert got[7].p_value >= got[8].p_value >= got[10].p_value >= got[11].p_value


def test_time_to_goal_is_fair_to_late_visitors(spark):
    end = at(10)
    # exposed, first goal
    seen = [(10, "C", at(7), at(7, "12:00:00")), (10, "C", at(7), None), (11, "T", at(7), at(8, "10:00:00")), (11, "T", at(9), None), (11, "T", at(9, "10:01:00"), None)]
    rows = spark.createDataFrame([(1, *s) for s in seen], "test_id long, test_sub_id long, control_test string, touch_date timestamp_ntz, first_goal timestamp_ntz")
    got = {(r.test_sub_id, r.day): tuple(r)[4:] for r in effects.time_to_goal(rows, end).collect()}
    # day 0: one of four converts, half of them treated; day 1: one of two, half of them treated
    chi_square = pytest.approx((1 - 0.5 - 0.5) ** 2 / 0.5, abs=1e-12)
    assert got == {
        (10, 0): (2, 1, 0.5, None), (10, 1): (1, 0, 0.5, None), (10, 2): (1, 0, 0.5, None),
        (11, 0): (2, 0, 0.0, chi_square), (11, 1): (1, 1, 1.0, chi_square),
    }


def test_first_goal_at_or_after_exposure(spark):
    minutes = [(7, at(1), 1, 1), (7, at(2), 3, 0), (7, at(4), 1, 1), (8, at(1), 1, 1)]
    visitors = spark.createDataFrame([(1, 7, at(1)), (2, 7, at(1, "10:01:00")), (1, 8, at(2))], "test_id long, visitor_id long, touch_date timestamp_ntz")
    got = outcomes.with_first_goal(visitors, spark.createDataFrame(minutes, "visitor_id long, at timestamp_ntz, views long, goals long")).collect()
    assert sorted((r.visitor_id, r.test_id, r.first_goal) for r in got if r.first_goal) == [(7, 1, at(1)), (7, 2, at(4))]
    assert len(got) == 3


def test_page_effects(spark):
    visitors = [(1, 10 + v % 2, "T" if v % 2 else "C", v, at(5)) for v in range(1, 41)]
    sessions = [(v, v, 1, 0, True) for v in range(1, 41)]
    views = [(v, at(6), v, 5) for v in range(1, 41, 2)][:15] + [(100 + v, at(12), v, 6) for v in range(1, 41)] + [(200, at(5), 2, 7), (200, at(5), 2, 7)]
    published = spark.createDataFrame(visitors, "test_id long, test_sub_id long, control_test string, visitor_id long, touch_date timestamp_ntz")
    got = effects.page_effects(published, spark.createDataFrame(views, SOURCE_SCHEMAS["page_views"]), spark.createDataFrame(sessions, SOURCE_SCHEMAS["sessions"]), WEEK)
    rows = {r.page_spot_id: tuple(r) for r in got.collect()}
    assert set(rows) == {5, 7}  # page 6 was seen too late
    p = math.erfc(0.75 / math.sqrt(0.375 * 0.625 * 0.1) / math.sqrt(2))
    assert rows[5] == (1, 11, 5, 15, 0.75, 0, 0.0, 0.75, pytest.approx(p), pytest.approx(p))
    assert rows[7] == (1, 11, 7, 0, 0.0, 1, 0.05, -0.05, None, None)


def test_false_discoveries_are_corrected_per_experiment(spark):
    # pages seen by 10, 12 and 20 of 40 treated visitors and by none, 4 and 20 of as many in control
    seen = {1: (10, 0), 2: (12, 4), 3: (20, 20)}
    visitors = [(1, 11, "T", v, at(5)) for v in range(1, 41)] + [(1, 10, "C", v, at(5)) for v in range(101, 141)]
    views = [(1000 * page + v, at(5), v, page) for page, (t, c) in seen.items() for v in [*range(1, t + 1), *range(101, c + 101)]]
    published = spark.createDataFrame(visitors, "test_id long, test_sub_id long, control_test string, visitor_id long, touch_date timestamp_ntz")
    sessions = spark.createDataFrame([(v[3], v[3], 1, 0, True) for v in visitors], SOURCE_SCHEMAS["sessions"])
    rows = {r.page_spot_id: r for r in effects.page_effects(published, spark.createDataFrame(views, SOURCE_SCHEMAS["page_views"]), sessions, WEEK).collect()}
    assert [rows[i].q_value for i in (1, 2, 3)] == pytest.approx([3 * rows[1].p_value, 3 / 2 * rows[2].p_value, rows[3].p_value])
    assert rows[3].p_value == 1
