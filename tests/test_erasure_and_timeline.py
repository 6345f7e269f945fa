"""Erasing persons and the order of visits, on rows worked out by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import rows_of
from exposure_engine.operators import erasure, profiles, reports, traffic
from exposure_engine.sources.schemas import SOURCE_SCHEMAS
from exposure_engine.sources.tables import Sources

T = dt.datetime(2025, 3, 10, 10)


def test_everything_about_a_person_is_found(spark):
    # key 50 is asked for: visitor 1 has it, and shares key 7 with visitor 2
    tables = {
        "shoppers": [(1, 50), (1, 7), (2, 7), (2, None), (3, 8), (0, 50), (0, 7), (0, 9), (3, None)],
        "sessions": [(10, 1, 1, 0, True), (20, 2, 1, 0, True), (30, 3, 1, 0, True), (40, 0, 1, 0, True), (41, None, 1, 0, True)],
        "subsessions": [(100, 10, 1), (200, 20, 1), (300, 30, 1), (400, 40, 1), (500, 99, 1)],
        "page_views": [(1, T, 10, 1), (1, T, 10, 1), (2, T, 30, 1), (3, T, None, 1)],
        # record 1002 also tracks a subsession that stays; record 1003 tracks something else by that number
        "assignments": [(1001, 100, 0, T, 1, 2), (1001, 100, 0, T, 1, 2), (1002, 200, 0, T, 1, 2), (1002, 300, 0, T, 1, 2), (1003, 100, 0, T, 1, 1)],
        "assignment_variants": [(1001, 10), (1002, 10), (1003, 10), (9999, 10)],
        "touches": [(1001, 1, T), (1002, 1, T)],
    }
    sources = Sources({name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()})
    components = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "visitor_id long, component_id long")
    requested = F.col("shopper_key") == 50
    visitors = erasure.persons_behind(sources.shoppers, components, requested)
    assert rows_of(visitors) == [(1,), (2,)]
    logs = erasure.marked_logs(sources, visitors, requested)
    kept = {name: rows_of(rows.where(~F.col(erasure.ERASED)).drop(erasure.ERASED)) for name, rows in logs.items()}
    assert kept["shoppers"] == sorted([(3, 8), (0, 9), (3, None)], key=repr)
    assert [r[0] for r in kept["sessions"]] == [30, 40, 41]
    assert [r[0] for r in kept["subsessions"]] == [300, 400, 500]
    assert [r[0] for r in kept["page_views"]] == [2, 3]
    assert [r[:2] for r in kept["assignments"]] == [(1002, 300), (1003, 100)]
    assert kept["assignment_variants"] == [(1002, 10), (1003, 10), (9999, 10)]
    assert [r[0] for r in kept["touches"]] == [1002]
    assert {name: rows.count() for name, rows in logs.items()} == {name: len(rows) for name, rows in tables.items()}


def test_visits_are_numbered_by_time(spark):
    hour = dt.timedelta(hours=1)
    views = [(5, T, 2, 7), (4, T, 2, 8), (6, T + hour, 2, 9), (6, T + hour, 2, 9), (1, T + 2 * hour, 1, 3), (9, T, 3, 1), (8, T, 4, 1), (7, T, 77, 1), (2, T, None, 1)]
    sessions = [(1, 7, 1, 0, True), (2, 7, 1, 3, True), (3, 0, 1, 0, True), (4, None, 1, 0, True), (5, 7, 1, 0, True)]
    got = profiles.session_timeline(spark.createDataFrame(sessions, SOURCE_SCHEMAS["sessions"]), spark.createDataFrame(views, SOURCE_SCHEMAS["page_views"]))
    assert rows_of(got) == [
        (1, 7, T + 2 * hour, T + 2 * hour, 3, 3, 1, 2, 2),
        (2, 7, T, T + hour, 8, 9, 3, 1, None),
        (3, 0, T, T, 1, 1, 1, None, None),
        (4, None, T, T, 1, 1, 1, None, None),
    ]


def test_changes_between_two_results(spark):
    before, after = (spark.createDataFrame(rows, "visitor_id long, arm string") for rows in ([(1, "C"), (2, None), (3, "T")], [(1, "T"), (2, None), (4, "C"), (5, "C")]))
    assert rows_of(reports.visitor_changes(before, after)) == [(4, 2, 1, 1)]
    assert rows_of(reports.visitor_changes(before, after.limit(0))) == [(0, 0, 3, 0)]


def test_invalid_traffic_is_told_by_the_visitor(spark):
    r = random.Random(5)
    # 300 people with few sessions, 5% of them invalid; 4 bots with 80%; unidentified and unjudged sessions
    visitors = [v for v in range(1, 301) for _ in range(r.randrange(1, 6))] + [v for v in range(1001, 1005) for _ in range(150)] + [0, None] * 100
    rows = [(i, v, 1, int(r.random() < (0.8 if (v or 0) > 1000 else 0.05)), True) for i, v in enumerate(visitors)]
    rows += [(5000, 1001, 1, None, True), (5001, 1, 1, -1, True), (5002, 9999, 1, 0, True)]
    got = {x.session_id: x for x in traffic.invalid_traffic_scores(spark.createDataFrame(rows, SOURCE_SCHEMAS["sessions"])).collect()}
    assert len(got) == len(rows) and all(0 <= x.score <= 1 for x in got.values())
    assert got[5000].known_invalid is None and got[5000].score > 0.6 and got[5001].known_invalid is None and got[5001].score < 0.2
    known = [x for x in got.values() if x.known_invalid is not None]
    bad, good = ([x.score for x in known if x.known_invalid is flag] for flag in (True, False))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good) > 0.8
    assert abs(sum(x.score for x in known) / len(known) - len(bad) / len(known)) < 0.03


def test_a_session_is_scored_without_its_own_label(spark):
    rows = [(i, 1, 1, i % 2, True) for i in range(30)]
    flipped = [(i, v, d, 1 - x if i == 7 else x, n) for i, v, d, x, n in rows]
    a, b = ({x.session_id: x.score for x in traffic.invalid_traffic_scores(spark.createDataFrame(r, SOURCE_SCHEMAS["sessions"])).collect()} for r in (rows, flipped))
    assert a[7] == b[7] and a != b
