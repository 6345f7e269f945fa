"""A hand-worked example: twenty assignments, made up for this test, each exercising one rule.

Experiment 1 has control 10, treatments 11 and 12 and alternate control 13. Each row is
one assignment with its own tracking record, a page view at the recorded time, and a
touch unless marked None. Expected values are worked out by hand from the rules.
"""

import datetime as dt

import pytest

from exposure_engine.plans.job import run_all_experiments, run_visitor_job
from exposure_engine.plans.visitor_table import build_stages
from exposure_engine.sources.audit import read_audit
from exposure_engine.sources.published import read_published
from exposure_engine.sources.schemas import SOURCE_SCHEMAS
from exposure_engine.sources.tables import Sources
from exposure_engine.spec import ExperimentSpec


def T(month_day: str, hms: str = "10:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{month_day} {hms}")


# visitor, session, subsession, variant, recorded, touched, device, exclusion, page, permanent, promo
ROWS = [
    (0, 1, 1, 10, T("01-05"), T("01-05"), 1, 0, 42, 0, 1),                  # unidentified visitor
    (1, 10, 100, 10, T("01-05"), T("01-05", "10:00:29"), 1, 0, 42, None, 1),  # rounds down; null permanent kept
    (2, 20, 200, 11, T("01-05"), T("01-05", "10:00:30"), 2, 0, 42, 0, 1),     # rounds up
    (2, 21, 210, 11, T("01-06"), T("01-06"), 3, 0, 99, 0, 1),                 # second device
    (3, 30, 300, 13, T("01-05"), T("01-28", "09:00:00"), None, 0, 99, 0, 1),  # touch after the window
    (4, 40, 400, 10, T("01-05"), T("01-05"), 3, 0, 42, 0, 1),
    (4, 41, 410, 11, T("01-06"), T("01-06"), 3, 0, 99, 0, 1),                 # hop across sessions
    (5, 50, 500, 10, T("01-05"), T("01-05"), 2, 0, 99, 0, 1),
    (5, 50, 501, 11, T("01-05", "11:00:00"), T("01-05", "11:00:00"), 2, 0, 42, 0, 1),  # hop within a session
    (6, 60, 600, 10, T("01-05"), T("01-05"), 1, 0, 99, 0, 1),
    (6, 60, 600, 11, T("01-05", "10:05:00"), T("01-05", "10:05:00"), 1, 0, 99, 0, 1),  # hop within a subsession
    (7, 70, 700, 11, T("01-05"), T("01-05"), 1, 0, 42, 0, 1),
    (7, 71, 710, 11, T("01-06"), T("01-06"), 1, 2, 99, 0, 1),                 # later session excluded
    (8, 80, 800, 11, T("01-05"), T("01-05"), 1, None, 99, 0, 1),              # null exclusion on the first session
    (9, 90, 900, 11, T("01-05"), None, 1, 0, 99, 0, 1),                       # never touched
    (10, 100, 1000, 12, T("01-09"), T("01-09"), 1, 0, 99, 0, 1),              # smaller id, later time
    (10, 101, 1010, 12, T("01-04"), T("01-04"), 1, None, 99, 0, 1),           # null exclusion on another session
    (11, 110, 1100, 11, T("01-05"), T("01-05"), 1, 0, 99, 1, 1),              # permanent treatment
    (12, 120, 1200, 11, T("01-25", "08:00:00"), T("01-25", "08:00:00"), 1, 0, 99, 0, 1),  # after midnight on the end date
    (13, 130, 1300, 11, T("01-05"), T("01-05"), 1, 0, 99, 0, 26),             # unknown promo
]


@pytest.fixture(scope="module")
def example(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])

    sessions, subsessions = {}, {}
    for v, s, ss, *_rest in ROWS:
        device, excl, promo = _rest[3], _rest[4], _rest[7]
        sessions[s] = (s, v, device, excl, True)
        subsessions[ss] = (ss, s, promo)
    tables = {
        "assignments": df("assignments", [(i, r[2], r[9], r[4], 1, 2) for i, r in enumerate(ROWS)]),
        "assignment_variants": df("assignment_variants", [(i, r[3]) for i, r in enumerate(ROWS)]),
        "touches": df("touches", [(i, 1, r[5]) for i, r in enumerate(ROWS) if r[5] is not None]),
        "subsessions": df("subsessions", list(subsessions.values())),
        "sessions": df("sessions", list(sessions.values())),
        "page_views": df("page_views", [(i, r[4], r[1], r[8]) for i, r in enumerate(ROWS)]),
        "shoppers": df("shoppers", [(1, 5), (1, 7), (2, None)]),
        "variants": df("variants", [(10, 1, "0", 1, "control"), (11, 1, "1", 1, "treatment one"),
                                    (12, 1, "2", 1, "treatment two"), (13, 1, "0", 3, "alternate control")]),
        "experiments": df("experiments", [(1, "experiment one")]),
        "promos": df("promos", [(1, "CB", 1, "North")]),
        "channels": df("channels", [(1, "group_1", "channel_1")]),
        "device_types": df("device_types", [(1, "Desktop"), (2, "Phone"), (3, "Tablet")]),
    }
    return Sources(tables)


SPEC = ExperimentSpec(1, dt.date(2024, 1, 3), dt.date(2024, 1, 25), run_ts=dt.datetime(2024, 2, 1))


def _published(stages):
    cols = ["visitor_id", "test_sub_id", "control_test", "is_hopper", "used_device_type", "first_subsession_id", "touch_date"]
    return {r["visitor_id"]: tuple(r[c] for c in cols[1:]) for r in stages.published.select(*cols).collect()}


def _counts(stages):
    v = stages.visitor_stage
    return (stages.subsessions.count(), stages.page_filtered.count(), v.count(), v.where("session_exclusion_type = 0").count())


def test_touched_run(example):
    st = build_stages(example, SPEC)
    assert _counts(st) == (15, 15, 8, 7)
    assert _published(st) == {
        1: (10, "C", 0, "None", 100, T("01-05")),
        2: (11, "T", 0, "Both", 200, T("01-05", "10:01:00")),
        3: (13, "AC", 0, "None", 300, T("01-28", "09:00:00")),
        4: (10, "C", 1, "Tablet", 400, T("01-05")),
        5: (10, "C", 2, "Mobile", 500, T("01-05")),
        6: (11, "C", 3, "None", 600, T("01-05")),
        10: (12, "T", 0, "None", 1000, T("01-09")),
    }
    names = {r["visitor_id"]: (r["test_name"], r["test_sub_name"], r["initial_device_type"], r["shopper_key"])
             for r in st.published.collect()}
    assert names[1] == ("experiment one", "control", "Desktop", 7)
    assert names[3][2] is None  # unknown device keeps the visitor, with no name
    assert names[2][3] is None  # only a null shopper key


def test_assigned_run(example):
    st = build_stages(example, SPEC.replace(mode="assigned"))
    assert _counts(st) == (16, 16, 9, 8)
    got = _published(st)
    assert got[2] == (11, "T", 0, "Both", 200, T("01-05"))
    assert got[3] == (13, "AC", 0, "None", 300, T("01-05"))
    assert got[9] == (11, "T", 0, "None", 900, T("01-05"))
    assert set(got) == {1, 2, 3, 4, 5, 6, 9, 10}


def test_page_filtered_run(example):
    st = build_stages(example, SPEC.replace(pages=(42,)))
    assert _counts(st) == (15, 6, 5, 5)
    assert _published(st) == {
        1: (10, "C", 0, "None", 100, T("01-05")),
        2: (11, "T", 0, "Mobile", 200, T("01-05", "10:01:00")),
        4: (10, "C", 0, "Tablet", 400, T("01-05")),
        5: (10, "C", 2, "Mobile", 500, T("01-05")),
        7: (11, "T", 0, "None", 700, T("01-05")),
    }


def test_first_by_time_and_variants(example):
    by_time = _published(build_stages(example, SPEC.replace(first_by="time")))
    assert 10 not in by_time  # its earliest touch sits in a session with null exclusion
    no_alt = _published(build_stages(example, SPEC.replace(drop_alt_control=True)))
    assert 3 not in no_alt and set(no_alt) == {1, 2, 4, 5, 6, 10}
    clean = build_stages(example, SPEC.replace(clean_sessions_only=True))
    assert 7 in _published(clean) and 8 not in _published(clean)


def test_audited_run_counts(spark, example, tmp_path):
    res = run_visitor_job(spark, example, SPEC.replace(pages=(42,)), str(tmp_path / "out"), str(tmp_path / "audit"),
                          str(tmp_path / "scratch"))
    row = read_audit(spark, str(tmp_path / "audit")).first()
    assert (row["subsession_cnt"], row["after_page_filtering_cnt"], row["visitor_count"], row["final_count"]) == (15, 6, 5, 5)
    assert row["pages"] == "42" and row["completed"] == 1 and res.run_id == row["run_id"]


def test_all_experiments_honour_the_page_filter(spark, example, tmp_path):
    out, audit = str(tmp_path / "out"), str(tmp_path / "audit")
    assert run_all_experiments(spark, example, SPEC.replace(pages=(42,)), out, audit, str(tmp_path / "scratch")) == [1]
    assert {r["visitor_id"] for r in read_published(spark, out, 1).collect()} == {1, 2, 4, 5, 7}
    row = read_audit(spark, audit).first()
    assert (row["subsession_cnt"], row["after_page_filtering_cnt"], row["visitor_count"], row["final_count"]) == (15, 6, 5, 5)


def test_page_filter_and_first_by_time_together(example):
    got = _published(build_stages(example, SPEC.replace(pages=(42,), first_by="time")))
    assert {v: r[4] for v, r in got.items()} == {1: 100, 2: 200, 4: 400, 5: 500, 7: 700}
