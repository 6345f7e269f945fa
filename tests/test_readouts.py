"""Every readout of the standard experiment, on logs small enough to work the results out by hand.

The logs are those of the worked example, moved into the standard window, with a second
experiment and rows that target or track something else than visitors and subsessions.
"""

import datetime as dt

import pytest

from conftest import rows_of
from exposure_engine.plans import readouts, standard, upkeep
from exposure_engine.sources.schemas import SOURCE_SCHEMAS
from exposure_engine.sources.tables import SchemaMismatch, load_sources
from test_worked_example import ROWS


def moved(t: dt.datetime | None) -> dt.datetime | None:
    """5 January 2024 becomes 10 March 2025; the end date of the example, that of the standard window."""
    if t is None:
        return None
    return dt.datetime(2025, 4, 19, 8) if t == dt.datetime(2024, 1, 25, 8) else t + (dt.datetime(2025, 3, 10) - dt.datetime(2024, 1, 5))


def day(month: int, number: int) -> dt.date:
    return dt.date(2025, month, number)


MONDAY = dt.datetime(2025, 3, 10, 10)
MORE = [
    (1, 10, 100, 20, MONDAY, MONDAY, 1, 0, 3, 0, 1),  # the second experiment
    (2, 20, 200, 21, MONDAY, MONDAY, 2, 0, 3, 0, 1),
    (16, 160, 1600, 12, MONDAY, MONDAY, 1, 0, 3, 0, 2),  # a promo without a region
    (17, 170, 1700, 12, MONDAY, MONDAY, 1, 0, 3, 0, 3),  # a channel that is not listed
    (18, 180, 1800, 12, MONDAY, MONDAY, 1, 0, 3, 0, 1),  # targets something else than visitors
    (19, 190, 1900, 12, MONDAY, MONDAY, 1, 0, 3, 0, 1),  # tracks something else than subsessions
]
NEW = {20: False, 30: None}  # every other session is its visitor's first


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = [(*r[:4], moved(r[4]), moved(r[5]), *r[6:8], 21 if r[8] == 42 else r[8], *r[9:]) for r in ROWS] + MORE
    tables = {
        "assignments": [(i, r[2], r[9], r[4], 2 if r[0] == 18 else 1, 1 if r[0] == 19 else 2) for i, r in enumerate(rows)],
        "assignment_variants": [(i, r[3]) for i, r in enumerate(rows)],
        "touches": [(i, 4002 if r[3] >= 20 else 4001, r[5]) for i, r in enumerate(rows) if r[5]],
        "subsessions": list({r[2]: (r[2], r[1], r[10]) for r in rows}.values()),
        "sessions": list({r[1]: (r[1], r[0], r[6], r[7], NEW.get(r[1], True)) for r in rows}.values()),
        "page_views": [(10 * i, r[4], r[1], r[8]) for i, r in enumerate(rows)]
        + [(5, dt.datetime(2025, 3, 8, 0, 1), None, 3), (75, dt.datetime(2025, 4, 19, 0, 1), None, 3)],  # the first views of both dates
        "shoppers": [(1, 5), (1, 7), (2, None), (2, 7)],
        "variants": [(10, 4001, "0", 1, "control"), (11, 4001, "1", 1, "one"), (12, 4001, "2", 1, "two"), (13, 4001, "0", 3, "other"),
                     (20, 4002, "0 ", 1, "old"), (21, 4002, "1", 1, "new")],
        "experiments": [(4001, "first"), (4002, "second")],
        "promos": [(1, "CB", 1, "North"), (2, "XX", 1, None), (3, "CB", 99, "North")],
        "channels": [(1, "group", "channel")],
        "device_types": [(1, "Desktop"), (2, "Phone"), (3, "Tablet")],
    }
    folder = str(tmp_path_factory.mktemp("logs"))
    for name, content in tables.items():
        spark.createDataFrame(content, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def visitors_by_id_bounds(spark, root):
    return standard.visitor_table_id_bounds(spark, root).select("visitor_id", "test_sub_id", "is_hopper", "used_device_type")


def first_subsessions(spark, root):
    return standard.first_exposure(spark, root).select("real_visitor_id", "subsession_id", "feature_value_id", "fv_count", "fv_date")


def ranked(spark, root):
    return standard.exposures_ranked_by_time(spark, root).where("exposure_rank > 1 OR real_visitor_id = 10").select("real_visitor_id", "subsession_id", "exposure_rank")


# Published in the first experiment: visitors 1 and 4 to 6 in control, 2 and 10 treated, 3 in the
# alternate control. Visitor 4 hops between sessions, 5 within one, 6 within a subsession.
EXPECTED = {
    readouts.arm_visitor_counts: [
        (10, "C", "control", 3, 2, 0.428571), (11, "C", "one", 1, 1, 0.142857), (11, "T", "one", 1, 0, 0.142857),
        (12, "T", "two", 1, 0, 0.142857), (13, "AC", "other", 1, 0, 0.142857),
    ],
    readouts.hopper_code_counts: [(4001, 0, 4), (4001, 1, 1), (4001, 2, 1), (4001, 3, 1), (4002, 0, 2)],
    readouts.all_experiments_arm_counts: [
        (4001, "first", 10, "C", 3, 0.428571), (4001, "first", 11, "C", 1, 0.142857), (4001, "first", 11, "T", 1, 0.142857),
        (4001, "first", 12, "T", 1, 0.142857), (4001, "first", 13, "AC", 1, 0.142857), (4002, "second", 20, "C", 1, 0.5), (4002, "second", 21, "T", 1, 0.5),
    ],
    readouts.daily_first_exposures: [(day(3, 10), "C", 4, 4), (day(3, 10), "T", 1, 1), (day(3, 14), "T", 1, 2), (day(4, 2), "AC", 1, 1)],
    readouts.device_usage_by_arm: [
        ("AC", "None", None, 1), ("C", "Mobile", "Phone", 1), ("C", "None", "Desktop", 2), ("C", "Tablet", "Tablet", 1),
        ("T", "Both", "Phone", 1), ("T", "None", "Desktop", 1),
    ],
    readouts.channel_group_by_arm: [(arm, "group", "channel", n, 1.0) for arm, n in (("AC", 1), ("C", 4), ("T", 2))],
    readouts.region_by_arm: [(arm, "North", "CB", n) for arm, n in (("AC", 1), ("C", 4), ("T", 2))],
    readouts.new_visitor_share_by_arm: [("AC", 1, 0, 1, None), ("C", 4, 4, 0, 1.0), ("T", 2, 1, 0, 0.5)],
    readouts.shopper_share_by_arm: [("AC", 1, 0, 0.0), ("C", 4, 1, 0.25), ("T", 2, 1, 0.5)],
    readouts.promo_entry_counts: [(1, arm, "CB", "channel", n) for arm, n in (("AC", 1), ("C", 4), ("T", 2))],
    readouts.touch_rate_by_variant: [(10, 3, 3, 1.0), (11, 10, 9, 0.9), (12, 4, 4, 1.0), (13, 1, 1, 1.0)],
    readouts.mode_difference_visitors: [(v, "both", True, s, s) for v, s in ((1, 10), (2, 11), (3, 13), (4, 10), (5, 10), (6, 11), (10, 12))]
    + [(9, "assigned_only", None, None, 11)],
    readouts.experiment_overlap_pairs: [(4001, 4002, 2, 2)],
    readouts.experiments_per_visitor_histogram: [(1, 5), (2, 2)],
    readouts.page_reach_by_arm: [("AC", 1, 0, 0.0), ("C", 4, 3, 0.75), ("T", 2, 1, 0.5)],
    readouts.page_filter_effect: [("AC", 1, 0, 0), ("C", 4, 3, 3), ("T", 2, 2, 1)],  # the filter hides visitor 7's excluded session
    readouts.variant_daily_assignments: [
        (10, day(3, 10), 3, 0), (11, day(3, 10), 7, 1), (11, day(3, 11), 3, 0), (12, day(3, 9), 1, 0), (12, day(3, 10), 2, 0),
        (12, day(3, 14), 1, 0), (13, day(3, 10), 1, 0),
    ],
    readouts.stage_funnel_counts: [(4001, 17, 12, 8, 7, 7), (4002, 2, 2, 2, 2, 2)],
    standard.visitor_entry_attribution: [
        *[(v, 100 * v, "ok") for v in (1, 2, 3, 4, 5, 6, 7, 10)],
        (8, 800, "excluded_entry"), (13, 1300, "no_promo"), (16, 1600, "no_region"), (17, 1700, "no_channel"),
    ],
    first_subsessions: [
        *[(v, 100 * v, s, 1 + (v == 6), MONDAY) for v, s in ((1, 10), (4, 10), (5, 10), (6, 11), (7, 11), (8, 11), (13, 11), (16, 12), (17, 12))],
        (2, 200, 11, 1, dt.datetime(2025, 3, 10, 10, 1)), (3, 300, 13, 1, dt.datetime(2025, 4, 2, 9)), (10, 1000, 12, 1, dt.datetime(2025, 3, 14, 10)),
    ],
    ranked: [(2, 210, 2), (4, 410, 2), (5, 501, 2), (7, 710, 2), (10, 1000, 2), (10, 1010, 1)],
    visitors_by_id_bounds: [(1, 10, 0, "None"), (2, 11, 0, "Mobile"), (4, 10, 0, "Tablet")],  # later views of the pages don't count
    upkeep.person_arm_conflicts: [(1, 2, 2, True)],  # visitors 1 and 2 share an account
    upkeep.approx_distinct_visitors_per_variant: [(10, 4001, 4), (11, 4001, 10), (12, 4001, 4), (13, 4001, 1), (20, 4002, 1), (21, 4002, 1)],
    upkeep.approx_daily_active_visitors: [(day(3, 9), 1), (day(3, 10), 14), (day(3, 11), 3), (day(3, 14), 1)],
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, root, job):
    assert rows_of(job(spark, root)) == sorted(EXPECTED[job], key=repr)


def test_merged_stage_equals_the_whole_window(spark, root):
    assert rows_of(upkeep.subsession_stage_upsert(spark, root)) == rows_of(standard.touched_subsession_stage(spark, root))


def test_a_source_of_another_type_is_refused(spark, root, tmp_path):
    spark.read.parquet(f"{root}/touches.parquet").selectExpr("treatment_tracking_id", "string(feature_id) AS feature_id").write.parquet(str(tmp_path / "touches.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column created|feature_id is string"):
        load_sources(spark, root, locations={"touches": str(tmp_path / "touches.parquet")})
