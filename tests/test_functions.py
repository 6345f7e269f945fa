"""Column functions and parameter parsing, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exposure_engine.functions import labels, timecols
from exposure_engine.spec import ExperimentSpec, parse_pages, parse_run_args


def _ts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select(F.col("s").cast("timestamp_ntz").alias("ts"))


def test_round_to_minute_cut_at_thirty_seconds(spark):
    df = _ts(spark, ["2025-03-08 10:00:29.999999", "2025-03-08 10:00:30", "2025-03-08 23:59:45",
                     "2025-03-09 02:29:30", None])
    got = [r[0] for r in df.select(timecols.round_to_minute(F.col("ts"))).collect()]
    assert got == [
        dt.datetime(2025, 3, 8, 10, 0), dt.datetime(2025, 3, 8, 10, 1), dt.datetime(2025, 3, 9, 0, 0),
        dt.datetime(2025, 3, 9, 2, 30), None,
    ]


def test_minute_boundaries_counts_boundaries_not_minutes(spark):
    df = spark.createDataFrame(
        [("2025-03-08 10:00:59", "2025-03-08 10:01:00"), ("2025-03-08 10:01:00", "2025-03-08 10:01:59"),
         ("2025-03-09 02:10:00", "2025-03-08 23:59:59")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(timecols.minute_boundaries(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 0, -131]


def test_epoch_seconds_has_fractions(spark):
    df = _ts(spark, ["1970-01-02 00:00:01.5"])
    assert df.select(timecols.epoch_seconds(F.col("ts"))).first()[0] == pytest.approx(86401.5)


def test_variant_flags_and_arm(spark):
    rows = [("0", 1), ("0 ", 1), (" 0", 1), ("0", None), ("0", 3), (None, 1), ("1", 3), ("2", 2)]
    df = spark.createDataFrame(rows, "value string, t int")
    out = df.select(
        labels.control_flag(F.col("value"), F.col("t")).alias("c"), labels.alt_control_flag(F.col("t")).alias("a")
    ).select("c", "a", labels.arm_label(F.col("c"), F.col("a")).alias("arm")).collect()
    assert [tuple(r) for r in out] == [
        (1, 0, "C"), (1, 0, "C"), (0, 0, "T"), (0, 0, "T"), (0, 1, "AC"), (0, 0, "T"), (0, 1, "AC"), (0, 0, "T"),
    ]


def test_device_usage_and_exclusion(spark):
    df = spark.createDataFrame([(1, 0, 5), (0, 1, 0), (1, 1, -1), (0, 0, None)], "m int, t int, e int")
    out = df.select(labels.device_usage(F.col("m"), F.col("t")), labels.exclusion_flag(F.col("e"))).collect()
    assert [tuple(r) for r in out] == [("Mobile", 1), ("Tablet", 0), ("Both", 0), ("None", 0)]


def test_page_list_rule():
    assert parse_pages(None) == ()
    assert parse_pages("") == ()
    assert parse_pages("3") == ()
    assert parse_pages("21,22, 23,24,25") == (21, 22, 23, 24, 25)
    with pytest.raises(ValueError):
        parse_pages("21;22")


def test_run_args_are_checked_before_any_read():
    spec = parse_run_args("2025-03-08", "2025-04-19", "4001", "0", "30", "3")
    assert spec.mode == "assigned" and spec.pages == () and spec.xday == 30 and spec.pages_text == "3"
    with pytest.raises(ValueError):
        parse_run_args("2025-03-08", "2025-04-19", "4001", "2", None, None)
    with pytest.raises(ValueError):
        parse_run_args("2025-04-20", "2025-04-19", "4001", "1", None, None)
    with pytest.raises(ValueError):
        ExperimentSpec(4001, dt.date(2025, 3, 8), dt.date(2025, 4, 19), mode="exposed")
