"""Finer comparisons of an experiment's arms: with less noise, day by day, over time and by page.

All start from one row per visitor and experiment and reduce it at once to sums per variant (and
day or page). The statistics are computed on those few rows.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from exposure_engine.functions.timecols import date_lit, ntz, truncate_to_minute
from exposure_engine.operators.outcomes import CONTROL

_DAY = 24 * 60 * 60
LEAST_VIEWERS = 10  # with fewer visitors who saw a page, or who didn't, a normal test says nothing


def adjusted_readout(outcomes: DataFrame) -> DataFrame:
    """Page views after exposure, less what each visitor's views before it foretell.

    `views` holds both counts. The slope of the one on the other is that of the whole experiment.
    Sums of whole numbers are exact, so variances don't suffer from large counts.
    """
    before, after = F.col("views")[0].cast("decimal(12,0)"), F.col("views")[1].cast("decimal(12,0)")
    products = {"b": before, "a": after, "bb": before * before, "ab": before * after, "aa": after * after}
    sums = ["n", *products]
    arms = outcomes.groupBy("test_id", "test_sub_id", "control_test").agg(F.count("*").alias("n"), *[F.sum(x).alias(c) for c, x in products.items()])

    def spread(xy: str, prefix: str = "") -> Column:
        """Sum of products of deviations from the means."""
        n, x, y = (F.col(prefix + c).cast("decimal(19,0)") for c in ("n", *xy))
        return (n * F.col(prefix + xy).cast("decimal(19,0)") - x * y).cast("double") / F.col(prefix + "n")

    experiment = Window.partitionBy("test_id")
    arms = arms.withColumns({f"all_{c}": F.sum(c).over(experiment) for c in sums})
    arms = arms.withColumns({f"c_{c}": F.sum(F.when(F.col("control_test") == CONTROL, F.col(c))).over(experiment) for c in sums})
    arms = arms.withColumn("slope", F.coalesce(F.try_divide(spread("ab", "all_"), spread("bb", "all_")), F.lit(0.0)))

    def average(total: str, n: Column) -> Column:
        return F.col(total).cast("double") / n

    def adjusted(prefix: str) -> tuple[Column, Column]:
        slope, n = F.col("slope"), F.col(prefix + "n")
        mean = average(prefix + "a", n) - slope * (average(prefix + "b", n) - average("all_b", F.col("all_n")))
        squares = spread("aa", prefix) - 2 * slope * spread("ab", prefix) + slope * slope * spread("bb", prefix)
        return mean, F.when(n > 1, F.greatest(squares, F.lit(0.0)) / (n - 1))

    (mean, variance), (control_mean, control_variance) = adjusted(""), adjusted("c_")
    compared = F.col("control_test") != CONTROL
    return arms.select(
        "test_id", "test_sub_id", "control_test", F.col("n").alias("visitors"), "slope", average("a", F.col("n")).alias("mean"),
        mean.alias("adjusted_mean"), variance.alias("adjusted_variance"), F.when(compared, mean - control_mean).alias("difference"),
        F.when(compared, F.sqrt(variance / F.col("n") + control_variance / F.col("c_n"))).alias("standard_error"),
    )


def running_readout(outcomes: DataFrame, period: dt.timedelta, last_day: dt.date, spread: float = 0.0025) -> DataFrame:
    """Conversion of each variant against control for every day, with p-values that hold however
    often one looks. Visitors count from the day on which their period is over.

    The evidence is that of a mixture sequential probability ratio test: `spread` is the variance
    of the effects expected beforehand.
    """
    over = F.col("touch_date") + F.make_dt_interval(secs=F.lit(period.total_seconds() - 1))  # a period that ends at midnight is over that day
    daily = outcomes.groupBy("test_id", "test_sub_id", "control_test", F.to_date(over).alias("day")).agg(F.count("*").alias("n"), F.count_if(F.col("goals") > 0).alias("x"))
    arms = daily.select("test_id", F.when(F.col("control_test") != CONTROL, F.col("test_sub_id")).alias("arm"), "day", "n", "x").where(F.col("day") <= date_lit(last_day))
    control = arms.where(F.col("arm").isNull()).groupBy("test_id", "day").agg(F.sum("n").alias("control_n"), F.sum("x").alias("control_x"))
    variants = arms.where(F.col("arm").isNotNull())

    first = arms.groupBy("test_id").agg(F.min("day").alias("first"))
    grid = variants.select("test_id", "arm").distinct().join(first, "test_id").select("test_id", "arm", F.explode(F.sequence("first", date_lit(last_day))).alias("day"))
    so_far = Window.partitionBy("test_id", "arm").orderBy("day")
    rows = grid.join(variants, ["test_id", "arm", "day"], "left").join(control, ["test_id", "day"], "left")
    rows = rows.select("test_id", F.col("arm").alias("test_sub_id"), "day", *[F.sum(c).over(so_far).alias(c) for c in ("n", "x", "control_n", "control_x")])
    rows = rows.where((F.col("n") > 0) & (F.col("control_n") > 0)).withColumns({"rate": F.col("x") / F.col("n"), "control_rate": F.col("control_x") / F.col("control_n")})

    r, c = F.col("rate"), F.col("control_rate")
    v, t = r * (1 - r) / F.col("n") + c * (1 - c) / F.col("control_n"), F.lit(spread)
    evidence = F.when(v == 0, 1.0).otherwise(F.sqrt(v / (v + t)) * F.exp(F.try_divide(t * (r - c) * (r - c), 2 * v * (v + t))))
    highest = F.max(evidence).over(Window.partitionBy("test_id", "test_sub_id").orderBy("day"))
    return rows.select(
        "test_id", "test_sub_id", "day", F.col("n").alias("visitors"), "rate", F.col("control_n").alias("control_visitors"), "control_rate",
        F.least(1 / highest, F.lit(1.0)).alias("p_value"),
    )


def time_to_goal(visitors: DataFrame, end: dt.datetime) -> DataFrame:
    """Per variant and day since exposure: visitors who hadn't reached a goal page before, those
    who did that day, and the share that reached one so far; with the log-rank statistic against control.

    Only days that end by `end` are observed, so visitors exposed late leave early without counting
    as failures.
    """
    since = [F.timestamp_diff("SECOND", F.col("touch_date"), t) for t in (ntz(end), F.col("first_goal"))]
    observed, goal = (F.floor(s / _DAY).cast("int") for s in since)
    left = visitors.select("test_id", "test_sub_id", "control_test", observed.alias("observed"), goal.alias("goal")).where(F.col("observed") > 0)
    reached = F.coalesce(F.col("goal") < F.col("observed"), F.lit(False))
    last = F.when(reached, F.col("goal")).otherwise(F.col("observed") - 1).alias("day")
    exits = left.groupBy("test_id", "test_sub_id", "control_test", last).agg(F.count("*").alias("n"), F.count_if(reached).alias("x"))

    arm = ["test_id", "test_sub_id", "control_test"]
    grid = exits.groupBy(*arm).agg(F.max("day").alias("last")).select(*arm, F.explode(F.sequence(F.lit(0), F.col("last"))).alias("day"))
    from_day = Window.partitionBy(*arm).orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = grid.join(exits, [*arm, "day"], "left").select(*arm, "day", F.sum("n").over(from_day).alias("at_risk"), F.coalesce("x", F.lit(0)).alias("converted"))

    control = rows.where(F.col("control_test") == CONTROL).groupBy("test_id", "day").agg(F.sum("at_risk").alias("control_at_risk"), F.sum("converted").alias("control_converted"))
    rows = rows.join(control, ["test_id", "day"], "left").fillna(0, ["control_at_risk", "control_converted"])
    all_n, all_x = F.col("at_risk") + F.col("control_at_risk"), F.col("converted") + F.col("control_converted")
    expected = all_x * F.col("at_risk") / all_n
    variance = F.when(all_n > 1, expected * (F.col("control_at_risk") / all_n) * (all_n - all_x) / (all_n - 1)).otherwise(0.0)
    whole, so_far = Window.partitionBy(*arm), Window.partitionBy(*arm).orderBy("day")
    off, spread = F.sum(F.col("converted") - expected).over(whole), F.sum(variance).over(whole)
    return rows.select(
        "test_id", "test_sub_id", "day", "control_test", "at_risk", "converted",
        (1 - F.product(1 - F.col("converted") / F.col("at_risk")).over(so_far)).alias("reached"),
        F.when((F.col("control_test") != CONTROL) & (spread > 0), off * off / spread).alias("chi_square"),
    )


@pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """The probability that a standard normal variable is at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore").astype("float64")


def page_effects(published: DataFrame, page_views: DataFrame, sessions: DataFrame, period: dt.timedelta) -> DataFrame:
    """Per variant and page, the share of visitors who saw it within `period` after exposure,
    against control; p-values are corrected for the number of pages tested (Benjamini-Hochberg)."""
    known = sessions.where(F.col("real_visitor_id") != 0).select("session_id", F.col("real_visitor_id").alias("visitor_id"))
    # whole minutes suffice, because exposures and ends of periods are whole minutes
    minute = truncate_to_minute(F.col("time_stamp")).alias("at")
    seen = page_views.select("session_id", "page_spot_id", minute).distinct().join(known, "session_id").select("visitor_id", "page_spot_id", "at").distinct()
    end = F.col("touch_date") + F.make_dt_interval(secs=F.lit(period.total_seconds()))
    exposed = published.select("test_id", "test_sub_id", "control_test", "visitor_id", "touch_date", end.alias("end"))
    viewers = exposed.join(seen, "visitor_id").where("at >= touch_date AND at < end")
    viewers = viewers.select("test_id", "test_sub_id", "control_test", "page_spot_id", "visitor_id").distinct()
    pages = viewers.groupBy("test_id", "test_sub_id", "control_test", "page_spot_id").agg(F.count("*").alias("viewers"))
    sizes = published.groupBy("test_id", "test_sub_id", "control_test").agg(F.count("*").alias("visitors"))

    is_control = F.col("control_test") == CONTROL
    control_sizes = sizes.where(is_control).groupBy("test_id").agg(F.sum("visitors").alias("control_visitors"))
    control_pages = pages.where(is_control).groupBy("test_id", "page_spot_id").agg(F.sum("viewers").alias("control_viewers"))
    arms = sizes.where(~is_control).join(control_sizes, "test_id")
    tested = arms.join(control_pages.select("test_id", "page_spot_id"), "test_id").select("test_id", "test_sub_id", "page_spot_id")
    tested = tested.union(pages.where(~is_control).select("test_id", "test_sub_id", "page_spot_id")).distinct()
    rows = tested.join(arms, ["test_id", "test_sub_id"]).join(pages.drop("control_test"), ["test_id", "test_sub_id", "page_spot_id"], "left")
    rows = rows.join(control_pages, ["test_id", "page_spot_id"], "left").fillna(0, ["viewers", "control_viewers"])

    share, control_share = F.col("viewers") / F.col("visitors"), F.col("control_viewers") / F.col("control_visitors")
    saw, everyone = F.col("viewers") + F.col("control_viewers"), F.col("visitors") + F.col("control_visitors")
    joint = saw / everyone
    error = F.sqrt(joint * (1 - joint) * (1 / F.col("visitors") + 1 / F.col("control_visitors")))
    enough = (saw >= LEAST_VIEWERS) & (everyone - saw >= LEAST_VIEWERS)
    rows = rows.select(
        "test_id", "test_sub_id", "page_spot_id", "viewers", share.alias("share"), "control_viewers", control_share.alias("control_share"),
        (share - control_share).alias("difference"), F.when(enough, F.try_divide(share - control_share, error)).alias("z"),
    ).withColumn("p_value", _two_sided("z"))
    # from the largest p-value down, each is scaled by the number of tests over its rank
    tests = F.count("p_value").over(Window.partitionBy("test_id"))
    rank = F.count("p_value").over(Window.partitionBy("test_id").orderBy(F.asc_nulls_last("p_value")))
    rows = rows.withColumn("scaled", F.col("p_value") * tests / rank)
    upwards = Window.partitionBy("test_id").orderBy(F.desc_nulls_last("p_value"))
    return rows.withColumn("q_value", F.when(F.col("p_value").isNotNull(), F.min("scaled").over(upwards))).drop("z", "scaled")
