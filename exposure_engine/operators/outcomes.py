"""What visitors did after their exposure, compared between the arms of an experiment.

Published exposure times are whole minutes, and so are the ends of the observed period. So page
views are first counted per session and minute, which bounds what any visitor can bring however
many pages they view. The counts before both ends of each visitor's period then come from one
running total over the visitor's minutes: no view is joined with every experiment of its visitor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.timecols import truncate_to_minute

CONTROL, TREATMENT = "C", "T"


def views_per_minute(page_views: DataFrame, sessions: DataFrame, goal_pages: tuple[int, ...]) -> DataFrame:
    """Per identified visitor and minute, the page views and those of goal pages; repeated log rows count once.

    Hardly any row of the log repeats, so the tasks that read it only deal it out. However few
    files hold the log, the counting is then spread over all tasks.
    """
    goal = F.col("page_spot_id").isin(list(goal_pages))
    log = page_views.where(F.col("session_id").isNotNull()).select("session_id", truncate_to_minute(F.col("time_stamp")).alias("at"), "navigation_id", goal.alias("goal"))
    views = log.repartition("session_id", "at").groupBy("session_id", "at", "navigation_id").agg(F.max("goal").alias("goal"))
    by_session = views.groupBy("session_id", "at").agg(F.count("navigation_id").alias("views"), F.count_if(F.col("goal") & F.col("navigation_id").isNotNull()).alias("goals"))
    known = sessions.where(F.col("real_visitor_id") != 0).select("session_id", F.col("real_visitor_id").alias("visitor_id"))
    return by_session.join(known, "session_id").groupBy("visitor_id", "at").agg(F.sum("views").alias("views"), F.sum("goals").alias("goals"))


def _visitors_timeline(published: DataFrame, minutes: DataFrame, marks: Column) -> DataFrame:
    """Published rows, as `row`, at each of their marks (an array of structs with a time `at`), among
    the minutes of their visitors."""
    marked = published.select("visitor_id", F.struct(*published.columns).alias("row"), F.inline(marks))
    seen = minutes.join(published.select("visitor_id").distinct(), "visitor_id", "left_semi")
    return marked.unionByName(seen, allowMissingColumns=True)


def _after(days: dt.timedelta) -> Column:
    return F.col("touch_date") + F.make_dt_interval(secs=F.lit(days.total_seconds()))


def counted_between(published: DataFrame, minutes: DataFrame, *bounds: dt.timedelta) -> DataFrame:
    """Published rows with arrays `views` and `goals`: one entry per period between two bounds, given
    from touch_date on. A period includes its first moment but not its last."""
    marks = F.array(*[F.struct(_after(b).alias("at"), F.lit(i).alias("mark")) for i, b in enumerate(bounds)])
    # a mark counts the minutes before it, so its own minute is taken off the total up to it
    until = Window.partitionBy("visitor_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = Window.partitionBy("visitor_id", "at")
    earlier = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) - F.coalesce(F.sum(c).over(own), F.lit(0)) for c in ("views", "goals")}
    totals = _visitors_timeline(published, minutes, marks).select("row", "mark", *[e.alias(c) for c, e in earlier.items()])

    def period(c: str, i: int) -> Column:
        return F.sum(F.when(F.col("mark") == i + 1, F.col(c)).when(F.col("mark") == i, -F.col(c)).otherwise(0))

    periods = {c: F.array(*[period(c, i) for i in range(len(bounds) - 1)]).alias(c) for c in earlier}
    return totals.where(F.col("row").isNotNull()).groupBy("row").agg(*periods.values()).select("row.*", "views", "goals")


def with_outcomes(published: DataFrame, minutes: DataFrame, period: dt.timedelta) -> DataFrame:
    """Published rows with `views` and `goals`, counted from touch_date (inclusive) to `period` later (exclusive)."""
    counted = counted_between(published, minutes, dt.timedelta(0), period)
    return counted.withColumns({c: F.col(c)[0] for c in ("views", "goals")})


def with_first_goal(published: DataFrame, minutes: DataFrame) -> DataFrame:
    """Published rows with `first_goal`, the minute of the first goal page viewed at or after touch_date."""
    goals = minutes.where(F.col("goals") > 0).select("visitor_id", "at", F.col("at").alias("goal"))
    later = Window.partitionBy("visitor_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    timeline = _visitors_timeline(published, goals, F.array(F.struct(F.col("touch_date").alias("at"))))
    return timeline.withColumn("first_goal", F.min("goal").over(later)).where(F.col("row").isNotNull()).select("row.*", "first_goal")


def moments(value: str) -> list[Column]:
    """Number, sum and sum of squares of whole numbers: exact, and they add up over groups."""
    x = F.col(value).cast("decimal(19,0)")
    return [F.count("*").alias("n"), F.sum(x).alias("total"), F.sum(x * x).alias("squares")]


def _mean() -> Column:
    return F.col("total").cast("double") / F.col("n")


def _variance() -> Column:
    """With divisor n - 1; null for one value."""
    n = F.col("n").cast("decimal(12,0)")
    spread = (n * F.col("squares").cast("decimal(25,0)")).cast("decimal(38,0)") - (F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")).cast("decimal(38,0)")
    return F.when(F.col("n") > 1, spread.cast("double") / F.col("n") / (F.col("n") - 1))


def readout(outcomes: DataFrame) -> DataFrame:
    """Per experiment, variant and metric: mean and variance, and the difference from the pooled
    control with its standard error."""
    metrics = outcomes.select(
        "test_id", "test_sub_id", "control_test",
        F.explode(F.create_map(F.lit("checkout"), (F.col("goals") > 0).cast("long"), F.lit("page_views"), F.col("views"))).alias("metric", "x"),
    )
    arms = metrics.groupBy("test_id", "test_sub_id", "metric", "control_test").agg(*moments("x"))
    control = arms.where(F.col("control_test") == CONTROL).groupBy("test_id", "metric").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    control = control.select("test_id", "metric", _mean().alias("control_mean"), (_variance() / F.col("n")).alias("control_error"))
    both = arms.withColumns({"mean": _mean(), "variance": _variance()}).join(control, ["test_id", "metric"], "left")
    compared = F.col("control_test") != CONTROL
    return both.select(
        "test_id", "test_sub_id", "metric", "control_test", F.col("n").alias("visitors"), "mean", "variance",
        F.when(compared, F.col("mean") - F.col("control_mean")).alias("difference"),
        F.when(compared, F.sqrt(F.col("variance") / F.col("n") + F.col("control_error"))).alias("standard_error"),
    )


def segment_readout(outcomes: DataFrame) -> DataFrame:
    """Per experiment, variant and segment of four dimensions: how many visitors reached a goal
    page, and the difference from the pooled control in the same segment. Null is a segment."""
    dimensions = {"device": "initial_device_type", "channel": "channel_group", "region": "region", "new": "is_new"}
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("segment")) for d, c in dimensions.items()])
    each = outcomes.select("test_id", "test_sub_id", "control_test", (F.col("goals") > 0).alias("converted"), F.explode(segments).alias("s"))
    counts = [F.count("*").alias("visitors"), F.count_if("converted").alias("converted")]
    arms = each.groupBy("test_id", "test_sub_id", "s.dimension", "s.segment", "control_test").agg(*counts)
    control = arms.where(F.col("control_test") == CONTROL).groupBy("test_id", "dimension", "segment")
    control = control.agg((F.sum("converted") / F.sum("visitors")).alias("control_rate")).alias("c")
    same = (F.col("a.test_id") == F.col("c.test_id")) & (F.col("a.dimension") == F.col("c.dimension")) & F.col("a.segment").eqNullSafe(F.col("c.segment"))
    rate = F.col("a.converted") / F.col("a.visitors")
    return arms.alias("a").join(control, same, "left").select(
        "a.*", rate.alias("rate"), F.when(F.col("control_test") != CONTROL, rate - F.col("control_rate")).alias("difference")
    )


def interactions(outcomes: DataFrame) -> DataFrame:
    """Per pair of experiments with common visitors: the share reaching a goal page in each
    combination of control and treatment, and how much one treatment's effect depends on the other.

    A visitor's period for a pair begins with the later exposure, so its outcome is that
    exposure's. Pairs are formed within a visitor's row, from as many entries as there are
    experiments, and are added up before any shuffle.
    """
    entry = F.struct("test_id", F.lower("control_test").alias("arm"), "touch_date", (F.col("goals") > 0).alias("converted"))
    visitors = outcomes.where(F.col("control_test").isin(CONTROL, TREATMENT)).groupBy("visitor_id").agg(F.sort_array(F.collect_list(entry)).alias("e"))
    pairs = visitors.where(F.size("e") > 1).select("e", F.posexplode("e").alias("at", "a"))
    pairs = pairs.select("a", F.explode(F.slice("e", F.col("at") + 2, F.size("e"))).alias("b"))
    pairs = pairs.select(
        F.col("a.test_id").alias("test_id_a"), F.col("b.test_id").alias("test_id_b"), F.concat("a.arm", "b.arm").alias("arms"),
        F.when(F.col("a.touch_date") > F.col("b.touch_date"), F.col("a.converted")).otherwise(F.col("b.converted")).alias("converted"),
    )
    cells = ("cc", "ct", "tc", "tt")
    of = {c: F.col("arms") == c for c in cells}
    counted = pairs.groupBy("test_id_a", "test_id_b").agg(
        F.count("*").alias("visitors"),
        *[F.count_if(of[c]).alias(f"n_{c}") for c in cells],
        *[F.try_divide(F.count_if(of[c] & F.col("converted")), F.count_if(of[c])).alias(f"rate_{c}") for c in cells],
    )
    rate = {c: F.col(f"rate_{c}") for c in cells}
    error = sum((F.try_divide(rate[c] * (1 - rate[c]), F.col(f"n_{c}")) for c in cells), F.lit(0.0))
    return counted.select(
        "test_id_a", "test_id_b", "visitors", *rate.values(),
        (rate["tt"] - rate["tc"] - rate["ct"] + rate["cc"]).alias("interaction"), F.sqrt(error).alias("standard_error"),
    )
