"""Page filter: keep only the sessions that viewed given pages in the window.

The filter keeps *every* subsession of a qualifying session, even those before the
page view, and drops all subsessions of other sessions. It runs before the rollups, so
it can hide a hop or an excluded session and move a visitor's first exposure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.timecols import ntz
from exposure_engine.spec import PAGE_WINDOW_ID_BOUNDS, ExperimentSpec

# Length of the probe at the start of each window date that stands for the date in
# navigation-id terms.
PROBE_MINUTES = 2


def page_hit_sessions(page_views: DataFrame, pages: tuple[int, ...], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct non-null sessions with a view of one of the pages, time_stamp in [start, end].

    Page and time predicates reach the scan; the distinct is partially aggregated
    before its shuffle, so a heavily viewed page costs one row per session per task.
    """
    return (
        page_views.where(
            F.col("page_spot_id").isin(list(pages))
            & F.col("time_stamp").between(ntz(start), ntz(end))
            & F.col("session_id").isNotNull()
        )
        .select("session_id")
        .distinct()
    )


def navigation_id_bounds(page_views: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """One row: the smallest navigation id in the first two minutes of each window date.

    min_id comes from start_date 00:00:00-00:02:00, max_id from end_date's; a probe
    without rows gives null, and start_found / end_found tell which probes had rows.
    """
    def probe(day: dt.date):
        lo = dt.datetime.combine(day, dt.time())
        return F.col("time_stamp").between(ntz(lo), ntz(lo + dt.timedelta(minutes=PROBE_MINUTES)))

    in_start, in_end = probe(start_date), probe(end_date)
    return (
        page_views.where(in_start | in_end)
        .agg(
            F.min(F.when(in_start, F.col("navigation_id"))).alias("min_id"),
            F.min(F.when(in_end, F.col("navigation_id"))).alias("max_id"),
        )
        .select("min_id", "max_id", F.col("min_id").isNotNull().alias("start_found"), F.col("max_id").isNotNull().alias("end_found"))
    )


def id_range(page_views: DataFrame, start_date: dt.date, end_date: dt.date) -> tuple[int, int] | None:
    """The navigation-id range standing for the window, or None if the start probe is empty.

    The range runs from the start probe's id to the larger of the two probes' ids;
    an empty end probe shrinks it to the start id alone. The one-row probe result is
    the only thing brought to the driver, and comes back as literals the scan can prune on.
    """
    row = navigation_id_bounds(page_views, start_date, end_date).first()
    if row is None or row["min_id"] is None:
        return None
    lo = row["min_id"]
    hi = lo if row["max_id"] is None else max(lo, row["max_id"])
    return lo, hi


def id_bounded_page_hit_sessions(page_views: DataFrame, pages: tuple[int, ...], bounds: tuple[int, int] | None) -> DataFrame:
    """Sessions with a view of one of the pages whose navigation_id lies in bounds, whatever its time.

    Without bounds no session qualifies.
    """
    if bounds is None:
        return page_views.where(F.lit(False)).select("session_id")
    lo, hi = bounds
    return (
        page_views.where(
            F.col("page_spot_id").isin(list(pages))
            & F.col("navigation_id").between(F.lit(lo), F.lit(hi))
            & F.col("session_id").isNotNull()
        )
        .select("session_id")
        .distinct()
    )


def qualifying_sessions(page_views: DataFrame, spec: ExperimentSpec) -> DataFrame:
    if spec.page_window == PAGE_WINDOW_ID_BOUNDS:
        return id_bounded_page_hit_sessions(page_views, spec.pages, id_range(page_views, spec.start_date, spec.end_date))
    return page_hit_sessions(page_views, spec.pages, spec.window_start, spec.window_end)


def filter_by_pages(stage: DataFrame, hits: DataFrame) -> DataFrame:
    """Stage rows whose session is among hits (a left semi join: stage rows are never duplicated)."""
    return stage.join(hits, "session_id", "left_semi")


def apply_page_filter(stage: DataFrame, page_views: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """The stage unchanged when no pages are given; else only subsessions of qualifying sessions."""
    if not spec.pages:
        return stage
    return filter_by_pages(stage, qualifying_sessions(page_views, spec))
