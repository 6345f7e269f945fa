"""Data-quality jobs over the raw tracking logs: validation, orphans, repeats, quarantine, dedup.

All of them are single grouped aggregates or anti joins; none brings rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.functions.timecols import epoch_seconds
from exposure_engine.sources.schemas import SOURCE_SCHEMAS
from exposure_engine.sources.tables import Sources

# Quarantine reasons, in the order they are checked.
CONFLICTING_REPEAT = "conflicting_repeat"
UNKNOWN_SUBSESSION = "unknown_subsession"
NO_VARIANT = "no_variant"
UNKNOWN_VARIANT = "unknown_variant"

# Rows of a table that one task compares with each other when it counts the different ones.
ROWS_PER_TASK = 1_000_000

# Every id reference between the tables: child table, child column, parent table, parent column,
# and an optional filter on the child rows that carry the reference.
REFERENCES = [
    ("assignment_variants", "treatment_tracking_id", "assignments", "treatment_tracking_id", None),
    ("touches", "treatment_tracking_id", "assignments", "treatment_tracking_id", None),
    ("assignments", "tracking_id", "subsessions", "subsession_id", "tracking_type_id = 2"),
    ("assignment_variants", "feature_value_id", "variants", "feature_value_id", None),
    ("variants", "feature_id", "experiments", "feature_id", None),
    ("touches", "feature_id", "experiments", "feature_id", None),
    ("subsessions", "session_id", "sessions", "session_id", None),
    ("page_views", "session_id", "sessions", "session_id", None),
    ("subsessions", "partner_program_promo_id", "promos", "partner_program_promo_id", None),
    ("promos", "channel_id", "channels", "channel_id", None),
    ("sessions", "device_type_id", "device_types", "device_type_id", None),
]


def table_profile(name: str, df: DataFrame, row_count: int) -> DataFrame:
    """One row: row count, null and repeated first-column values, and exact repeated rows.

    Distinct whole rows compare nulls as equal. Rows and first-column values are each dealt to so
    many tasks, by `row_count`, that the different ones of a task fit into little memory.
    """
    first, tasks = F.col(df.columns[0]), 2 + row_count // ROWS_PER_TASK
    rows = df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    keys = df.select(first.alias("key")).where(F.col("key").isNotNull()).repartition(tasks, "key").distinct()
    none = F.lit(0).cast("long")
    whole = rows.agg(
        F.sum("copies").alias("row_count"), F.sum(F.when(first.isNull(), F.col("copies"))).alias("null_first"),
        F.count(F.lit(1)).alias("distinct_rows"), none.alias("distinct_keys"),
    )
    both = whole.unionByName(keys.agg(F.count(F.lit(1)).alias("distinct_keys")), allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), none) for c in both.columns}
    return both.agg(
        F.lit(name).alias("table_name"),
        total["row_count"].alias("row_count"),
        total["null_first"].alias("null_first"),
        (total["row_count"] - total["null_first"] - total["distinct_keys"]).alias("extra_key_rows"),
        (total["row_count"] - total["distinct_rows"]).alias("extra_exact_rows"),
    )


def source_validation(sources: Sources) -> DataFrame:
    """One profile row per source table."""
    names = [n for n in SOURCE_SCHEMAS if n in sources.tables]
    counts = [sources.tables[n].agg(F.lit(n).alias("t"), F.count(F.lit(1)).alias("n")) for n in names]
    sizes = {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}
    return reduce(DataFrame.unionByName, [table_profile(n, sources.tables[n], sizes[n]) for n in names])


def orphan_reference_counts(sources: Sources) -> DataFrame:
    """Per reference: child rows (and distinct values) whose non-null value matches no parent row."""
    frames = []
    for child, ccol, parent, pcol, cond in REFERENCES:
        c = sources.tables[child]
        if cond is not None:
            c = c.where(F.expr(cond))
        c = c.select(F.col(ccol).alias("k")).where(F.col("k").isNotNull())
        p = sources.tables[parent].select(F.col(pcol).alias("k")).distinct()
        if sources.broadcastable(parent):
            p = F.broadcast(p)
        orphans = c.join(p, "k", "left_anti")
        frames.append(
            orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("k").alias("orphan_values")).select(
                F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"), "orphan_rows", "orphan_values"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def _differs(c: str) -> Column:
    # the group's values of c are not all equal, nulls comparing equal to each other
    return (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))


def assignment_versions(assignments: DataFrame) -> DataFrame:
    """Per tracking record: its row count and whether its rows differ in any column."""
    cols = [c for c in assignments.columns if c != "treatment_tracking_id"]
    conflict = reduce(lambda a, b: a | b, [_differs(c) for c in cols])
    return assignments.groupBy("treatment_tracking_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        conflict.alias("conflicting"),
        *[F.max(c).alias(c) for c in cols],
    )


def duplicate_assignment_report(assignments: DataFrame) -> DataFrame:
    """Tracking records with more than one row: repeat count, distinct versions, first and last time."""
    versions = assignments.groupBy(*assignments.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("treatment_tracking_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("recorded_date").alias("first_recorded"),
            F.max("recorded_date").alias("last_recorded"),
        )
        .where(F.col("row_count") > 1)
    )


def classify_assignments(sources: Sources) -> DataFrame:
    """Every distinct tracking record with its quarantine reason, null when clean.

    Reasons, first failing wins: rows that differ; subsession-tracked but tracking an
    unknown subsession; no variant row; a variant row with an unknown variant.
    """
    rec = assignment_versions(sources.assignments)
    subs = sources.subsessions.select(F.col("subsession_id").alias("tracking_id"), F.lit(True).alias("sub_found"))
    av = sources.assignment_variants
    known = sources.as_broadcast("variants", sources.variants.select("feature_value_id", F.lit(True).alias("known")))
    var = av.join(known, "feature_value_id", "left").groupBy("treatment_tracking_id").agg(
        F.count_if(F.col("known").isNull()).alias("unknown_variants")
    )
    j = rec.join(subs, "tracking_id", "left").join(var, "treatment_tracking_id", "left")
    reason = (
        F.when(F.col("conflicting"), F.lit(CONFLICTING_REPEAT))
        .when((F.col("tracking_type_id") == 2) & F.col("sub_found").isNull(), F.lit(UNKNOWN_SUBSESSION))
        .when(F.col("unknown_variants").isNull(), F.lit(NO_VARIANT))
        .when(F.col("unknown_variants") > 0, F.lit(UNKNOWN_VARIANT))
    )
    return j.withColumn("reason", reason)


def clean_assignments(classified: DataFrame) -> DataFrame:
    """One row per clean tracking record: its single distinct version."""
    cols = list(SOURCE_SCHEMAS["assignments"].fieldNames())
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantined_assignments(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("treatment_tracking_id", "reason", "row_count")


def multi_variant_tracking_report(sources: Sources) -> DataFrame:
    """Tracking records holding two or more distinct known variants of one experiment."""
    v = sources.as_broadcast("variants", sources.variants.select("feature_value_id", "feature_id"))
    return (
        sources.assignment_variants.join(v, "feature_value_id")
        .groupBy("treatment_tracking_id", "feature_id")
        .agg(
            F.count_distinct("feature_value_id").alias("variant_count"),
            F.min("feature_value_id").alias("min_variant"),
            F.max("feature_value_id").alias("max_variant"),
        )
        .where(F.col("variant_count") > 1)
    )


def mismatched_touch_report(sources: Sources) -> DataFrame:
    """Per experiment id carried by touches: touch rows (and records) whose record was never
    assigned a variant of that experiment."""
    v = sources.as_broadcast("variants", sources.variants.select("feature_value_id", "feature_id"))
    assigned = sources.assignment_variants.join(v, "feature_value_id").select("treatment_tracking_id", "feature_id").distinct()
    mismatched = sources.touches.join(assigned, ["treatment_tracking_id", "feature_id"], "left_anti")
    return mismatched.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("mismatched_rows"), F.count_distinct("treatment_tracking_id").alias("mismatched_records")
    )


def shared_shopper_keys(shoppers: DataFrame) -> DataFrame:
    """Shopper keys used by two or more distinct visitor ids."""
    return (
        shoppers.where(F.col("shopper_key").isNotNull())
        .groupBy("shopper_key")
        .agg(
            F.count_distinct("visitor_id").alias("visitor_count"),
            F.min("visitor_id").alias("min_visitor_id"),
            F.max("visitor_id").alias("max_visitor_id"),
        )
        .where(F.col("visitor_count") > 1)
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Every distinct whole row once, nulls comparing equal; idempotent."""
    return df.distinct()


def late_page_view_report(page_views: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Per view date: rows, rows that arrived late, and the largest lag in whole seconds.

    A row is late if its time_stamp is earlier than the latest time_stamp of any row with
    a smaller navigation_id. The running maximum is computed without one global ordered
    task: the navigation-id range is cut into contiguous slices; each slice's maximum is
    computed once, and a row's running maximum combines the maxima of all earlier slices
    (a table with one row per slice) with the rows before it in its own slice. Rows
    sharing a navigation_id are identical copies and never make each other late.
    """
    n = num_slices or page_views.sparkSession.sparkContext.defaultParallelism * 4
    lo, hi = page_views.agg(F.min("navigation_id"), F.max("navigation_id")).first()
    if lo is None:
        return page_views.sparkSession.createDataFrame([], "view_date date, row_count bigint, late_rows bigint, max_lag_seconds bigint")
    width = (hi - lo) // n + 1
    # copies share a navigation_id and a time stamp: fold them into one weighted row first
    # (map-side combined), so a heavily repeated id cannot load one window partition
    folded = page_views.groupBy("navigation_id").agg(F.max("time_stamp").alias("time_stamp"), F.count(F.lit(1)).alias("copies"))
    sliced = folded.select(
        "navigation_id",
        "time_stamp",
        "copies",
        ((F.col("navigation_id") - F.lit(lo)) / F.lit(width)).cast("long").alias("slice"),
    )
    maxima = sliced.groupBy("slice").agg(F.max("time_stamp").alias("slice_max"))
    prior = maxima.select(
        "slice", F.max("slice_max").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    )
    earlier = Window.partitionBy("slice").orderBy("navigation_id").rangeBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("local_before", F.max("time_stamp").over(earlier))
    running = F.greatest(F.col("before"), F.col("local_before"))
    lag = epoch_seconds(running) - epoch_seconds(F.col("time_stamp"))
    flagged = local.join(F.broadcast(prior), "slice").select(
        F.to_date("time_stamp").alias("view_date"), "copies", F.when(running > F.col("time_stamp"), lag).alias("lag")
    )
    return flagged.groupBy("view_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("lag").isNotNull(), F.col("copies")).otherwise(0)).alias("late_rows"),
        F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"),
    )
