"""Distinct counts and quantiles per group, exact and approximate.

Approximate versions use Spark's sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind percentile_approx), which merge map-side and keep a
bounded state per group however large the group is.

The exact quantile never gathers a group into one task either: rows are range-sorted
by (group, value) across all tasks and numbered, a group's quantile positions are
computed from its first row number and size, and only the rows at those positions are
fetched back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Log2 of the buckets of the distinct-count sketch: it counts small groups exactly, and large ones within about 1%.
DISTINCT_BITS = 14
# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

_LOCAL_BITS = 33


def approx_distinct(c: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(DISTINCT_BITS))), F.lit(0))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Per group: row count and approximate quantiles q_<p*100> of value."""
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(group, "n", *[F.col("q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)])


def exact_quantiles(spark: SparkSession, df: DataFrame, group: str, value: str, probs: list[float], work_dir: str) -> DataFrame:
    """Per group: row count, maximum, and exact quantiles q_<p*100> of value.

    The quantile p is the value at 0-based position p * (n - 1) of the group's sorted
    values, linearly interpolated between its two neighbours.
    """
    ordered = (
        df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .repartitionByRange("g", "v")
        .sortWithinPartitions("g", "v")
        .withColumn("mid", F.monotonically_increasing_id())
    )
    # numbering is fixed once written: task index in the high bits, position in task in the low bits
    path = f"{work_dir}/numbered"
    ordered.write.parquet(path)
    numbered = spark.read.parquet(path).select(
        "g", "v", F.shiftright("mid", _LOCAL_BITS).alias("task"), (F.col("mid") - F.shiftleft(F.shiftright("mid", _LOCAL_BITS), _LOCAL_BITS)).alias("pos")
    )
    per_task = numbered.groupBy("task").agg(F.count(F.lit(1)).alias("c"))
    offsets = per_task.select(
        "task", F.coalesce(F.sum("c").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off")
    )
    ranked = numbered.join(F.broadcast(offsets), "task").select("g", "v", (F.col("off") + F.col("pos")).alias("rank"))
    stats = ranked.groupBy("g").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("n"), F.max("v").alias("max_v"))
    wanted = stats.select(
        "g", "start", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).select(
        "g", "p", (F.col("p") * (F.col("n") - 1)).alias("x"), "start"
    ).select(
        "g", "p", (F.col("x") - F.floor("x")).alias("frac"),
        (F.col("start") + F.floor("x")).cast("long").alias("lo"), (F.col("start") + F.ceil("x")).cast("long").alias("hi"),
    )
    at = ranked.select(F.col("rank"), F.col("v"))
    lo = wanted.join(at.withColumnRenamed("rank", "lo").withColumnRenamed("v", "lo_v"), "lo")
    both = lo.join(at.withColumnRenamed("rank", "hi").withColumnRenamed("v", "hi_v"), "hi")
    q = both.select("g", "p", (F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))).alias("q"))
    cols = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(f"q{int(round(p * 100))}") for p in probs]
    qs = q.groupBy("g").agg(*cols)
    return stats.join(qs, "g").select(F.col("g").alias(group), "n", "max_v", *[f"q{int(round(p * 100))}" for p in probs])
