"""Linking visitor ids that share shopper accounts into persons.

The graph has visitor ids as nodes; two visitors are linked when they appear with the
same non-null shopper key, and links are transitive. Each key first links its visitors
to its smallest visitor (a star, never all pairs). Components are then found with the
large-star / small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): edges are kept as (larger, smaller) pairs; large-star hangs every
larger neighbour of a node on the smallest id of that node's neighbourhood, small-star
hangs a node and its smaller neighbours on the smallest of them. Rounds repeat until the
edge set stops changing, which takes O(log^2 n) rounds; the graph is then a star around
each component's smallest id. Every step is a grouped minimum (partially aggregated, so
a node with very many neighbours costs one row per task) and a join back to the edges;
no neighbour list is ever collected. Each round's edges are written to the run's folder,
which cuts the lineage so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Visitor id of unidentified traffic; it shares keys with everyone and is left out.
UNIDENTIFIED_VISITOR = 0


def shopper_edges(shoppers: DataFrame) -> DataFrame:
    return (
        shoppers.where((F.col("visitor_id") != UNIDENTIFIED_VISITOR) & F.col("shopper_key").isNotNull())
        .select("visitor_id", "shopper_key")
        .distinct()
    )


def _oriented(a: str, b: str, df: DataFrame) -> DataFrame:
    """Distinct (u, v) edges with u > v, self loops dropped."""
    return (
        df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("n")).select("u", F.least("u", "n").alias("m"))
    hung = both.join(smallest, "u").where(F.col("v") > F.col("u"))
    return _oriented("v", "m", hung)


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(smallest, "u").select("v", "m").unionByName(smallest.select(F.col("u").alias("v"), "m"))
    return _oriented("v", "m", hung)


def component_roots(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """For links (a, b) between comparable ids: every id u that isn't the smallest of its component, and that smallest id as root."""
    path = f"{work_dir}/edges-0"
    _oriented("a", "b", edges).write.parquet(path)
    known = spark.read.parquet(path)
    size, rnd = known.count(), 0
    while size:
        rnd += 1
        path = f"{work_dir}/edges-{rnd}"
        _small_star(_large_star(known)).write.parquet(path)
        stored = spark.read.parquet(path)
        stored_size = stored.count()
        # both are distinct edge sets: equal sizes and nothing new means equal sets
        done = stored_size == size and stored.join(known, ["u", "v"], "left_anti").limit(1).count() == 0
        known, size = stored, stored_size
        if done:
            break
    return known.groupBy("u").agg(F.min("v").alias("root"))


def visitor_components(spark: SparkSession, shoppers: DataFrame, work_dir: str) -> DataFrame:
    """One row per visitor id of shoppers other than 0: its component (smallest visitor id) and size."""
    links = shopper_edges(shoppers)
    nodes = shoppers.where(F.col("visitor_id") != UNIDENTIFIED_VISITOR).select("visitor_id").distinct()
    key_min = links.groupBy("shopper_key").agg(F.min("visitor_id").alias("key_min"))
    roots = component_roots(spark, links.join(key_min, "shopper_key").select(F.col("visitor_id").alias("a"), F.col("key_min").alias("b")), work_dir)
    labels = nodes.join(roots, nodes.visitor_id == roots.u, "left").select(
        "visitor_id", F.coalesce(F.col("root"), F.col("visitor_id")).alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("visitor_id", F.col("label").alias("component_id"), "component_size")


def person_arm_conflicts(published: DataFrame, components: DataFrame) -> DataFrame:
    """Persons with two or more published visitor ids, and whether those ids sit in different arms.

    A published visitor without a component is a person of its own.
    """
    j = published.select("visitor_id", "control_test").join(components.select("visitor_id", "component_id"), "visitor_id", "left")
    j = j.withColumn("component_id", F.coalesce(F.col("component_id"), F.col("visitor_id")))
    agg = j.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("published_visitors"), F.count_distinct("control_test").alias("arms")
    )
    return agg.where(F.col("published_visitors") >= 2).withColumn("conflicting", F.col("arms") > 1)
