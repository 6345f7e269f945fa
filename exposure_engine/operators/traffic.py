"""How likely a session is invalid traffic, judged by its visitor.

Bots come back far more often than people, and most of their sessions are found out. So a
session's score starts from the share of invalid sessions among visitors who come about as often,
and moves towards the share among the visitor's own sessions, the more of them are known.

Sessions are dealt into folds by their id. A session is scored by shares that are counted without
its fold, so never by its own label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
PRIOR_SESSIONS = 20  # how many own sessions outweigh the share of similar visitors


def _without_fold(counts: DataFrame, by: str) -> DataFrame:
    """Known and invalid sessions per group and fold, counted over all other folds."""
    group = Window.partitionBy(by)
    rest = {c: F.sum(c).over(group) - F.col(c) for c in ("known", "invalid")}
    return counts.select(by, "fold", *[x.alias(f"{by}_{c}") for c, x in rest.items()])


def invalid_traffic_scores(sessions: DataFrame) -> DataFrame:
    """Per session: known_invalid (null if nobody knows) and score, from 0 to 1."""
    visitor = F.when(F.col("real_visitor_id") != 0, F.col("real_visitor_id"))
    invalid = F.when(F.col("exclusion_type_id") >= 0, F.col("exclusion_type_id") > 0)
    rows = sessions.select("session_id", visitor.alias("visitor"), invalid.alias("known_invalid"), F.pmod(F.xxhash64("session_id"), F.lit(FOLDS)).alias("fold"))

    def counted(of: DataFrame, *by: str) -> DataFrame:
        known, found = F.count("known_invalid").alias("known"), F.count_if("known_invalid").alias("invalid")
        return of.groupBy(*by, "fold").agg(F.count("*").alias("visits"), known, found)

    by_visitor = counted(rows.where("visitor IS NOT NULL"), "visitor")
    # visitors are alike if their numbers of sessions have as many binary digits
    often = F.length(F.bin(F.sum("visits").over(Window.partitionBy("visitor")))).alias("often")
    habits = by_visitor.select("visitor", "fold", often, "known", "invalid")
    unknown = counted(rows.where("visitor IS NULL")).select(F.lit(0).alias("often"), "fold", "known", "invalid")
    similar = habits.select("often", "fold", "known", "invalid").unionByName(unknown).groupBy("often", "fold").agg(F.sum("known").alias("known"), F.sum("invalid").alias("invalid"))

    own = _without_fold(habits, "visitor").join(habits.select("visitor", "fold", "often"), ["visitor", "fold"])
    judged = rows.where("visitor IS NOT NULL").join(own, ["visitor", "fold"]).unionByName(rows.where("visitor IS NULL").withColumn("often", F.lit(0)), allowMissingColumns=True)
    judged = judged.join(F.broadcast(_without_fold(similar, "often")), ["often", "fold"])  # at most 64 groups in each fold

    def count(c: str) -> Column:
        return F.coalesce(c, F.lit(0))

    alike = (count("often_invalid") + 1) / (count("often_known") + 2)
    score = (count("visitor_invalid") + PRIOR_SESSIONS * alike) / (count("visitor_known") + PRIOR_SESSIONS)
    return judged.select("session_id", "known_invalid", score.alias("score"))
