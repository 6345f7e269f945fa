"""Whether an experiment's variants got the shares of visitors that were planned."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

BROKEN_BELOW = 0.001


def chi_square_tail(x: float, freedom: int) -> float:
    """The probability that a chi-square variable with `freedom` degrees of freedom reaches x.

    For whole degrees the incomplete gamma function is a finite sum, of terms that grow from one
    to the next by x / (freedom - 2i).
    """
    if x <= 0:
        return 1.0
    if freedom <= 0:
        return 0.0
    odd = freedom % 2
    tail = math.erfc(math.sqrt(x / 2)) if odd else 0.0
    log_term = -x / 2 + (0.5 * math.log(2 * x / math.pi) if odd else 0.0)
    for divisor in range(2 + odd, freedom + 1, 2):
        tail += math.exp(log_term)
        log_term += math.log(x / divisor)
    return min(tail, 1.0)


@pandas_udf(DoubleType())
def _tail(x: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else chi_square_tail(a, int(b)) for a, b in zip(x, freedom)], dtype="float64")


def arm_balance(published: DataFrame, variants: DataFrame, splits: DataFrame) -> DataFrame:
    """Per variant of every published experiment, its share of visitors beside the planned one.

    Weights that are missing, null or negative are 0. `broken` holds for an experiment if a
    variant of weight 0 has visitors or if chance alone would hardly ever give such shares.
    Without any weight there is no plan to compare with. After the first count, the rows are as
    few as there are variants.
    """
    counts = published.groupBy("test_id", "test_sub_id").agg(F.count("*").alias("visitors"))
    weights = splits.select("feature_value_id", F.greatest(F.coalesce("traffic_weight", F.lit(0)), F.lit(0)).alias("weight"))
    listed = variants.select("feature_value_id", F.col("feature_id").alias("test_id")).join(weights, "feature_value_id", "left")
    listed = listed.select("test_id", F.col("feature_value_id").alias("test_sub_id"), F.coalesce("weight", F.lit(0)).alias("weight"))
    rows = listed.join(counts, ["test_id", "test_sub_id"], "left").fillna(0, ["visitors"])

    experiment = Window.partitionBy("test_id")
    rows = rows.withColumns({"all": F.sum("visitors").over(experiment), "planned": F.sum("weight").over(experiment)}).where(F.col("all") > 0)
    share = F.try_divide("weight", "planned")
    expected = share * F.col("all")
    off = F.when(F.col("weight") > 0, (F.col("visitors") - expected) ** 2 / expected)
    rows = rows.withColumns(
        {
            "configured_share": share,
            "chi_square": F.sum(off).over(experiment),
            "freedom": F.count_if(F.col("weight") > 0).over(experiment) - 1,
            "unplanned": F.max((F.col("weight") == 0) & (F.col("visitors") > 0)).over(experiment),
        }
    )
    broken = F.when(F.col("planned") > 0, F.col("unplanned") | (_tail("chi_square", "freedom") < BROKEN_BELOW))
    return rows.select("test_id", "test_sub_id", "visitors", (F.col("visitors") / F.col("all")).alias("observed_share"), "configured_share", "chi_square", broken.alias("broken"))
