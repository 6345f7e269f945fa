"""Mix sources to target weights by balanced sampling.

Every document of a source is taken target / source_size times on average. The whole part
of that number is certain. The fractional part is an inclusion probability, and the cube
method turns it into 0 or 1: it moves the probabilities of three documents at a time along
the direction that changes neither their expected words nor their expected number, until
one of them is settled. Blocks of a source are settled in parallel and each leaves at most
two documents open; those meet in the next round, and the last two of a source land by a
draw that keeps the expected words.

Defined results: a null or empty text has size 0; null is a source of its own, ordered
last; a source without words has target 0 and none of its documents are taken; rows that
repeat an id are drawn separately and all take the larger draw when documents are copied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.llm.staging import stored
from exposure_engine.llm.words import word_count

BLOCK_ROWS = 2000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: rank, source_rows, source_size and target words.

    Targets share `share` times all words by weight; none exceeds `most` times its source's
    size, and the excess goes to the others by weight. With sources ordered by the level at
    which each is full, those before some point are full and the rest split what is left.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    ranked = by_source.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    filled = ranked.withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(most))}).withColumn("full_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("full_at", "rank")
    before, after, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = filled.withColumn("level", level)
    # The first source that the level does not fill sets the level of all after it.
    shared = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everything)["level"]
    return leveled.withColumn("shared", shared).select(
        "source", "rank", "source_rows", "source_size", F.coalesce(F.least("most", F.col("shared") * F.col("weight")), "most").alias("target")
    )


def settle(size: np.ndarray, p: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1 while sum(p) and sum(p * size) stay as they are.

    At most two stay open, or none if they are to land: then the second last keeps only
    the expected words, and the last is drawn on its own.
    """
    p = p.astype(float).copy()
    draws = iter(rng.random(3 * len(p) + 3))
    live: list[int] = []
    for i in range(len(p)):
        live.append(i)
        if len(live) == 3:
            a, b, c = (float(size[k]) for k in live)
            live = _step(p, live, (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0), next(draws))
    if land and len(live) == 2:
        a, b = (float(size[k]) for k in live)
        live = _step(p, live, (b, -a) if a or b else (1.0, -1.0), next(draws))
    if land:
        for k in live:
            p[k] = float(next(draws) < p[k])
    return p


def _step(p: np.ndarray, live: list[int], way: tuple[float, ...], draw: float) -> list[int]:
    """One random move along `way`, up or down, until a probability reaches 0 or 1."""
    up = min((1 - p[k]) / w if w > 0 else p[k] / -w for k, w in zip(live, way) if w)
    down = min(p[k] / w if w > 0 else (1 - p[k]) / -w for k, w in zip(live, way) if w)
    by = up if draw * (up + down) < down else -down
    for k, w in zip(live, way):
        p[k] += by * w
        if p[k] < 1e-9 or p[k] > 1 - 1e-9:
            p[k] = round(p[k])
    return [k for k in live if 0 < p[k] < 1]


def _settler(seed: int, level: int, land: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settled_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["id", "size"], kind="stable")
        rng = np.random.default_rng([seed, level, int(pdf["rank"].iloc[0]), int(pdf["block"].iloc[0])])
        return pdf.assign(p=settle(pdf["size"].to_numpy(), pdf["p"].to_numpy(), rng, land))

    return settled_block


def draw_mix(
    documents: DataFrame, weights: Sequence[float], share: float, most: float, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Per row of `documents`: key, size, source_size, target and times, how often it is taken."""
    sizes = stored(documents.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix_sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select("id", "size", "rank", "source_rows", "source_size", "target", F.floor(rate + 1e-9).alias("sure"), rate.alias("rate"))
    state = units.withColumn("p", F.greatest(F.col("rate") - F.col("sure"), F.lit(0.0))).withColumn("p", F.when(F.col("p") < 1e-9, 0.0).otherwise(F.col("p"))).drop("rate")
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    settled, level = [], 0
    while True:
        last = largest <= block_rows
        blocks = F.ceil(F.col("source_rows") / block_rows)
        dealt = state.where("p > 0").withColumn("block", F.when(F.lit(last), 0).otherwise(F.pmod(F.xxhash64("id", "size", F.lit(level)), blocks)))
        done = stored(dealt.groupBy("rank", "block").applyInPandas(_settler(seed, level, last), dealt.schema).drop("block"), "mix_round")
        settled += [state.where("p = 0"), done.where("p = 1")]
        if last:
            settled.append(done.where("p = 0"))
            break
        # Every block leaves two open documents at most.
        state = done.where("p < 1").withColumn("source_rows", 2 * F.ceil(F.col("source_rows") / block_rows))
        largest, level = 2 * -(-largest // block_rows), level + 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(F.col("id").alias(key), "size", "source_size", "target", (F.col("sure") + F.col("p")).cast("int").alias("times"))


def mix_sources(documents: DataFrame, weights: Sequence[float], share: float, most: float, key: str = "doc_id", **columns) -> DataFrame:
    """`documents` with every row repeated as often as the mix takes it."""
    times = draw_mix(documents, weights, share, most, key, **columns).groupBy(F.col(key).alias("__id")).agg(F.max("times").alias("__times")).where("__times > 0")
    taken = documents.join(times, F.col(key).eqNullSafe(F.col("__id")))
    own = [F.col(f"`{c}`") for c in documents.columns]
    return taken.withColumn("__again", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*own)
