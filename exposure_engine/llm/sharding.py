"""Shards of near equal size that never split a group of equal texts.

Best-fit-decreasing packing: groups go by falling size into the bin with the least room that
still holds them. Only large groups are packed one by one. There are at most `most_items` of
them, because each is larger than that share of the corpus. All other groups are dealt into
`most_items` parcels by the hash of their text, and each parcel is packed as a whole. So the
packing sees a bounded number of items at every corpus size, and a document's parcel follows
from its own text.

Defined results: a null text has no bytes and belongs with empty texts; rows that repeat a key
are kept; a group larger than a shard's share has a shard to itself and makes it larger.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.llm.staging import stored

MOST_ITEMS = 20_000
SLOT_BLOCK = 20_000


def best_fit_decreasing(items: Iterable[tuple[str, int]], capacity: int) -> list[list[str]]:
    """Bins of items (name, size). Open bins are kept in order of their room, so the tightest
    one that fits is found by bisection. An item above the capacity gets a bin of its own."""
    bins: list[list[str]] = []
    rooms: list[tuple[int, int]] = []
    for name, size in sorted(items, key=lambda i: (-i[1], i[0])):
        at = bisect_left(rooms, (size, -1))
        room, number = rooms.pop(at) if at < len(rooms) else (max(capacity, size), len(bins))
        if number == len(bins):
            bins.append([])
        bins[number].append(name)
        insort(rooms, (room - size, number))
    return bins


def pack_into(items: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """The bin of each item, with the least capacity (found by bisection) that needs at most `shards` bins."""
    low = -(-sum(size for _, size in items) // shards)
    high = low + max((size for _, size in items), default=0)
    while low < high:
        capacity = (low + high) // 2
        low, high = (low, capacity) if len(best_fit_decreasing(items, capacity)) <= shards else (capacity + 1, high)
    return {name: number for number, names in enumerate(best_fit_decreasing(items, low)) for name in names}


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text", most_items: int = MOST_ITEMS) -> DataFrame:
    """Per row: key, size in bytes (plus 1), text_crc32, shard and slot, its place in the shard from 0."""
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        documents.select(
            F.col(key).alias("key"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.sha2(body, 256).alias("digest"),
            F.pmod(F.xxhash64(body), F.lit(most_items)).cast("string").alias("parcel"),
        ),
        "shard_sizes",
    )
    groups = rows.groupBy("digest", "parcel").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * most_items > total)
    rest = groups.where(F.col("size") * most_items <= total).groupBy("parcel").agg(F.sum("size").alias("size"))
    items = [tuple(r) for r in large.select("digest", "size").unionByName(rest.select(F.col("parcel").alias("digest"), "size")).collect()]  # 2 * most_items at most
    place = F.broadcast(spark.createDataFrame(list(pack_into(items, shards).items()), "item string, shard int"))
    alone = rows.join(place.withColumnRenamed("item", "digest"), "digest", "left")
    parcels = place.select(F.col("item").alias("parcel"), F.col("shard").alias("parcel_shard"))
    placed = alone.join(F.broadcast(parcels), "parcel", "left").select("key", "size", "text_crc32", F.coalesce("shard", "parcel_shard").alias("shard"), F.xxhash64("key", "digest").alias("deal"))
    return with_slots(placed, rows.count()).select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")


def with_slots(placed: DataFrame, n: int) -> DataFrame:
    """Number the rows of every shard from 0, counting in blocks of bounded size."""
    dealt = placed.withColumn("block", F.pmod("deal", F.lit(n // SLOT_BLOCK + 1)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "deal"))
    return dealt.withColumn("inside", inside).join(starts, ["shard", "block"]).withColumn("slot", F.col("start") + F.col("inside") - 1)
