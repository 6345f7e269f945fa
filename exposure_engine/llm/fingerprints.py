"""Document fingerprints by consistent weighted sampling, in Spark SQL functions alone.

The terms of a text are its pairs of neighbouring words (and its last word), weighted by how
often they occur. For every sample, each term draws two gamma values and an offset that depend
on the term and the sample alone; they turn its weight into a level and a rank, and the smallest
rank of all terms is the sample's value. Two texts agree on a sample with a probability equal to
the generalised Jaccard similarity of their terms, sum(min(weights)) / sum(max(weights)).

Defined results: null and empty texts are equal and have a fingerprint of their own; a table
of one row follows itself; rows that repeat a key come in the order of their texts.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.llm.staging import stored

SAMPLES = 64
SLICE_BYTES = 4 << 20
BLANK = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column, first: int, n: int) -> Column:
    """A number between 0 and 1 from n bits of a hash."""
    return (F.shiftrightunsigned(bits, first).bitwiseAND((1 << n) - 1) + F.lit(0.5)) / F.lit(float(1 << n))


def sample_rank(term: Column, weight: Column, sample: int) -> Column:
    """The rank that a weighted term has in a sample; the smallest wins.

    Scale and shape follow the gamma distribution with shape 2. The scale is drawn as the sum of two
    exponentials, below and above, whose share in it is the offset. So terms that occur once,
    which have level 0, take a single logarithm.
    """
    bits, more = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    shape = -F.log(_uniform(bits, 0, 21) * _uniform(bits, 21, 21))
    above = _uniform(bits, 42, 22)
    below = -F.log(_uniform(more, 0, 32))
    scale = below - F.log(above)
    level = F.floor((F.log(weight) + below) / scale)
    return shape * above * F.when(weight > 1, F.exp(-scale * level)).otherwise(1.0)


def fingerprint(texts: DataFrame, keys: list[str], text: str, samples: int = SAMPLES) -> DataFrame:
    """One row per row of `texts`, whose `keys` tell its rows apart: keys and `samples`, an
    array of integers.

    Rows dealt out by some of the keys before aren't shuffled again.
    """
    words = texts.select(*keys, F.split(F.coalesce(text, F.lit("")), BLANK).alias("__words"))
    pairs = F.arrays_zip(F.col("__words").alias("a"), F.slice("__words", F.lit(2), F.size("__words")).alias("b"))
    terms = words.select(*keys, F.inline(pairs).alias("__a", "__b")).select(*keys, F.xxhash64("__a", "__b").alias("__term"))
    weighted = terms.groupBy(*keys, "__term").agg(F.count("*").alias("__weight"))
    lowest = [F.min(sample_rank(F.col("__term"), F.col("__weight"), k)).alias(f"__s{k}") for k in range(samples)]
    return weighted.groupBy(*keys).agg(*lowest).select(*keys, F.array(*(F.hash(f"__s{k}") for k in range(samples))).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of the samples on which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.size(a).cast("double")


def as_text(samples: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, eight for each sample."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def with_following(documents: DataFrame, key: str, text: str, slices: int) -> DataFrame:
    """Columns slice, row, key, text, next_row and next_text: by descending key, every row and the one
    after it; the first row follows the last.

    Keys are cut into slices of about equal size, and every slice also gets a copy of the first
    row of the slice after it.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce(F.col("key").cast("double"), F.lit(-math.inf)))
    cuts = sorted({x for x in rows.approxQuantile("place", [i / slices for i in range(1, slices)] or [0.5], 0.2 / slices) if math.isfinite(x)}) or [0.0]
    order = [F.desc_nulls_last("key"), F.desc("text"), F.desc("row")]
    found = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="found").transform(rows)
    sliced = found.select("row", "key", "text", F.col("found").cast("int").alias("slice"))
    down = Window.orderBy(F.desc("slice"))
    before = sliced.groupBy("slice").agg(F.lit(True).alias("guard")).select(
        "slice", "guard", F.coalesce(F.lag("slice").over(down), F.min("slice").over(Window.partitionBy())).alias("before")
    )
    first = sliced.withColumn("n", F.row_number().over(Window.partitionBy("slice").orderBy(*order))).where("n = 1")
    guards = first.join(before, "slice").select("row", "key", "text", F.col("before").alias("slice"), "guard")
    both = sliced.withColumn("guard", F.lit(False)).unionByName(guards).repartition(slices, "slice")
    chain = Window.partitionBy("slice").orderBy("guard", *order)
    both = sliced.withColumn("guard", F.lit(False)).unionByName(guards).repartition(slices, "slice")
    return both.withColumns({"next_row": F.lead("row").over(chain), "next_text": F.lead("text").over(chain)}).where(~F.col("guard")).drop("guard")


def fingerprint_edits(documents: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Per row: key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.

    The edited text is the text with its last third replaced by the start of the text that
    follows by descending key.
    """
    slices = 1 + (documents.agg(F.sum(F.length(text))).first()[0] or 0) // SLICE_BYTES
    chained = with_following(documents, key, text, slices)
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    versions = chained.select("slice", "row", F.posexplode(F.array("text", edited)).alias("version", "text"))
    facts = chained.select("row", "key", "next_row", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    made = stored(fingerprint(versions, ["slice", "row", "version"], "text", samples), "fingerprints")
    own = made.where("version = 0")
    changed = made.where("version = 1").select("row", F.col("samples").alias("edited"))
    after = own.select(F.col("row").alias("next_row"), F.col("samples").alias("next"))
    return facts.join(own, "row").join(changed, "row").join(after, "next_row").select(
        F.col("key").alias(key),
        "n_chars",
        "edited_sha256",
        as_text(F.col("samples")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next")).alias("near_next"),
    )
