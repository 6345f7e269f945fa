"""Near copies: texts whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

A parity-sketch join. Texts meet in bands of similar set size. In each band, shingles are dealt
into groups by hash, and the XOR of a group's shingle hashes is its parity sketch. Linked sets
differ in few shingles, so they agree on some groups (pigeonhole), whose sketches then meet in
a shuffle. `band_plan` deals often enough that a link without a common sketch is about as
unlikely as a hash collision. Candidate pairs are first tested by a second sketch of BITS parity
bits per text, whose Hamming distance is never above the true number of differing shingles, and
then on the shingles themselves.

Equal sets are folded into one node before anything is compared. Texts with a common sketch are
first compared with one of them only. Groups that this leaves in more than one component are then
compared in full across components. So a family of near copies costs a row per text and sketch.

Defined results: null and blank texts have no shingles and are linked with nothing; a text with
fewer words than a shingle has one shingle, its whole sequence; rows that repeat a key or have none
are compared by their own texts; a component without any key has a null id.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.bpe import slices
from exposure_engine.llm.staging import stored
from exposure_engine.llm.words import gram_hashes, mix, word_hashes
from exposure_engine.llm.worker import release
from exposure_engine.operators.identity import component_roots
from exposure_engine.session import new_run_folder

WORDS = 5
LEAST = (75, 100)  # the least similarity, as a fraction
BITS = 1024
BUCKET_SKETCHES = 1_000_000
U64 = np.uint64


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text, A-Z lower-cased."""
    words = word_hashes(texts, fold_case=True)
    grams, _ = gram_hashes(words, WORDS)
    short = {k: gram_hashes(words, k, seed=k + 10)[0] for k in range(1, WORDS)} if (words.counts < WORDS).any() else {}
    out = []
    for first, n in zip(words.first[:-1].tolist(), words.counts.tolist()):
        out.append(np.unique(grams[first : first + n - WORDS + 1]) if n >= WORDS else short[n][first : first + 1] if n else grams[:0])
    return out


def band_of(n: int) -> int:
    """Bands grow by a third, so that linked sets lie in one band or in neighbouring ones."""
    return int(math.log(n) / math.log(LEAST[1] / LEAST[0]) + 1e-9)


@functools.lru_cache(maxsize=None)
def band_plan(band: int) -> tuple[int, int]:
    """Groups per deal and number of deals for sets of a band and the next one.

    Of `groups` groups, those that hold a common shingle and none of the differing ones number
    `agree` on average; 20 of them over all deals leave a chance of exp(-20) for none. Small sets
    need a group more than they have differing shingles, or every group may hold one.
    """
    ratio = LEAST[1] / LEAST[0]
    least, most = ratio**band, ratio ** (band + 2)
    differ = int(2 * most * (LEAST[1] - LEAST[0]) / (LEAST[1] + LEAST[0]))
    if not differ:
        return 0, 0  # such sets are linked only if they are equal
    plans = []
    for groups in {differ + 1, *(int(least / 2 * i / 12) for i in range(1, 13))} - {0, 1}:
        agree = groups * (1 - 1 / groups) ** differ * (1 - math.exp(-least / groups))
        plans.append((math.ceil(20 / agree), groups))
    deals, groups = min(plans)
    return groups, deals


def sketches(shingles: np.ndarray) -> np.ndarray:
    """Parity sketches of one set, for its own band and the one below."""
    out = []
    for band in {band_of(len(shingles)), max(0, band_of(len(shingles)) - 1)}:
        groups, deals = band_plan(band)
        for deal in range(deals):
            salted = mix(shingles ^ U64((band * 1009 + deal + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            group = ((salted >> U64(40)) * U64(groups)) >> U64(24)
            parity = np.zeros(groups, U64)
            np.bitwise_xor.at(parity, group.astype(np.int64), salted)
            filled = np.flatnonzero(parity)
            out.append(mix(parity[filled] + filled.astype(U64)))
    return np.concatenate(out) if out else np.zeros(0, U64)


def parity_bits(shingles: np.ndarray) -> bytes:
    """BITS parities of the number of shingles that hash to each of them."""
    return np.packbits(np.bincount((shingles >> U64(20)).astype(np.int64) % BITS, minlength=BITS).astype(np.uint8) & 1).tobytes()


def describe(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: key, row (a hash of key and text), n (set size), node (an id that equal sets share) and parity bits."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for b in batches:
            for part in slices(b, 2):
                sets = shingle_sets(part.column(2))
                nodes = [_node(s) for s in sets]
                yield pa.record_batch([part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array(map(parity_bits, sets), pa.binary())], ["key", "row", "n", "node", "bits"])

    rows = documents.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    schema = rows.select("key", "row", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("node"), F.lit(b"").alias("bits")).schema
    return rows.mapInArrow(of_task, schema)


def _node(shingles: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(mix(shingles + U64(1)), keepdims=True) + U64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def shared_sketches(texts: DataFrame, buckets: int) -> DataFrame:
    """Rows leader, node: the nodes of every sketch that more than one node has, and the smallest of them.

    Tasks send sketches as packed arrays, one for each of `buckets` hash ranges.
    """

    def sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in batches:
            for part in slices(b, 0):
                made, nodes = [np.zeros(0, U64)], []
                for s in shingle_sets(part.column(0)):
                    node = _node(s)
                    if len(s) and node not in seen:
                        seen.add(node)
                        made.append(sketches(s))
                        nodes.append(np.full(len(made[-1]), node, np.int64))
                all_made, all_nodes = np.concatenate(made), np.concatenate([np.zeros(0, np.int64), *nodes])
                bucket = (all_made % U64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket, minlength=buckets))
                used = np.flatnonzero(np.diff(ends, prepend=0))
                cut = [(order[(ends[i - 1] if i else 0) : ends[i]]) for i in used]
                yield pa.record_batch([pa.array(used), pa.array([all_made[i].tobytes() for i in cut], pa.binary()), pa.array([all_nodes[i].tobytes() for i in cut], pa.binary())], ["bucket", "sketches", "nodes"])

    def meet(table: pa.Table) -> pa.Table:
        made = np.frombuffer(b"".join(table.column("sketches").to_pylist()), np.int64)
        nodes = np.frombuffer(b"".join(table.column("nodes").to_pylist()), np.int64)
        order = np.lexsort((nodes, made))
        made, nodes = made[order], nodes[order]
        new = np.ones(len(made), bool)
        new[1:] = (made[1:] != made[:-1]) | (nodes[1:] != nodes[:-1])
        made, nodes = made[new], nodes[new]
        start = np.flatnonzero(np.diff(made, prepend=made[:1] - 1))
        size = np.diff(np.append(start, len(made)))
        # sketches of the same nodes say the same: one of them stays
        members = np.add.reduceat(mix(nodes.view(U64)), start) if len(start) else np.zeros(0, U64)
        several = np.flatnonzero(size > 1)
        kept = several[np.unique(members[several], return_index=True)[1]]
        rows = np.repeat(start[kept] - np.cumsum(size[kept]) + size[kept], size[kept]) + np.arange(size[kept].sum())
        return pa.table({"leader": np.repeat(nodes[start[kept]], size[kept]), "node": nodes[rows]})

    packed = texts.mapInArrow(sketch_all, "bucket long, sketches binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(meet, "leader long, node long")


def verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs (a, b) of nodes that are linked. nodes: node, row (of one of its texts), n and bits."""
    facts = nodes.select("node", "row", "n", "bits")
    sided = pairs.join(facts.toDF("a", "a_row", "a_n", "a_bits"), "a").join(facts.toDF("b", "b_row", "b_n", "b_bits"), "b")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (np.frombuffer(b"".join(b.column(i).to_pylist()), np.uint8).reshape(-1, BITS // 8) for i in (4, 5))
            apart = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
            total = b.column(6).to_numpy() + b.column(7).to_numpy()
            fits = apart * (LEAST[0] + LEAST[1]) <= total * (LEAST[1] - LEAST[0])
            yield pa.RecordBatch.from_arrays(b.columns[:4], ["a", "b", "a_row", "b_row"]).filter(pa.array(fits))

    similar = (F.least("a_n", "b_n") * LEAST[1] >= F.greatest("a_n", "b_n") * LEAST[0]).alias("fits")
    left = stored(sided.where(similar).select("a", "b", "a_row", "b_row", "a_bits", "b_bits", "a_n", "b_n").mapInArrow(near, "a long, b long, a_row long, b_row long"), "near_pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 1):
                yield pa.record_batch([part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())], ["row", "shingles"])

    wanted = left.select(F.col("a_row").alias("row")).unionByName(left.select(F.col("b_row").alias("row"))).distinct()
    texts = documents.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text")).join(wanted, "row").dropDuplicates(["row"])
    made = stored(texts.mapInArrow(sets, "row long, shingles binary"), "near_sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fits = []
            for x, y in zip(b.column(2), b.column(3)):
                x, y = np.frombuffer(x.as_py(), U64), np.frombuffer(y.as_py(), U64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                fits.append(LEAST[1] * common >= LEAST[0] * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(b.columns[:2], ["a", "b"]).filter(pa.array(fits, pa.bool_()))

    both = left.join(made.toDF("a_row", "x"), "a_row").join(made.toDF("b_row", "y"), "b_row")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def pairs_across(table: pa.Table) -> pa.Table:
    """Pairs of a group's nodes in different parts whose sizes and parity bits allow a link."""
    table = table.sort_by("n")
    node, part, n = (table.column(c).to_numpy() for c in ("node", "part", "n"))
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), U64).reshape(len(n), -1)
    ends = np.searchsorted(n * LEAST[0], n * LEAST[1], "right")  # sets up to a third larger
    found = [np.zeros((2, 0), np.int64)]
    for i, end in enumerate(ends.tolist()):
        others = i + 1 + np.flatnonzero(part[i + 1 : end] != part[i])
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
        others = others[apart * (LEAST[0] + LEAST[1]) <= (n[others] + n[i]) * (LEAST[1] - LEAST[0])]
        found.append(np.stack((np.minimum(node[others], node[i]), np.maximum(node[others], node[i]))))
    a, b = np.concatenate(found, 1)
    return pa.table({"a": a, "b": b})


def with_first(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: key, row, n and first, the key and row of the text with the smallest key that links lead to."""
    spark = documents.sparkSession
    rows = stored(describe(documents, key, text), "near_rows")
    nodes = stored(rows.where("n > 0").groupBy("node").agg(F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "row")).alias("first"), F.first("n").alias("n"), F.first("bits").alias("bits")).withColumn("row", F.col("first.row")), "near_nodes")
    buckets = 1 + (rows.agg(F.sum("n")).first()[0] or 0) // (2 * BUCKET_SKETCHES)
    # sketches with the same leader are one group: a family shares hundreds of them
    meeting = stored(shared_sketches(documents.select(F.col(text).alias("text")), buckets).distinct(), "near_sketches")
    tested = meeting.where("leader <> node").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    first = stored(verified(tested, nodes, documents, key, text), "near_links")
    roots = component_roots(spark, first, new_run_folder(spark, "near_roots"))

    placed = meeting.join(roots, meeting.node == roots.u, "left").select("leader", "node", F.coalesce("root", "node").alias("part"))
    split = placed.groupBy("leader").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("leader")
    open_groups = stored(placed.join(split, "leader"), "near_open")
    across = open_groups.join(nodes.select("node", "n", "bits"), "node").groupBy("leader").applyInArrow(pairs_across, "a long, b long").distinct()
    second = verified(across.join(tested, ["a", "b"], "left_anti"), nodes, documents, key, text)
    links = stored(second.unionByName(first), "near_links")

    ends = component_roots(spark, links, new_run_folder(spark, "near_roots"))
    members = nodes.join(ends, nodes.node == ends.u, "left").select("node", "first", F.coalesce("root", "node").alias("part"))
    firsts = members.groupBy("part").agg(F.min("first").alias("first"))
    return rows.join(members.select("node", "part").join(firsts, "part"), "node", "left").select("key", "row", "n", "first")


def near_copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_shingles and component_id, the smallest key that links lead to."""
    return with_first(documents, key, text).select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("first.key", "key").alias("component_id"))


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with one document of each group of near copies, the one with the smallest key.

    Rows that repeat both key and text stay or go together.
    """
    gone = with_first(documents, key, text).where("row <> first.row").select(F.col("row").alias("__row")).distinct()
    return documents.join(gone, F.xxhash64(key, text) == F.col("__row"), "left_anti")
