"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every distinct sequence of first turns is a node; the root is the empty sequence. Each task
gathers its conversations in a z-fast trie. Such a trie stores only nodes where paths part or
end, in a dictionary keyed by a *handle*: the digest of the node's path up to the depth, within
the node's edge, that is divisible by the highest power of two. A binary search over such
depths finds where a new conversation leaves the trie in log(depth) lookups. So copies of a
conversation, and openings that many share, leave a task as one row a node. The edges are then
expanded and equal nodes of all tasks are added up by Spark.

Totals over subtrees double their reach each round: a node adds what its descendants 1, 2, 4,
... levels further down have gathered. Log2(deepest conversation) rounds do.

Defined results: turns are taken in order of `turn`, null first, ties by digest of role and
text; null roles and texts are empty; rows that repeat are turns of their own; rows without a
conversation id are ignored. Conversations named only in `ids` have no turns and end at the
root. Without any conversation there are no nodes, not even a root. The digests of one
conversation (16 bytes a turn) must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.staging import stored

ROOT = bytes(16)
MOST_TURNS = 200_000  # a task's trie is emptied once its nodes refer to so many turns
_NODE = "node binary, parent binary, depth long, bytes long, above array<binary>, conv long, n long, ends boolean"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """A compacted node: the first `end` turns of the conversation `path`. Its edge begins below `start`."""

    __slots__ = ("path", "start", "end", "parent", "ends", "conv")

    def __init__(self, path: "Path", start: int, end: int, parent: "_Node | None", conv: int) -> None:
        self.path, self.start, self.end, self.parent = path, start, end, parent
        self.ends, self.conv = 0, conv

    @property
    def handle(self) -> bytes:
        return self.path.digests[fattest(self.start, self.end)]


class Path:
    """Digests of a conversation's first 0, 1, 2, ... turns, and each turn's text size."""

    __slots__ = ("digests", "sizes")

    def __init__(self, turns: list[bytes], sizes: list[int]) -> None:
        self.digests, self.sizes = [ROOT], [0, *sizes]
        for turn in turns:
            self.digests.append(hashlib.blake2b(self.digests[-1] + turn, digest_size=16).digest())


class ZFastTrie:
    """Conversations by their paths. `size` is the number of turns that its nodes refer to."""

    def __init__(self) -> None:
        self.root: _Node | None = None
        self.by_handle: dict[bytes, _Node] = {}
        self.by_first: dict[bytes, _Node] = {}  # nodes by the topmost depth of their edge
        self.size = 0

    def exit_node(self, path: Path) -> tuple[_Node, int]:
        """The node in whose edge `path` ends or leaves the trie, and how many turns they share."""
        found, low, high = self.root, 0, len(path.digests) - 1
        while low < high:
            depth = fattest(low, high)
            node = self.by_handle.get(path.digests[depth])
            if node is None:
                high = depth - 1
            elif node.end < len(path.digests) and node.path.digests[node.end] == path.digests[node.end]:
                found, low = node, node.end
            else:
                return node, self._shared(node, path, depth)
        if found.end + 1 < len(path.digests):
            below = self.by_first.get(path.digests[found.end + 1])
            if below is not None:
                return below, self._shared(below, path, found.end + 1)
        return found, found.end

    @staticmethod
    def _shared(node: _Node, path: Path, low: int) -> int:
        high = min(node.end, len(path.digests) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path.digests[middle] == path.digests[middle] else (low, middle - 1)
        return low

    def _add(self, node: _Node) -> _Node:
        self.by_handle[node.handle] = node
        self.by_first[node.path.digests[node.start + 1]] = node
        return node

    def insert(self, conv: int, path: Path) -> None:
        last = len(path.digests) - 1
        if self.root is None:
            self.root = _Node(Path([], []), -1, 0, None, conv)
        node, shared = self.exit_node(path)
        if shared < node.end:  # the path leaves inside the edge, which is cut there
            del self.by_handle[node.handle]
            upper = self._add(_Node(node.path, node.start, shared, node.parent, node.conv))
            node.start, node.parent = shared, upper
            self._add(node)
            node = upper
        if shared < last:
            node = self._add(_Node(path, shared, last, node, conv))
            self.size += last
        node.ends += 1
        node.conv = min(node.conv, conv)

    def expanded(self) -> Iterator[tuple]:
        """Every node of every edge: digest, parent's digest, depth, size of its last text, digests
        1, 2, 4, ... levels above, smallest conversation and number of conversations."""
        nodes = sorted({id(n): n for n in self.by_handle.values()}.values(), key=lambda n: -n.end)
        for node in [*nodes, self.root] if self.root else []:
            at = node.path.digests
            for depth in range(node.end, node.start, -1):
                above = [at[depth - (1 << k)] for k in range(depth.bit_length())]
                yield at[depth], at[depth - 1] if depth else None, depth, node.path.sizes[depth], above, node.conv, node.ends
            if node.parent:
                node.parent.ends += node.ends
                node.parent.conv = min(node.parent.conv, node.conv)


def _trie_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the conversations of one task, whose turns arrive in order, and where each ends."""
    columns = [c.split()[0] for c in _NODE.split(", ")]
    trie, ends = ZFastTrie(), []

    def emptied() -> Iterator[pd.DataFrame]:
        nonlocal trie, ends
        rows = [(*node, False) for node in trie.expanded()]
        rows += [(digest, None, None, None, None, conv, None, True) for digest, conv in ends]
        trie, ends = ZFastTrie(), []
        for at in range(0, len(rows), 20_000):
            yield pd.DataFrame(rows[at : at + 20_000], columns=columns).astype({"depth": "Int64", "bytes": "Int64", "n": "Int64"})

    turns = ((c, t, s) for b in batches for c, t, s in zip(b["conv"], b["digest"], b["size"]))
    for conv, group in groupby(turns, key=lambda row: row[0]):
        said = [(t, int(s)) for _, t, s in group if t is not None]
        path = Path([t for t, _ in said], [s for _, s in said])
        trie.insert(int(conv), path)
        ends.append((path.digests[-1], int(conv)))
        if trie.size + len(ends) > MOST_TURNS:
            yield from emptied()
    yield from emptied()


def _digest_of_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node; ids arrive in order and are never held together."""
    node, running = None, None
    for batch in batches:
        out = []
        for key, ids in groupby(zip(batch["node"], batch["conv"]), key=lambda row: row[0]):
            joined = ",".join(str(int(c)) for _, c in ids).encode()
            if key == node:
                running.update(b"," + joined)
                continue
            if node is not None:
                out.append((node, running.hexdigest()))
            node, running = key, hashlib.sha256(joined)
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Per node, the number of leaves and the saved bytes in its subtree, itself included."""
    kids = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    sums = nodes.join(kids, "node", "left").select(
        "node", "depth", "above", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n") - 1) * F.col("bytes")).alias("saved"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for k in range(deepest.bit_length()):
        sums = stored(sums, "trie_sums")
        lower = sums.where(F.col("depth") >= 1 << k).groupBy(F.col("above")[k].alias("node"))
        lower = lower.agg(F.sum("n_leaves").alias("lower_leaves"), F.sum("saved").alias("lower_saved"))
        sums = sums.join(lower, "node", "left").select(
            "node", "depth", "above", "n_children",
            (F.col("n_leaves") + F.coalesce("lower_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("lower_saved", F.lit(0))).alias("saved"),
        )
    return sums.select("node", "n_children", "n_leaves", "saved")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct opening of the conversations.

    conv_id: its smallest conversation; depth: its number of turns; parent_conv_id; n_convs;
    n_children; n_leaves: openings in its subtree that none continues; saved_tokens: bytes of
    text that its subtree stores once instead of once per conversation; ends_sha256: digest of
    the ids of conversations that say no more than this.
    """
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said))).alias("digest"),
        F.octet_length(said).cast("long").alias("size"),
    )
    if ids is not None:
        silent = ids.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv")).distinct()
        rows = rows.unionByName(silent, allowMissingColumns=True)
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "digest")
    found = stored(ordered.select("conv", "digest", "size").mapInPandas(_trie_rows, _NODE), "trie_parts")

    nodes = found.where("not ends").groupBy("node", "parent", "depth", "bytes", "above").agg(F.min("conv").alias("conv"), F.sum("n").alias("n"))
    nodes = stored(nodes, "trie_nodes")
    ends = found.where("ends").select("node", "conv").repartition("node").sortWithinPartitions("node", "conv")
    ends = ends.mapInPandas(_digest_of_ids, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    whole = nodes.join(_subtree_sums(nodes), "node").join(ends, "node", "left").join(parents, "parent", "left")
    return whole.select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
