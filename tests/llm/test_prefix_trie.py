"""The prefix trie against a count of every opening of every conversation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from exposure_engine.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, conv string"


def openings(said: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    rows = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(convs), len(path), parent, len(convs), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed: int) -> dict[int, list]:
    """Conversations of a few different turns (made up for the test), so that they share openings."""
    r = random.Random(seed)
    said = {c: [r.choice([("user", "é"), ("user", None), (None, "ok"), ("bot", "")]) for _ in range(r.randrange(7))] for c in range(60)}
    said |= {c: [("user", "same")] * 5 for c in range(100, 130)}
    return said | {200: [("user", "long")] * 70, 201: [("user", "long")] * 45 + [("bot", "other")], 8: []}


@pytest.mark.parametrize("most_turns", [50, 200_000])
def test_every_opening_is_a_node(spark, monkeypatch, most_turns):
    monkeypatch.setattr(prefix_trie, "MOST_TURNS", most_turns)
    said = made_up(most_turns)
    rows = [(c, None if t == 0 else t, role, text, "x", "y") for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x", "y")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in said] * 2 + [(None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert sorted(got, key=repr) == openings({c: [(a or "", b or "") for a, b in t] for c, t in said.items()})


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trie_finds_where_paths_part():
    r = random.Random(1)
    paths = [[bytes([r.randrange(2)]) for _ in range(r.randrange(20))] for _ in range(400)]
    trie = prefix_trie.ZFastTrie()
    for i, turns in enumerate(paths):
        path = prefix_trie.Path(turns, [1] * len(turns))
        if i:
            best = max(next((d for d, (a, b) in enumerate(zip(turns, old)) if a != b), min(len(turns), len(old))) for old in paths[:i])
            assert trie.exit_node(path)[1] == best
        trie.insert(i, path)
