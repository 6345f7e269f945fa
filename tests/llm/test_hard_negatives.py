"""Hard negatives against a full sort of exact scores."""

import math
import random

import pytest

from exposure_engine.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string"


def by_sorting(rows: list[tuple]) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, a, label in kept:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in kept)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            negatives = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(negatives, 1)]
    return sorted(found)


def test_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    monkeypatch.setattr(hard_negatives, "_CANDIDATES_AT_ONCE", 7)
    r = random.Random(2)
    # coarse components, so that many scores are equal
    rows = [(i, [r.randrange(-1, 4) / 4 for _ in range(11)], r.randrange(3), "x", "y") for i in range(150)]
    rows += [(200, [1.0, None], 1, "x", "y"), (210, [float("nan")], 1, "x", "y"), (220, None, 1, "x", "y"), (230, [1.0], None, "x", "y")]
    rows += [(240, [0.5, 3.5], 1, "x", "y"), (251, [], 2, "x", "y"), (252, [1.0] * 20, 2, "x", "y"), (260, [float("inf")], 0, "x", "y")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), "vec_id % 10 = 0")
    want = by_sorting(rows)
    assert len(want) > 100
    assert sorted(tuple(x) for x in got.collect()) == want


def test_repeated_rows_count_each_but_never_for_themselves(spark):
    rows = [(0, [1.0], 1, "x", "y")] * 2 + [(1, [1.0], 1, "x", "y"), (2, [0.9], 0, "x", "y"), (2, [0.9], 0, "x", "y")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got) == [(0, 1, 1, 2)] * 2 + [(0, 1, 2, 2)] * 2


def test_empty_tables_and_large_components(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "true").collect() == []
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.hard_negatives(spark.createDataFrame([(0, [1e30], 1, "", "")], SCHEMA), "true")
