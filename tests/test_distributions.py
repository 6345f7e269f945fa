"""Quantiles, distinct counts, components and late rows against brute force on rows built here."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from exposure_engine.operators import distributions, identity, quality
from exposure_engine.plans import upkeep


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    # one group holds most rows; others are tiny, single-row or repeated values
    rows = [("hot", rnd.gauss(0, 50)) for _ in range(3000)] + [("one", 5.0)] + [("same", 2.0)] * 4
    rows += [("neg", v) for v in (-3.5, -1.0, 0.0, 7.25, 100.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = distributions.exact_quantiles(spark, df, "g", "v", [0.5, 0.95], tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = {r["g"]: r for r in out.collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        assert got[g]["q50"] == pytest.approx(np.percentile(vals, 50))
        assert got[g]["q95"] == pytest.approx(np.percentile(vals, 95))
        assert got[g]["max_v"] == pytest.approx(vals.max())


def test_approx_quantiles_within_rank_bound(spark):
    rows = [("a", float(i)) for i in range(2000)]
    out = distributions.approx_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", [0.5, 0.95]).first()
    assert abs(out["q50"] - 1000) <= 20 and abs(out["q95"] - 1900) <= 20


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for v, k in pairs:
        if k is not None:
            by_key.setdefault(k, []).append(v)
    for vs in by_key.values():
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    return {n: min(m for m in nodes if comp[m] == comp[n]) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # a long chain, a star around one shared key, isolated visitors, null keys, repeats and visitor 0
    pairs = [(i, 1000 + i // 2) for i in range(1, 41)] + [(i + 1, 1000 + i // 2) for i in range(1, 40, 2)]
    pairs += [(v, 5000) for v in range(100, 130)] + [(200, None), (201, 7000), (0, 5000), (0, 1000)]
    pairs += [(rnd.randint(300, 340), rnd.randint(8000, 8010)) for _ in range(40)]
    pairs += pairs[:10]
    nodes = {v for v, _ in pairs if v != 0}
    want = _union_find([(v, k) for v, k in pairs if v != 0], nodes)
    df = spark.createDataFrame(pairs, "visitor_id bigint, shopper_key bigint")
    got = identity.visitor_components(spark, df, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert {r["visitor_id"]: r["component_id"] for r in got} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["component_size"] == sizes[r["component_id"]] for r in got)


def test_late_page_views_match_brute_force(spark):
    base = dt.datetime(2025, 3, 8)
    rows = []
    for i in range(1, 400):
        late = i % 37 == 0
        ts = base + dt.timedelta(minutes=i * 7 - (300 if late else 0), seconds=(i % 3) * 0.25)
        rows.append((i, ts, i % 11, i % 5))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "navigation_id bigint, time_stamp timestamp_ntz, session_id bigint, page_spot_id int")
    got = {r["view_date"]: r for r in quality.late_page_view_report(df, num_slices=6).collect()}
    ordered = sorted(rows)
    want = {}
    for nid, ts, _, _ in ordered:
        earlier = [t for n, t, _, _ in ordered if n < nid]
        prior = max(earlier) if earlier else None
        lag = (prior - ts).total_seconds() if prior and prior > ts else None
        w = want.setdefault(ts.date(), [0, 0, None])
        w[0] += 1
        if lag is not None:
            w[1] += 1
            w[2] = lag if w[2] is None else max(w[2], lag)
    assert set(got) == set(want)
    for d, (n, late, lag) in want.items():
        assert (got[d]["row_count"], got[d]["late_rows"]) == (n, late)
        assert got[d]["max_lag_seconds"] == (None if lag is None else int(lag // 1))


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    approx = {r["page_spot_id"]: r for r in upkeep.approx_sessions_per_page(spark, root).collect()}
    exact = dict(con.execute("SELECT page_spot_id, count(DISTINCT session_id) FROM page_views GROUP BY 1").fetchall())
    views = dict(con.execute("SELECT page_spot_id, count(*) FROM page_views GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert abs(approx[p]["sessions"] - n) <= 0.05 * n
        assert approx[p]["views"] == views[p]


def test_quarantine_covers_every_record_once(spark):
    root = data_dir("odd")
    quarantined = upkeep.quarantine_assignments(spark, root)
    con = duck(root)
    total = con.execute("SELECT count(DISTINCT treatment_tracking_id) FROM assignments").fetchone()[0]
    conflicting = con.execute(
        "SELECT count(*) FROM (SELECT treatment_tracking_id FROM (SELECT DISTINCT * FROM assignments) GROUP BY 1 HAVING count(*) > 1)"
    ).fetchone()[0]
    assert quarantined.where(F.col("reason") == "conflicting_repeat").count() == conflicting
    assert quarantined.select("treatment_tracking_id").distinct().count() == quarantined.count() <= total


def test_long_chain_converges_in_few_rounds(spark):
    # 256 randomly numbered visitors in a path, neighbours sharing one key; label
    # propagation needs about as many rounds as the path is long
    order = list(range(1, 257))
    random.Random(5).shuffle(order)
    pairs = [(v, 2000 + i) for i, v in enumerate(order)] + [(v, 2000 + i - 1) for i, v in enumerate(order) if i > 0]
    df = spark.createDataFrame(pairs, "visitor_id bigint, shopper_key bigint")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = identity.visitor_components(spark, df, folder).collect()
    assert len(os.listdir(folder)) <= 1 + 12  # the links at first and after each round
    assert {r["visitor_id"] for r in got} == set(order)
    assert all(r["component_id"] == 1 and r["component_size"] == 256 for r in got)
