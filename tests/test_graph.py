"""Graph operators against brute-force answers on small made-up graphs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators import graph as g
from tests.shuffles import shuffled_rows


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.score for r in g.weighted_pagerank(df).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    n = len(nodes)
    out = Counter()
    for s, _, w in edges:
        out[s] += w
    s = {x: 1.0 / n for x in nodes}
    for _ in range(500):
        dangling = sum(s[x] for x in nodes if out[x] == 0)
        new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for a, b, w in edges:
            new[b] += 0.85 * s[a] * w / out[a]
        s = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - s[x]) < 1e-8


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("d", "c"), ("p", "q"), ("q", "r"), ("r", "p")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in g.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {x: find(x) for x in parent}


def test_long_path_is_one_component(spark):
    nodes = list(range(2000))
    random.Random(7).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(5000, 5000)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in g.connected_components(df).collect()}
    assert got == {**dict.fromkeys(range(2000), 0), 5000: 5000}


def test_pagerank_raises_when_not_converged(spark):
    df = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0), ("b", "c", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="did not converge"):
        g.weighted_pagerank(df, max_iter=2)


def test_pairs_of_a_large_group_are_made_by_many_tasks(spark):
    groups = {"large": range(400), "small": range(390, 410), "single": [5]}
    items = spark.createDataFrame([(s, i) for s, ids in groups.items() for i in ids], "sid string, item int")
    found = g.group_pairs(items, ["sid"], "item", "a", "b", chunk=50).select("a", "b", F.spark_partition_id().alias("task")).collect()
    expected = Counter(p for ids in groups.values() for p in itertools.combinations(ids, 2))
    assert Counter((r.a, r.b) for r in found) == expected
    tasks = Counter(r.task for r in found)
    assert len(tasks) >= 4 and max(tasks.values()) < len(found) / 2


@pytest.mark.parametrize("chunk", [2, 1000])
def test_pairs_of_odd_rows(spark, chunk):
    groups = {"twice": ["a", "b", "b", "c"], "unknown": ["a", None, "c"], None: ["a", "b"], "same": ["d", "d"], "one": ["a"]}
    items = spark.createDataFrame([(s, i) for s, ids in groups.items() for i in ids], "sid string, item string")
    counts = g.pair_counts(items, ["sid"], "item", "x", "y")
    assert sorted(map(tuple, counts.collect())) == [("a", "b", 2), ("a", "c", 2), ("b", "c", 2)]
    assert g.pair_counts(items.limit(0), ["sid"], "item", "x", "y").count() == 0


def test_items_are_shuffled_once(spark):
    rows = [(s, i) for s in range(50) for i in range(s % 7)]
    items = spark.createDataFrame(rows, "sid int, item int").checkpoint()
    pairs = g.group_pairs(items, ["sid"], "item", "a", "b")
    assert len(pairs.collect()) == sum((s % 7) * (s % 7 - 1) // 2 for s in range(50))
    assert shuffled_rows(pairs) == len(rows)


def test_top_pairs_exact(spark):
    groups = {
        "s1": ["a", "b", "c"],
        "s2": ["a", "b"],
        "s3": ["b", "c", "d"],
        "s4": ["a", "b", "c", "d"],
        "s5": ["e"],
        "s6": ["c", "d"],
    }
    rows = [(k, t) for k, ts in groups.items() for t in ts]
    items = spark.createDataFrame(rows, "sid string, track_id string")
    want = Counter()
    for ts in groups.values():
        for x, y in itertools.combinations(sorted(set(ts)), 2):
            want[(x, y)] += 1
    for n in (1, 3, 10):
        got = g.top_pairs(items, ["sid"], "track_id", n).collect()
        ranked = sorted(((r.track_a, r.track_b), r.n) for r in got)
        best = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        top = sorted(sorted(ranked, key=lambda kv: (-kv[1], kv[0]))[:n])
        assert top == sorted(best)
