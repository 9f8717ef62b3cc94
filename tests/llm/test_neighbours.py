"""Nearest neighbours: recall against brute force, ties and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import neighbours
from cadence.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, key string"


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[7]
    rows = [(i, v.astype("float32").tolist(), "k") for i, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + [(i, v, "k") for i, v in odd], SCHEMA)
    got = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 20))
    x, hits = x.astype("float32").astype(float), 0
    for q, found in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores.round(9)))[:10]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert len(found) == 10 and all(abs(scores[v] - s) < 1e-9 for v, s in found)
    assert hits >= 0.9 * 10 * len(got)


def recall(spark, x: np.ndarray) -> float:
    df = spark.createDataFrame([(i, v.tolist(), "k") for i, v in enumerate(x)], "vec_id long, embedding array<double>, key string")
    got = {(r.query_id, r.vec_id) for r in nearest(df, F.col("vec_id") % 20 == 0).collect()}
    scores = x[::20] @ x.T
    scores[np.arange(len(scores)), np.arange(0, len(x), 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    return np.mean([(20 * q, v) in got for q, found in enumerate(best.tolist()) for v in found])


def test_recall_does_not_depend_on_lengths(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(40, 64)), 50, axis=0) + rng.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    one_long = x.copy()
    one_long[3] *= 4
    assert recall(spark, x) > 0.93
    assert recall(spark, one_long) > 0.93
    assert recall(spark, x * np.exp(rng.normal(0, 0.3, (2000, 1)))) > 0.93


def test_blocks_bound_both_sides_and_keep_every_pair(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    queries = spark.range(400).select(F.col("id").alias("key"), F.lit(0).alias("bucket"))
    candidates = spark.range(300).select(F.col("id").alias("key"), F.lit(0).alias("bucket"))
    by = ["bucket", "part", "block"]
    asked, stored = (side.select("key", *by) for side in neighbours._blocked(queries, candidates))
    for side in (asked, stored):
        assert side.groupBy(*by).count().agg(F.max("count")).first()[0] < 100
    pairs = asked.join(stored.withColumnRenamed("key", "other"), by).select("key", "other")
    assert pairs.count() == pairs.distinct().count() == 400 * 300


def test_small_table_returns_all(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], "k") for i in range(5)], SCHEMA)
    got = nearest(df, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert nearest(df.where("false"), F.lit(True)).collect() == []
