"""Recommendations beat popularity on held-out favourites; models produce rows."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cadence.operators import neighbours


def test_neighbours_are_added_up_whole(spark):
    rng = random.Random(6)
    sequences = [[f"t{rng.randrange(40)}" for _ in range(rng.choice([2, 3, 9, 200]))] for _ in range(60)]
    frame = spark.createDataFrame([(s,) for s in sequences], "items array<string>").repartition(3)
    keys = dict(frame.select(F.explode("items").alias("t")).distinct().select("t", F.xxhash64("t")).collect())
    times = Counter(t for s in sequences for t in s)
    sums = defaultdict(lambda: np.zeros(64))
    for s in sequences:
        for i, j in itertools.permutations(range(len(s)), 2):
            if abs(i - j) <= 3:
                key = keys[s[j]]
                sums[s[i]][(key >> neighbours.PLACE_BITS) % 64] += (-1 if key < 0 else 1) / times[s[j]] ** 0.5 / abs(i - j)
    got = {r.item: r for r in neighbours.neighbour_rows(frame, 64, 3, 500).collect()}
    assert got.keys() == sums.keys()
    for item, expected in sums.items():
        row = np.zeros(64)
        row[got[item].columns] = got[item].amounts
        np.testing.assert_allclose(row, np.sign(expected) * np.sqrt(np.abs(expected) / np.abs(expected).sum()), atol=1e-3)
