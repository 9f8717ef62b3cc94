"""Similar sets against brute force, with one member that is in every set."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadence.operators.similar_sets import similar_sets
from tests.shuffles import shuffled_rows


@pytest.mark.parametrize("blocks", [None, 1, 4, 7])
def test_closest_sets(spark, blocks):
    rng = random.Random(3)
    sets = {f"s{i}": {"busy", *rng.sample("abcdefghijkl", rng.randint(0, 6))} for i in range(60)}
    rows = [(name, member) for name, members in sets.items() for member in members]
    rows += [(None, "busy"), (None, "a"), ("s1", None)]  # unknown names and members count for nothing
    got = similar_sets(spark.createDataFrame(rows, "name string, member string"), 5, 2, blocks)
    want = []
    for a, own in sets.items():
        near = [(len(own & x) / (len(own) * len(x)) ** 0.5, len(own & x), b) for b, x in sets.items() if b != a and len(own & x) > 1]
        best = sorted(near, key=lambda x: (-x[0], -x[1], x[2]))[:5]
        want += [(a, rank, b, common, similarity) for rank, (similarity, common, b) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_sets_that_all_share_one_member(spark):
    # 4.5 million pairs share the busy member; only those of the same ten have another one in common.
    names = spark.range(3000).select(F.format_string("s%04d", "id").alias("name"))
    rows = names.withColumn("member", F.explode(F.array(F.lit("busy"), F.substring("name", 1, 4))))
    found = similar_sets(rows, 20, 2)
    assert found.count() == 3000 * 9
    assert found.where("left(name, 4) != left(other, 4) or common != 2").count() == 0


def test_blocks_compared_in_turn_pass_on_their_best_together(spark):
    rng = random.Random(5)
    rows = [(f"s{i}", member) for i in range(300) for member in rng.sample("abcdefghijkl", 6)]
    found = similar_sets(spark.createDataFrame(rows, "name string, member string"), 5, 2, blocks=6)
    assert len(found.collect()) == 300 * 5
    # The best of two turns of three blocks, the ranked sets on the way to their names, the names twice, and the blocks.
    assert shuffled_rows(found) <= 300 * 5 * 2 + 300 * 5 + 300 * 2 + 6 * 2 + 6 * 6
