"""Tables kept current by small changes, and the chart that lives on one."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cadence.sources.keyed_table import KeyedTable
from cadence.sources.versions import read_version, write_version
from cadence.streaming import runs
from tests.test_streaming import BATCH_1, BATCH_2, _write

ROWS = StructType([StructField("name", StringType()), StructField("n", LongType())])


def test_changes_rewrite_only_their_buckets(spark, scratch):
    table, rng, want = KeyedTable(spark, scratch, ROWS, "name", buckets=16), random.Random(1), Counter()
    add = {"n": F.coalesce("old.n", F.lit(0)) + F.col("new.n")}
    assert table.read().collect() == []
    for number, size in enumerate((200, 3, 0, 40)):
        change = Counter(rng.choices([f"k{i}" for i in range(300)], k=size))
        before = (read_version(spark, scratch) or {"parts": {}})["parts"]
        rows = spark.createDataFrame(list(change.items()), ROWS)
        touched = table.merge(rows, number, **add)
        assert len(touched) <= len(change)
        after = read_version(spark, scratch)["parts"]
        assert {b for b in after if after[b] != before.get(b)} == {str(b) for b in touched}
        want += change
        assert table.merge(rows, number, **add) == []  # the same change again
        assert dict(table.read().collect()) == want
    table.merge(spark.createDataFrame([("k1", -5)], ROWS), 9)
    assert dict(table.read().collect())["k1"] == -5


def test_change_that_fails_leaves_the_table(spark, scratch):
    table = KeyedTable(spark, scratch, ROWS, "name", buckets=2)
    table.merge(spark.createDataFrame([("a", 1)], ROWS), 0)
    with pytest.raises(Exception, match="lost"):
        table.merge(spark.createDataFrame([("a", 2)], ROWS), 1, n=F.raise_error(F.lit("lost")).cast("long"))
    assert table.read().collect() == [("a", 1)]


def test_two_runs_cannot_publish_the_same_version(spark, scratch):
    first = write_version(spark, scratch, {"x": 1}, None)
    write_version(spark, scratch, {"x": 2}, first)
    with pytest.raises(RuntimeError, match="first"):
        write_version(spark, scratch, {"x": 3}, first)
    assert read_version(spark, scratch) == {"x": 2, "number": 2}


def test_chart_grows_with_the_feed_and_counts_re_sent_events_once(spark, scratch):
    feed = f"{scratch}/{runs.FEED_TABLE}.parquet"
    os.makedirs(feed)
    _write(spark, feed, "part-1.parquet", BATCH_1)
    chart = [tuple(r) for r in runs.stream_top_tracks_all_time(spark, scratch, 2).collect()]
    assert chart == [(1, "t1", 1), (2, "t2", 1)]
    again = [(f"new{i}", *BATCH_2[1][1:]) for i in range(2)]
    _write(spark, feed, "part-2.parquet", BATCH_2 + again)
    for _ in range(2):
        chart = [tuple(r) for r in runs.stream_top_tracks_all_time(spark, scratch, 2).collect()]
        assert chart == [(1, "t3", 3), (2, "t1", 1)]
