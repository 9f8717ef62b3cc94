"""Laws that must hold for sessions and rankings, whatever the data."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators import ingest as ing
from cadence.operators.ranking import rank_top, top_k_per_group
from cadence.operators.sessions import assign_sessions, sessionize
from cadence.plans import sessions as sp
from cadence.sources import tables
from tests.conftest import data_dir


def _plays(spark):
    d = os.path.join(data_dir(), "sf0.01")
    return ing.session_plays(tables.play_lines(spark, d)).select("line_id", "user_id", "ts", "track_id")


def test_session_laws(spark):
    plays = _plays(spark).cache()
    s = sessionize(plays).cache()
    n_plays = plays.count()
    assert s.agg(F.sum("size")).first()[0] == n_plays
    assert s.where(F.size("tracks") != F.col("size")).count() == 0
    ids = s.groupBy("user_id").agg(F.max("session_id").alias("m"), F.count(F.lit(1)).alias("n"))
    assert ids.where(F.col("m") != F.col("n")).count() == 0
    tagged = assign_sessions(plays)
    per = tagged.groupBy("user_id", "session_id").agg(
        F.sort_array(F.collect_list(F.unix_seconds("ts"))).alias("t")
    )
    steps = F.expr("transform(sequence(2, size(t)), i -> t[i - 1] - t[i - 2])")
    gaps = per.where(F.size("t") >= 2).select(F.explode(steps).alias("g"))
    assert gaps.where(F.col("g") > 1200).count() == 0
    by_user = Window.partitionBy("user_id").orderBy("session_id")
    between = s.select("user_id", "start_ts", F.lag("stop_ts").over(by_user).alias("prev")).where(
        F.col("prev").isNotNull()
    )
    assert between.where(F.unix_seconds("start_ts") - F.unix_seconds("prev") <= 1200).count() == 0


def test_sessions_do_not_depend_on_buckets_or_partitions(spark):
    plays = _plays(spark).cache()

    def rows(df):
        return sorted(map(tuple, df.select("line_id", "session_id").collect()))

    base = rows(assign_sessions(plays))
    assert rows(assign_sessions(plays, bucket_seconds=3600)) == base
    assert rows(assign_sessions(plays, bucket_seconds=10 * 86400)) == base
    assert rows(assign_sessions(plays.repartition(3))) == base


def test_long_gap_contains_short_sessions(spark):
    plays = _plays(spark).cache()
    short = assign_sessions(plays).select("line_id", F.col("session_id").alias("s"), "user_id")
    long = assign_sessions(plays, 12 * 3600).select("line_id", F.col("session_id").alias("l"))
    j = short.join(long, "line_id").groupBy("user_id", "s").agg(F.count_distinct("l").alias("k"))
    assert j.where(F.col("k") > 1).count() == 0


def test_top_n_is_a_prefix(spark):
    s = sessionize(_plays(spark)).cache()
    top50 = [tuple(r) for r in sp.rank_largest_sessions(s, 50).orderBy("rank").collect()]
    top51 = [tuple(r) for r in sp.rank_largest_sessions(s, 51).orderBy("rank").collect()]
    assert top50 == top51[:50]
    assert sp.rank_largest_sessions(s, 0).count() == 0


def test_salted_top_k_equals_plain(spark):
    df = spark.range(5000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).alias("v"), F.col("id").cast("string").alias("k")
    )
    order = [F.col("v").desc(), F.col("k")]
    plain = sorted(map(tuple, top_k_per_group(df, ["g"], order, 5).collect()))
    salted = sorted(map(tuple, top_k_per_group(df, ["g"], order, 5, salt_cols=["k"], salt_buckets=13).collect()))
    assert plain == salted
    top = rank_top(df, order, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_session_plan_stays_in_the_jvm(spark):
    s = sessionize(_plays(spark))
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    top = sp.rank_largest_sessions(s, 100)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_sessions_equal_session_windows(spark):
    plays = _plays(spark).cache()
    for gap_seconds, gap in ((1200, "20 minutes"), (12 * 3600, "12 hours")):
        ours = sorted(
            tuple(r)
            for r in sessionize(plays, gap_seconds).select("user_id", "start_ts", "stop_ts", "size").collect()
        )
        windows = plays.groupBy("user_id", F.session_window("ts", gap)).agg(
            F.min("ts").alias("start_ts"), F.max("ts").alias("stop_ts"), F.count(F.lit(1)).alias("size")
        )
        theirs = sorted(tuple(r) for r in windows.select("user_id", "start_ts", "stop_ts", "size").collect())
        assert ours == theirs


def test_bucketed_numbering_equals_per_listener_window(spark):
    plays = _plays(spark).cache()
    busiest = plays.groupBy("user_id").count().orderBy(F.col("count").desc()).first()
    assert busiest["count"] > 0.05 * plays.count()  # the tables hold one very active listener
    w = Window.partitionBy("user_id").orderBy("ts", "track_id")
    prev = F.lag(F.unix_seconds("ts")).over(w)
    brk = F.when(prev.isNull() | (F.unix_seconds("ts") - prev > 1200), 1).otherwise(0)
    naive = plays.withColumn("_brk", brk).withColumn("session_id", F.sum("_brk").over(w))
    want = sorted(map(tuple, naive.select("line_id", "session_id").collect()))
    got = sorted(map(tuple, assign_sessions(plays).select("line_id", "session_id").collect()))
    assert got == want
