"""Graphs built from sessions: transitions, PageRank, connected components,
and co-occurrence pairs.

Iterative algorithms run as a driver loop of DataFrame steps. The loop only
reads one number per round (a convergence measure); the state lives in Spark,
cached between rounds, and its lineage is cut with a reliable
``checkpoint()`` every few rounds (the checkpoint folder comes from
``spark.checkpoint.dir``), so a lost executor costs at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.config import checkpoint_root


def consecutive_pairs(df: DataFrame, col: str, first: str, second: str) -> DataFrame:
    """One row per pair of consecutive elements of array ``col``."""
    n = F.size(col) - 1
    zipped = F.arrays_zip(
        F.slice(col, 1, n).alias(first), F.slice(col, 2, n).alias(second)
    )
    return df.where(F.size(col) >= 2).select(F.inline(zipped))


def track_transitions(sessions: DataFrame) -> DataFrame:
    """``from_track, to_track, transitions``: consecutive tracks within sessions."""
    pairs = consecutive_pairs(sessions, "tracks", "from_track", "to_track")
    return pairs.groupBy("from_track", "to_track").agg(F.count(F.lit(1)).alias("transitions"))


def most_likely_next(transitions: DataFrame) -> DataFrame:
    """Per ``from_track``: the most frequent next track (ties: smallest id)."""
    best = F.min(F.struct((-F.col("transitions")).alias("neg"), F.col("to_track").alias("to")))
    agg = transitions.groupBy("from_track").agg(
        best.alias("_best"), F.sum("transitions").cast("long").alias("total")
    )
    return agg.select(
        "from_track",
        F.col("_best.to").alias("next_track"),
        (-F.col("_best.neg")).cast("long").alias("transitions"),
        "total",
        (-F.col("_best.neg") / F.col("total")).cast("double").alias("probability"),
    )


class _Rounds:
    """Caching and periodic checkpointing of an iterated DataFrame."""

    def __init__(self, spark: SparkSession, every: int):
        checkpoint_root(spark)
        self.every = every

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        """Materialize one round: checkpointed every ``every`` rounds, else cached."""
        if round_no % self.every == 0:
            return df.checkpoint(eager=True)
        return df.cache()


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    checkpoint_every: int = 10,
) -> DataFrame:
    """``node, score`` for a weighted directed graph ``src, dst, weight``.

    Scores are the fixed point of ``s(b) = (1-d)/N + d * (sum_a s(a) w(a,b) /
    out(a) + dangling / N)``, where ``dangling`` is the score of nodes with no
    out-edges; they sum to 1. Iterates until the L1 change is below ``tol``, and
    raises when ``max_iter`` rounds do not get there.
    """
    spark = edges.sparkSession
    rounds = _Rounds(spark, checkpoint_every)
    # The edge list is the fixed input of every round: materialize it once so
    # no round re-plans or recomputes the pipeline that produced it.
    edges = edges.checkpoint(eager=True)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("_out").isNull().alias("_dangling"))
    )
    nodes = rounds.keep(nodes, 0)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    # Kept partitioned by source, so that only the scores move in a round.
    share = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
        .repartition("src")
        .cache()
    )
    base = (1.0 - damping) / n
    ranks = rounds.keep(nodes.select("node", "_dangling", F.lit(1.0 / n).alias("score")), 1)
    dangling = ranks.where("_dangling").agg(F.sum("score")).first()[0] or 0.0
    for i in range(2, max_iter + 2):
        flow = (
            share.join(ranks.select(F.col("node").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("_p") * F.col("score")).alias("_in"))
        )
        spread = base + damping * dangling / n
        new = nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            "_dangling",
            (F.lit(spread) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
        )
        new = rounds.keep(new, i)
        # One job per round: the L1 change and the next round's dangling mass.
        delta, dangling = (
            new.join(ranks.select("node", F.col("score").alias("_old")), "node")
            .agg(
                F.sum(F.abs(F.col("score") - F.col("_old"))),
                F.sum(F.when(F.col("_dangling"), F.col("score")).otherwise(0.0)),
            )
            .first()
        )
        ranks.unpersist()
        ranks = new
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iter} rounds (last change {delta})")
    share.unpersist()
    return ranks.select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for an undirected graph ``a, b``; component = smallest node id.

    Every round relinks each node's larger neighbours to its smallest one, then
    does the same for the smaller neighbours. Paths shorten by a factor each
    round, so a chain of ``n`` links takes about ``log n`` rounds. The loop ends
    when a round changes no link: every node then points at its component.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    links = links.distinct().checkpoint()
    state = _link_state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = (
            both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(lowest, "a")
        links = (
            joined.select("b", "low").union(joined.select("a", "low")).where(F.col("b") != F.col("low")).distinct()
        ).toDF("a", "b").checkpoint()
        before, state = state, _link_state(links)
        if state == before:
            break
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _link_state(links: DataFrame) -> tuple:
    """Count and order-free digest of a link set, to see whether a round changed it."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def group_pairs(items: DataFrame, group_cols: list[str], item: str, left: str, right: str, chunk: int = 1000) -> DataFrame:
    """``left, right``: every unordered pair of different items (``left < right``), once per group holding both.

    The items are shuffled by group once, and both sides of the join read that. Only
    a group of more than ``chunk`` items is dealt out again: it is cut into parts of about
    that size by the items' hash, and each pair of parts is a join key of its own. So
    the pairs of a very large group are made by many tasks, of about ``chunk ** 2`` a key.
    """
    # A fixed number of partitions: the input is small for the pairs it makes, so adaptive execution would merge them.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.count(F.lit(1)).over(Window.partitionBy(*group_cols))
    sized = items.select(*group_cols, item).repartition(tasks, *group_cols).withColumn("_size", size)
    small = sized.where((F.col("_size") > 1) & (F.col("_size") <= chunk))
    a, b = (small.select(*group_cols, F.col(item).alias(name)) for name in (left, right))
    pairs = a.join(b, group_cols)

    large = sized.where(F.col("_size") > chunk).withColumn("_parts", F.ceil(F.col("_size") / chunk).cast("int"))
    own = F.pmod(F.xxhash64(item), "_parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    a = large.select(*group_cols, F.col(item).alias(left), own.alias("_i"), every.alias("_j"))
    b = large.select(*group_cols, F.col(item).alias(right), every.alias("_i"), own.alias("_j"))
    keys = [*group_cols, "_i", "_j"]
    a, b = a.repartition(tasks, *keys), b.repartition(tasks, *keys)
    pairs = pairs.select(left, right).union(a.join(b, keys).select(left, right))
    return pairs.where(F.col(left) < F.col(right))


def pair_counts(items: DataFrame, group_cols: list[str], item: str, left: str, right: str) -> DataFrame:
    """``left, right, n``: for every unordered pair of different items, the number
    of groups holding both (``left < right``). ``items`` must be distinct.
    """
    pairs = group_pairs(items, group_cols, item, left, right)
    return pairs.groupBy(left, right).agg(F.count(F.lit(1)).alias("n"))


def top_pairs(items: DataFrame, group_cols: list[str], item: str, n: int) -> DataFrame:
    """The ``n`` item pairs found together in the most groups, exactly.

    A pair's count is at most the group count of its rarer item, so pairs are
    first counted only among items in at least ``t`` groups. If ``n`` pairs
    reach ``t`` there, they are the exact top ``n``; otherwise ``t`` is halved,
    down to 1 where every pair is counted.
    """
    checkpoint_root(items.sparkSession)
    items = items.checkpoint()  # read again in every round
    freq = items.groupBy(item).agg(F.count(F.lit(1)).alias("_f")).cache()
    ranked = freq.orderBy(F.col("_f").desc()).limit(max(2, int((2 * n) ** 0.5) + 2)).collect()
    t = int(ranked[-1]["_f"]) if ranked else 1
    while True:
        # Once it is counted, Spark knows the size of this list, and shuffles the items for the join only if the list is long.
        frequent = freq.where(F.col("_f") >= t).select(item).cache()
        frequent.count()
        kept = items.join(frequent, item, "left_semi").checkpoint()  # read for both sides of the pairs
        frequent.unpersist()
        counts = pair_counts(kept, group_cols, item, "track_a", "track_b").where(F.col("n") >= t)
        counts = counts.cache()
        if t <= 1 or counts.count() >= n:
            break
        counts.unpersist()
        t = max(1, t // 2)
    freq.unpersist()
    return counts
