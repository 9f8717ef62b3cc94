"""Graph and co-occurrence queries over listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import use_utc
from cadence.operators import graph as g
from cadence.operators import ingest as ing
from cadence.operators.listening import distinct_user_tracks
from cadence.operators.numbering import settled
from cadence.operators.ranking import rank_top
from cadence.operators.sessions import sessionize
from cadence.operators.similar_sets import similar_sets
from cadence.plans.log_sql import LISTENING_PLAYS_CTE, SESSIONS_CTE
from cadence.sources import tables


def _sessions(spark: SparkSession, tables_dir: str, payload_cols=()) -> DataFrame:
    use_utc(spark)
    plays = ing.session_plays(tables.play_lines(spark, tables_dir))
    return sessionize(plays, payload_cols=payload_cols)


def track_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one track directly follows another within a session."""
    return g.track_transitions(_sessions(spark, tables_dir))


TRANSITIONS_CTE = SESSIONS_CTE + """,
transitions AS (
    SELECT from_track, to_track, count(*) AS transitions FROM (
        SELECT track_id AS from_track,
               lead(track_id) OVER (PARTITION BY user_id, session_id ORDER BY ts, track_id) AS to_track
        FROM numbered)
    WHERE to_track IS NOT NULL GROUP BY 1, 2
)"""

TRACK_TRANSITIONS_SQL = "WITH " + TRANSITIONS_CTE + "\nSELECT * FROM transitions"


def next_track_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: the most likely next track in a session and its probability."""
    return g.most_likely_next(track_transitions(spark, tables_dir))


NEXT_TRACK_MODEL_SQL = (
    "WITH "
    + TRANSITIONS_CTE
    + """,
ranked AS (
    SELECT *, sum(transitions) OVER (PARTITION BY from_track) AS total,
           row_number() OVER (PARTITION BY from_track ORDER BY transitions DESC, to_track) AS r
    FROM transitions
)
SELECT from_track, to_track AS next_track, transitions, CAST(total AS BIGINT) AS total,
       transitions / total AS probability
FROM ranked WHERE r = 1"""
)


def track_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of tracks over session transitions (self-loops removed)."""
    t = track_transitions(spark, tables_dir).where(F.col("from_track") != F.col("to_track"))
    edges = t.select(
        F.col("from_track").alias("src"),
        F.col("to_track").alias("dst"),
        F.col("transitions").cast("double").alias("weight"),
    )
    return g.weighted_pagerank(edges).select(F.col("node").alias("track_id"), "score")


def artist_communities(spark: SparkSession, tables_dir: str, min_links: int = 3) -> DataFrame:
    """Artists grouped by listeners moving between them within sessions.

    Consecutive plays of two different, non-empty artist ids make one link;
    artists with ``min_links`` links are neighbours; each connected group of
    two or more artists is a community named after its smallest artist id.
    """
    s = _sessions(spark, tables_dir, payload_cols=("artist_id",))
    steps = g.consecutive_pairs(s, "artist_ids", "x", "y").where(
        (F.col("x") != "") & (F.col("y") != "") & (F.col("x") != F.col("y"))
    )
    links = steps.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    edges = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_links
    )
    comp = g.connected_components(edges.select("a", "b"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("community"), "size"
    )


def similar_tracks(spark: SparkSession, tables_dir: str, n: int = 10, min_common: int = 2) -> DataFrame:
    """For each track, the ``n`` tracks with the most similar listener sets (cosine)."""
    use_utc(spark)
    plays = ing.listening_plays(tables.play_lines(spark, tables_dir))
    pairs = settled(distinct_user_tracks(plays))
    similar = similar_sets(pairs.toDF("member", "name"), n, min_common)
    return similar.withColumnsRenamed({"name": "track_id", "other": "similar_track"})


SIMILAR_TRACKS_SQL = (
    "WITH "
    + LISTENING_PLAYS_CTE
    + """,
p AS (SELECT DISTINCT user_id, track_id FROM listening_plays),
l AS (SELECT track_id, count(*) AS n FROM p GROUP BY track_id),
c AS (SELECT x.track_id AS a, y.track_id AS b, count(*) AS common
      FROM p x JOIN p y ON x.user_id = y.user_id AND x.track_id <> y.track_id
      GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT a AS track_id, b AS similar_track, common, common / sqrt(la.n * lb.n) AS similarity
      FROM c JOIN l la ON la.track_id = a JOIN l lb ON lb.track_id = b)
SELECT track_id,
       CAST(row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, common DESC, similar_track) AS BIGINT) AS rank,
       similar_track, common, similarity
FROM s QUALIFY rank <= 10"""
)


def top_co_session_pairs(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` pairs of different tracks that share the most sessions."""
    s = _sessions(spark, tables_dir)
    items = s.select("user_id", "session_id", F.explode(F.array_distinct("tracks")).alias("track_id"))
    counts = g.top_pairs(items, ["user_id", "session_id"], "track_id", n)
    order = [F.col("sessions").desc(), F.col("track_a"), F.col("track_b")]
    return rank_top(counts.withColumnRenamed("n", "sessions"), order, n).select(
        "rank", "track_a", "track_b", "sessions"
    )


TOP_CO_SESSION_PAIRS_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """,
items AS (SELECT DISTINCT user_id, session_id, track_id FROM numbered),
pairs AS (SELECT x.track_id AS track_a, y.track_id AS track_b, count(*) AS sessions
          FROM items x JOIN items y
            ON x.user_id = y.user_id AND x.session_id = y.session_id AND x.track_id < y.track_id
          GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, track_a, track_b) AS BIGINT) AS rank, *
FROM pairs QUALIFY rank <= 1000"""
)
