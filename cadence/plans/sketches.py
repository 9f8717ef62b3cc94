"""Approximate queries over the log and the event feed, and a reproducible sample.

Row sets are exact (the same listeners, tracks or dates as the exact
queries); only the counts are estimates, with the accuracy documented per
query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import use_utc
from cadence.operators import ingest as ing
from cadence.operators import sketches as sk
from cadence.operators.sessions import sessionize
from cadence.sources import tables

#: Fractions reported by the session-size quantiles.
SESSION_SIZE_FRACTIONS = (0.5, 0.9, 0.99)


def approx_distinct_tracks_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, an HLL estimate of distinct track ids (about 1.6% error)."""
    p = ing.listening_plays(tables.play_lines(spark, tables_dir))
    return sk.approx_distinct(p, ["user_id"], "track_id", "est_distinct_tracks")


def approx_listeners_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track id, an HLL estimate of distinct listeners."""
    p = ing.listening_plays(tables.play_lines(spark, tables_dir))
    return sk.approx_distinct(p, ["track_id"], "user_id", "est_listeners")


def approx_total_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: an HLL estimate of all distinct listeners (about 0.4% error)."""
    p = ing.listening_plays(tables.play_lines(spark, tables_dir))
    return sk.approx_distinct(p, [], "user_id", "est_listeners", lg_k=16)


def approx_daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date of play, an HLL estimate of distinct listeners in the feed."""
    use_utc(spark)
    e = tables.scrobble_events(spark, tables_dir).where(F.col("played_at").isNotNull())
    e = e.withColumn("play_date", F.to_date("played_at"))
    return sk.approx_distinct(e, ["play_date"], "user_id", "est_listeners")


def approx_session_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session size."""
    use_utc(spark)
    s = sessionize(ing.session_plays(tables.play_lines(spark, tables_dir)))
    return sk.approx_quantiles(s, "size", SESSION_SIZE_FRACTIONS)


def approx_heavy_hitter_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks above 1% of all track plays, found with Misra-Gries summaries."""
    p = ing.track_plays(tables.play_lines(spark, tables_dir))
    return sk.heavy_hitters(p, "track_id", 0.01).select(
        "track_id", F.col("est").alias("est_plays")
    )


def sampled_plays(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of the typed plays with user and track id."""
    use_utc(spark)
    p = ing.typed_plays(ing.listening_plays(tables.play_lines(spark, tables_dir)))
    return sk.hash_sample(p, "line_id", fraction, seed)
