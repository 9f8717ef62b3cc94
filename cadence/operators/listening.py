"""Who played what: distinct tracks per listener and play counts per track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_user_tracks(plays: DataFrame) -> DataFrame:
    """Distinct ``(user_id, track_id)`` pairs; repeat plays collapse."""
    return plays.select("user_id", "track_id").distinct()


def distinct_tracks_per_user(plays: DataFrame) -> DataFrame:
    """``user_id, distinct_tracks``: exact number of different track ids per user.

    Spark plans this as an aggregation on ``(user, track)`` followed by a count
    per user, so the pairs of a very active listener spread over all tasks
    before the small per-user partial counts meet.
    """
    return plays.groupBy("user_id").agg(F.count_distinct("track_id").alias("distinct_tracks"))


def track_play_counts(plays: DataFrame) -> DataFrame:
    """``track_id, track_name, artist_name, play_count`` grouped by track id alone.

    The name pair shown is the smallest ``(track_name, artist_name)`` seen with
    the id. Counting happens first on ``(id, title, artist)`` with a hash
    aggregate (partial counts map-side), so only the few spelling variants of
    each id reach the ordered minimum.
    """
    variants = plays.groupBy("track_id", "track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return variants.groupBy("track_id").agg(
        F.min(F.struct("track_name", "artist_name")).alias("_name"),
        F.sum("_n").alias("play_count"),
    ).select(
        "track_id",
        F.col("_name.track_name").alias("track_name"),
        F.col("_name.artist_name").alias("artist_name"),
        F.col("play_count").cast("long").alias("play_count"),
    )
