"""Stream transformations over the deduplicated event feed.

Each function takes a streaming DataFrame of distinct events (the columns of
``scrobble_events``) and returns a streaming DataFrame; :mod:`runs` starts
them. Exact distinct listeners use ``collect_set`` (streaming rejects
``count_distinct``); its state holds each group's distinct users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = "20 minutes"


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("played_at").isNotNull())


def track_play_counts(events: DataFrame) -> DataFrame:
    """Per track id: plays and distinct listeners."""
    e = events.where(F.col("track_id").isNotNull())
    return e.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.size(F.collect_set("user_id")).cast("long").alias("listeners")
    )


def user_sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Listening sessions per user; late events join or merge earlier sessions.

    A session window grows while events come at most ``gap`` apart. Without a
    watermark, state keeps every session, so no event is dropped for
    lateness; run it in complete or update mode.
    """
    e = _timed(events).where(F.col("track_id").isNotNull())
    item = F.struct(F.col("played_at").alias("t"), F.col("track_id").alias("track_id"))
    return e.groupBy("user_id", F.session_window("played_at", gap).alias("_w")).agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sort_array(F.collect_list(item)).alias("_items"),
    )


def finish_sessions(sessions: DataFrame) -> DataFrame:
    """Final session columns: user_id, session_start, session_end, plays, tracks."""
    return sessions.select(
        "user_id", "session_start", "session_end", "plays", F.col("_items.track_id").alias("tracks")
    )


def watermarked_sessions(events: DataFrame, delay: str = "1 hour", gap: str = GAP) -> DataFrame:
    """Sessions emitted once final: the watermark passed their end; later events dropped."""
    return user_sessions(events.withWatermark("played_at", delay), gap)


def hourly_track_plays(events: DataFrame) -> DataFrame:
    """Plays per (UTC hour of played_at, track id)."""
    e = _timed(events).where(F.col("track_id").isNotNull())
    return e.groupBy(F.window("played_at", "1 hour").alias("_w"), "track_id").agg(
        F.count(F.lit(1)).alias("plays")
    )


def sliding_active_listeners(events: DataFrame, length: str = "1 hour", slide: str = "15 minutes"):
    """Distinct listeners per window of ``length`` starting every ``slide``."""
    w = F.window("played_at", length, slide).alias("_w")
    return _timed(events).groupBy(w).agg(F.size(F.collect_set("user_id")).cast("long").alias("listeners"))


def late_arrivals(events: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Events received more than ``threshold_seconds`` after they were played."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("played_at")
    return _timed(events).where(delay_us > threshold_seconds * 1_000_000).select(
        "event_id",
        "user_id",
        "played_at",
        "received_at",
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
    )


def daily_listening_time(events: DataFrame) -> DataFrame:
    """Per (user, UTC date of play): events and minutes listened."""
    e = _timed(events)
    return e.groupBy("user_id", F.to_date("played_at").alias("play_date")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.coalesce(F.sum("ms_played"), F.lit(0)) / F.lit(60000.0)).alias("minutes"),
    )


def short_play_share(events: DataFrame, short_ms: int = 30_000) -> DataFrame:
    """Per track: plays, plays stopped within ``short_ms``, and their share."""
    e = events.where(F.col("track_id").isNotNull() & F.col("ms_played").isNotNull())
    return e.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("ms_played") < short_ms, 1)).alias("short_plays"),
    ).withColumn("short_share", (F.col("short_plays") / F.col("plays")).cast("double"))


def platform(client: str = "client"):
    """Client app platform: trimmed, cut before the first space, lower case."""
    return F.lower(F.substring_index(F.trim(F.col(client)), " ", 1))


def client_mix(events: DataFrame) -> DataFrame:
    """Per (UTC date of play, platform): events and distinct listeners."""
    e = _timed(events)
    return e.groupBy(F.to_date("played_at").alias("play_date"), platform().alias("platform")).agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("user_id")).cast("long").alias("listeners")
    )
