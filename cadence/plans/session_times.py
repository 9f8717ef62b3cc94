"""Questions about when and how long people listen: together, how long ago, and how sessions are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.intervals import last_before, overlapping_pairs
from cadence.operators.numbering import settled
from cadence.operators.selection import exact_percentiles
from cadence.operators.sessions import session_duration_seconds
from cadence.plans.log_sql import SESSIONS_CTE
from cadence.plans.sessions import all_sessions
from cadence.sources import tables
from cadence.streaming.runs import DEDUP_EVENTS_CTE

SLOT_SECONDS = 30 * 60
#: Sessions are searched for the last one by parts of this many days.
BUCKET_DAYS = 30


def listeners_active_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of listeners whose sessions overlap: how often, how long and since when."""
    sessions = all_sessions(spark, tables_dir).select(
        F.col("user_id").alias("who"), F.unix_seconds("start_ts").alias("start"), F.unix_seconds("stop_ts").alias("stop")
    )
    shared = overlapping_pairs(sessions, SLOT_SECONDS, totals=True)
    return shared.select(
        F.col("a").alias("user_a"),
        F.col("b").alias("user_b"),
        "overlaps",
        F.col("shared").alias("shared_seconds"),
        F.timestamp_seconds("first").alias("first_shared"),
    )


LISTENERS_ACTIVE_TOGETHER_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS overlaps,
       CAST(sum(epoch(least(a.stop_ts, b.stop_ts)) - epoch(greatest(a.start_ts, b.start_ts))) AS BIGINT) AS shared_seconds,
       min(greatest(a.start_ts, b.start_ts)) AS first_shared
FROM sessions a JOIN sessions b
  ON a.user_id < b.user_id AND a.start_ts <= b.stop_ts AND b.start_ts <= a.stop_ts
GROUP BY 1, 2"""
)


def distinct_plays(events: DataFrame) -> DataFrame:
    """``event_id, user_id, played_at`` of each event's first copy, as the feed's deduplication chooses it."""
    ties = [part for c in ("played_at", "track_id", "user_id") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = F.min(F.struct("received_at", *ties)).alias("first")
    return events.groupBy("event_id").agg(first).select("event_id", "first.user_id", "first.played_at")


def last_session_before_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each feed event, the listener's last log session that ended before it, and how long ago."""
    sessions = all_sessions(spark, tables_dir).select(
        F.col("user_id").alias("who"), F.unix_micros("stop_ts").alias("at"), F.struct("session_id", "stop_ts").alias("mark")
    )
    events = distinct_plays(tables.scrobble_events(spark, tables_dir))
    events = events.select(F.col("user_id").alias("who"), F.unix_micros("played_at").alias("at"), "event_id", "played_at")
    found = last_before(events, sessions, BUCKET_DAYS * 24 * 60 * 60 * 1_000_000)
    away = F.floor((F.col("at") - F.unix_micros("mark.stop_ts")) / 1_000_000)
    return found.select(
        "event_id", F.col("who").alias("user_id"), "played_at", "mark.session_id", "mark.stop_ts", away.alias("seconds_away")
    )


LAST_SESSION_BEFORE_EVENT_SQL = (
    "WITH "
    + SESSIONS_CTE
    + ","
    + DEDUP_EVENTS_CTE
    + """
SELECT event_id, ev.user_id, played_at, session_id, stop_ts,
       CAST(floor((epoch_us(played_at) - epoch_us(stop_ts)) / 1000000) AS BIGINT) AS seconds_away
FROM ev ASOF LEFT JOIN sessions s ON ev.user_id = s.user_id AND ev.played_at > s.stop_ts"""
)


def session_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentiles 1 to 100 of plays per session and of session length in seconds."""
    sessions = all_sessions(spark, tables_dir).select("size", session_duration_seconds().alias("seconds"))
    both = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("size", "seconds")])
    counts = sessions.select(F.inline(both)).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("times"))
    counts = settled(counts)
    percents = range(1, 101)
    size, seconds = (exact_percentiles(counts.where(F.col("kind") == kind), percents) for kind in ("size", "seconds"))
    return spark.createDataFrame([(p, size[p], seconds[p]) for p in size], "percent int, size long, seconds long")


SESSION_PERCENTILES_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """,
lengths AS (SELECT size, CAST(epoch(stop_ts) - epoch(start_ts) AS BIGINT) AS seconds FROM sessions),
by_size AS (SELECT size, row_number() OVER (ORDER BY size) AS nth, count(*) OVER () AS n FROM lengths),
by_length AS (SELECT seconds, row_number() OVER (ORDER BY seconds) AS nth, count(*) OVER () AS n FROM lengths)
SELECT CAST(p AS INTEGER) AS percent,
       (SELECT min(size) FROM by_size WHERE 100 * nth >= n * p) AS size,
       (SELECT min(seconds) FROM by_length WHERE 100 * nth >= n * p) AS seconds
FROM range(1, 101) r(p) WHERE (SELECT count(*) FROM sessions) > 0"""
)
