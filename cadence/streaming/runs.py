"""Running the feed queries: ``(spark, tables_dir) -> DataFrame``.

Each run reads ``scrobble_events`` below ``tables_dir`` as a file stream,
drains what is available (``availableNow``) and returns its result table.
Checkpoints, the deduplicated event table and the result tables live below
the session's checkpoint folder, keyed by the input folder, so a second run
resumes where the first stopped: it reads only new files and never counts an
event twice.

Aggregates run in complete mode: each micro-batch publishes the current
totals as a new snapshot of the result table (:mod:`cadence.sources.snapshots`). Side outputs (late events, watermarked sessions)
append through Spark's exactly-once file sink.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cadence import schemas
from cadence.config import qualified, state_root, store_dir, table_path, use_utc
from cadence.operators.ranking import rank_top, top_k_per_group
from cadence.sources.keyed_table import KeyedTable
from cadence.sources.snapshots import current_snapshot, publish_snapshot, write_snapshot
from cadence.streaming import dedup, feeds

FEED_TABLE = "scrobble_events"
_SILVER_SCHEMA = StructType(
    schemas.SCROBBLE_EVENTS.fields + [StructField("batch_id", IntegerType(), True)]
)
TRACK_PLAYS = StructType([StructField("track_id", StringType()), StructField("plays", LongType())])


def _key(spark: SparkSession, tables_dir: str) -> str:
    return hashlib.sha1(qualified(spark, tables_dir).encode()).hexdigest()[:12]


def _root(spark: SparkSession, tables_dir: str) -> str:
    return f"{state_root(spark)}/streams/{_key(spark, tables_dir)}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None):
    """The raw event feed of ``tables_dir`` as a stream, with its explicit schema.

    The feed is a folder of files that grows, or a single file.
    """
    reader = spark.readStream.schema(schemas.SCROBBLE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = table_path(tables_dir, FEED_TABLE)
    if _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{FEED_TABLE}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(p)


def deduplicated_events(spark: SparkSession, tables_dir: str) -> str:
    """Bring the deduplicated event table up to date; return its folder."""
    use_utc(spark)
    root = _root(spark, tables_dir)
    target = f"{root}/events"
    dedup.wait(dedup.start_dedup(feed_stream(spark, tables_dir), target, f"{root}/checkpoints/dedup"))
    if not _exists(spark, target):
        spark.createDataFrame([], schemas.SCROBBLE_EVENTS).write.mode("errorifexists").parquet(
            f"{target}/batch_id=-1"
        )
    return target


def event_stream(spark: SparkSession, events_dir: str) -> DataFrame:
    """The deduplicated events as a stream."""
    return spark.readStream.schema(_SILVER_SCHEMA).parquet(events_dir).drop("batch_id")


def _complete(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame] | None = None,
    target: str | None = None,
) -> DataFrame:
    events_dir = deduplicated_events(spark, tables_dir)
    root = _root(spark, tables_dir)
    out = target or f"{root}/results/{name}"
    totals = build(event_stream(spark, events_dir))
    finish = finish or (lambda df: df)

    def replace(batch: DataFrame, batch_id: int) -> None:
        if target:  # others read it as a plain folder, so earlier results must not show
            publish_snapshot(spark, finish(batch), out)
        else:
            write_snapshot(finish(batch), out, order=batch_id)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    dedup.wait(query)
    current = current_snapshot(spark, out)
    if current is None:
        current = write_snapshot(finish(spark.createDataFrame([], totals.schema)), out, order=0)
    return spark.read.parquet(current)


def _append(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    events_dir = deduplicated_events(spark, tables_dir)
    root = _root(spark, tables_dir)
    out = f"{root}/results/{name}"
    rows = build(event_stream(spark, events_dir))
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start(out)
    )
    dedup.wait(query)
    return spark.read.schema(rows.schema).parquet(out)


# ---- the feed queries ----------------------------------------------------------


def stream_dedup_scrobbles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once despite re-sends, as appended by the dedup stream."""
    events_dir = deduplicated_events(spark, tables_dir)
    return spark.read.schema(_SILVER_SCHEMA).parquet(events_dir).drop("batch_id")


def stream_track_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track id: plays and distinct listeners, kept current from the feed."""
    return _complete(spark, tables_dir, "track_play_counts", feeds.track_play_counts)


def stream_top_tracks_all_time(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most played tracks of the whole feed.

    Each micro-batch adds its plays to a table of all tracks and rewrites only
    the parts it touches. The chart is taken from that table, so a track enters it
    with all its earlier plays.
    """
    events_dir = deduplicated_events(spark, tables_dir)
    root = _root(spark, tables_dir)
    table = KeyedTable(spark, f"{root}/results/track_plays", TRACK_PLAYS, "track_id")

    def add(batch: DataFrame, batch_id: int) -> None:
        plays = batch.where("track_id is not null").groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
        table.merge(plays, batch_id, plays=F.coalesce("old.plays", F.lit(0)) + F.col("new.plays"))

    query = (
        event_stream(spark, events_dir)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{root}/checkpoints/track_plays")
        .trigger(availableNow=True)
        .start()
    )
    dedup.wait(query)
    return rank_top(table.read(), [F.desc("plays"), F.col("track_id")], n)


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed sessions per listener (20-minute gap); late events join or merge sessions."""
    return _complete(
        spark, tables_dir, "user_sessions", feeds.user_sessions, feeds.finish_sessions
    )


def stream_sessions_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions written once the one-hour watermark has passed them."""
    def build(events: DataFrame) -> DataFrame:
        return feeds.finish_sessions(feeds.watermarked_sessions(events))

    return _append(spark, tables_dir, "sessions_watermarked", build)


def _top_hourly(batch: DataFrame, n: int = 10) -> DataFrame:
    b = batch.select(F.col("_w.start").alias("window_start"), "track_id", "plays")
    order = [F.col("plays").desc(), F.col("track_id")]
    ranked = top_k_per_group(b, ["window_start"], order, n, salt_cols=["track_id"])
    return ranked.select("window_start", "rank", "track_id", "plays")


def stream_hourly_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played tracks of each event-time hour."""
    return _complete(spark, tables_dir, "hourly_top_tracks", feeds.hourly_track_plays, _top_hourly)


def stream_active_listeners_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners in one-hour windows starting every 15 minutes."""
    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "listeners"
        )

    return _complete(
        spark, tables_dir, "active_listeners_sliding", feeds.sliding_active_listeners, finish
    )


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of events received more than a day after they were played."""
    return _append(spark, tables_dir, "late_arrivals", feeds.late_arrivals)


def stream_daily_listening_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and minutes listened per listener and UTC day."""
    return _complete(spark, tables_dir, "daily_listening_time", feeds.daily_listening_time)


def stream_short_play_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: plays, plays stopped within 30 seconds, and their share."""
    return _complete(spark, tables_dir, "short_play_share", feeds.short_play_share)


def stream_client_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct listeners per UTC day and client platform."""
    return _complete(spark, tables_dir, "client_mix", feeds.client_mix)


def session_store_documents(sessions: DataFrame) -> DataFrame:
    """Store documents of feed sessions; ``id`` numbers a user's sessions by start."""
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("session_start")
    return sessions.select(
        F.col("user_id").alias("user"),
        F.row_number().over(w).cast("long").alias("id"),
        F.unix_millis("session_start").alias("start"),
        F.unix_millis("session_end").alias("stop"),
        F.col("plays").alias("count"),
        "tracks",
    )


def stream_sessions_to_store(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Keep the store's feed-session documents current; merged sessions leave none behind.

    Each micro-batch replaces the store snapshot with the documents of all
    current sessions, so a session that grew or merged is rewritten and the
    documents of sessions absorbed by a merge disappear.
    """
    target = target or store_dir(spark, f"feed_sessions-{_key(spark, tables_dir)}")

    def finish(batch: DataFrame) -> DataFrame:
        return session_store_documents(feeds.finish_sessions(batch))

    return _complete(spark, tables_dir, "sessions_to_store", feeds.user_sessions, finish, target)


# ---- reference SQL: the same results computed in batch by DuckDB ------------------

#: Distinct events: the earliest copy per event_id, times as UTC timestamps.
DEDUP_EVENTS_CTE = """
dedup AS (
    SELECT * FROM scrobble_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at, played_at NULLS LAST, track_id NULLS LAST, user_id NULLS LAST,
                 track_name NULLS LAST, artist_id NULLS LAST, artist_name NULLS LAST,
                 ms_played NULLS LAST, client NULLS LAST, context IS NULL,
                 context.kind NULLS LAST, context.ref NULLS LAST) = 1
),
ev AS (
    SELECT event_id, user_id, track_id, track_name, artist_id, artist_name,
           timezone('UTC', played_at) AS played_at, timezone('UTC', received_at) AS received_at,
           ms_played, client, context
    FROM dedup
)"""

STREAM_DEDUP_SCROBBLES_SQL = "WITH " + DEDUP_EVENTS_CTE + "\nSELECT * FROM ev"

STREAM_TOP_TRACKS_ALL_TIME_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_id) AS BIGINT) AS rank, track_id, count(*) AS plays
FROM ev WHERE track_id IS NOT NULL GROUP BY track_id QUALIFY rank <= 100"""
)

STREAM_TRACK_PLAY_COUNTS_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """
SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ev WHERE track_id IS NOT NULL GROUP BY track_id"""
)

FEED_SESSIONS_CTE = DEDUP_EVENTS_CTE + """,
flagged AS (
    SELECT *,
           CASE WHEN lag(played_at) OVER w IS NULL
                  OR played_at - lag(played_at) OVER w > INTERVAL 20 MINUTE THEN 1 ELSE 0 END AS brk
    FROM ev WHERE played_at IS NOT NULL AND track_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY played_at, track_id)
),
numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY played_at, track_id) AS sid FROM flagged
),
feed_sessions AS (
    SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end,
           count(*) AS plays, list(track_id ORDER BY played_at, track_id) AS tracks
    FROM numbered GROUP BY user_id, sid
)"""

STREAM_USER_SESSIONS_SQL = "WITH " + FEED_SESSIONS_CTE + "\nSELECT * FROM feed_sessions"

STREAM_SESSIONS_TO_STORE_SQL = (
    "WITH "
    + FEED_SESSIONS_CTE
    + """
SELECT user_id AS "user",
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY session_start) AS BIGINT) AS id,
       epoch_us(session_start) // 1000 AS start, epoch_us(session_end) // 1000 AS stop,
       plays AS "count", tracks
FROM feed_sessions"""
)

STREAM_HOURLY_TOP_TRACKS_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """,
h AS (SELECT date_trunc('hour', played_at) AS window_start, track_id, count(*) AS plays
      FROM ev WHERE played_at IS NOT NULL AND track_id IS NOT NULL GROUP BY 1, 2)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, track_id) AS BIGINT) AS rank,
       track_id, plays
FROM h QUALIFY rank <= 10"""
)

STREAM_ACTIVE_LISTENERS_SLIDING_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """,
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, played_at) - k * INTERVAL 15 MINUTE AS window_start, user_id
      FROM ev, range(4) r(k) WHERE played_at IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS listeners
FROM w GROUP BY window_start"""
)

STREAM_LATE_ARRIVALS_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """
SELECT event_id, user_id, played_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(played_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ev WHERE epoch_us(received_at) - epoch_us(played_at) > 86400000000"""
)

STREAM_DAILY_LISTENING_TIME_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """
SELECT user_id, CAST(played_at AS DATE) AS play_date, count(*) AS events,
       coalesce(sum(ms_played), 0) / 60000.0 AS minutes
FROM ev WHERE played_at IS NOT NULL GROUP BY 1, 2"""
)

STREAM_SHORT_PLAY_SHARE_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """
SELECT track_id, count(*) AS plays, count(*) FILTER (WHERE ms_played < 30000) AS short_plays,
       count(*) FILTER (WHERE ms_played < 30000) / count(*) AS short_share
FROM ev WHERE track_id IS NOT NULL AND ms_played IS NOT NULL GROUP BY track_id"""
)

STREAM_CLIENT_MIX_SQL = (
    "WITH "
    + DEDUP_EVENTS_CTE
    + """
SELECT CAST(played_at AS DATE) AS play_date, lower(split_part(trim(client), ' ', 1)) AS platform,
       count(*) AS events, count(DISTINCT user_id) AS listeners
FROM ev WHERE played_at IS NOT NULL GROUP BY 1, 2"""
)
