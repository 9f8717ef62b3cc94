"""Session jobs: tag plays, build sessions, rank them and publish documents.

Sessions follow one rule: a listener's plays ordered by
``(ts, track_id)``; a play more than the gap after the previous one opens a
new session. See :mod:`cadence.operators.sessions` for how the work is spread
when one listener holds a large share of the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.config import new_run_dir, output_root, store_dir, use_utc
from cadence.operators import ingest as ing
from cadence.operators.numbering import settled
from cadence.operators.ranking import rank_top
from cadence.operators.sessions import (
    DEFAULT_GAP_SECONDS,
    assign_sessions,
    session_duration_seconds,
    sessionize,
)
from cadence.operators.store import session_documents
from cadence.plans.log_sql import SESSIONS_CTE, sessions_cte
from cadence.sources import tables
from cadence.sources.folder_index import FolderIndex
from cadence.sources.results import read_result, write_result
from cadence.sources.store import export_json_lines, publish_documents

TOP_N = 100
LONG_GAP_SECONDS = 12 * 60 * 60


def valid_session_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ing.session_plays(tables.play_lines(spark, tables_dir))


def all_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS):
    """Every session of every listener under ``gap_seconds``."""
    return sessionize(valid_session_plays(spark, tables_dir), gap_seconds)


def play_session_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid play with its listener's session number (20-minute gap)."""
    plays = valid_session_plays(spark, tables_dir).select("line_id", "user_id", "ts", "track_id")
    numbered = assign_sessions(plays, order_cols=["track_id", "line_id"], micros_col="_t")
    # The time is taken back from the microseconds, so both uses of the plays read the same columns.
    return numbered.select("line_id", "user_id", F.timestamp_micros("_t").alias("ts"), "track_id", "session_id")


PLAY_SESSION_IDS_SQL = (
    "WITH " + SESSIONS_CTE + "\nSELECT line_id, user_id, ts, track_id, session_id FROM numbered"
)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sessions with the 20-minute gap."""
    return all_sessions(spark, tables_dir)


USER_SESSIONS_SQL = "WITH " + SESSIONS_CTE + "\nSELECT * FROM sessions"


def sessions_long_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sessions rebuilt with a 12-hour gap."""
    return all_sessions(spark, tables_dir, LONG_GAP_SECONDS)


SESSIONS_LONG_GAP_SQL = "WITH " + sessions_cte(12 * 60) + "\nSELECT * FROM sessions"


def rank_largest_sessions(sessions: DataFrame, n: int) -> DataFrame:
    """Top ``n`` sessions by size desc, then user_id, session_id."""
    return rank_top(sessions, [F.col("size").desc(), F.col("user_id"), F.col("session_id")], n)


def rank_smallest_sessions(sessions: DataFrame, n: int) -> DataFrame:
    """The ``n`` sessions with the fewest plays, then user_id, session_id."""
    return rank_top(sessions, [F.col("size"), F.col("user_id"), F.col("session_id")], n)


def top_sessions_job(
    spark: SparkSession,
    tables_dir: str,
    n: int = TOP_N,
    out_dir: str | None = None,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Write all sessions as table ``sessions``, the top ``n`` as ``top_sessions``."""
    out = (out_dir or new_run_dir(spark, "top_sessions_job")).rstrip("/")
    write_result(all_sessions(spark, tables_dir, gap_seconds), f"{out}/sessions")
    stored = read_result(spark, f"{out}/sessions", schemas.SESSIONS)
    write_result(rank_largest_sessions(stored, n), f"{out}/top_sessions")
    return read_result(spark, f"{out}/top_sessions", schemas.TOP_SESSIONS)


def _ranked_sessions_sql(order: str, n: int) -> str:
    return (
        "WITH "
        + SESSIONS_CTE
        + f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS rank, *
FROM sessions
QUALIFY rank <= {int(n)}"""
    )


TOP_SESSIONS_JOB_SQL = _ranked_sessions_sql("size DESC, user_id, session_id", TOP_N)


def shortest_sessions(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` sessions with the fewest plays, ranked."""
    return rank_smallest_sessions(all_sessions(spark, tables_dir), n)


SHORTEST_SESSIONS_SQL = _ranked_sessions_sql("size, user_id, session_id", TOP_N)


# ---- publishing -------------------------------------------------------------


def session_export_job(
    spark: SparkSession,
    tables_dir: str,
    n: int = TOP_N,
    target: str | None = None,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Publish the top ``n`` sessions as store documents, replacing the snapshot.

    Returns the published snapshot; :func:`cadence.sources.snapshots.read_snapshot`
    reads the current one of ``target`` later.
    """
    target = target or store_dir(spark, "top_sessions")
    top = rank_largest_sessions(all_sessions(spark, tables_dir, gap_seconds), n)
    folder = publish_documents(session_documents(top), target)
    return read_result(spark, folder, schemas.SESSION_DOCS)


def _documents_sql(where: str) -> str:
    return (
        "WITH "
        + SESSIONS_CTE
        + f"""
SELECT session_id AS id, epoch_ms(start_ts) AS start, epoch_ms(stop_ts) AS stop,
       tracks, size AS count, user_id AS user
FROM sessions {where}"""
    )


SESSION_EXPORT_JOB_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """,
top AS (
    SELECT * FROM sessions
    ORDER BY size DESC, user_id, session_id LIMIT 100
)
SELECT session_id AS id, epoch_ms(start_ts) AS start, epoch_ms(stop_ts) AS stop,
       tracks, size AS count, user_id AS user
FROM top"""
)


def publish_all_sessions(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Publish every session as a store document, replacing the snapshot."""
    target = target or store_dir(spark, "all_sessions")
    folder = publish_documents(session_documents(all_sessions(spark, tables_dir, gap_seconds)), target)
    return read_result(spark, folder, schemas.SESSION_DOCS)


PUBLISH_ALL_SESSIONS_SQL = _documents_sql("")


def export_sessions_json_lines(spark: SparkSession, tables_dir: str, target: str | None = None):
    """Write every session as one compact JSON document per line.

    Returns ``user, id, doc`` read back from the written files.
    """
    target = target or store_dir(spark, "all_sessions_json")
    folder = export_json_lines(session_documents(all_sessions(spark, tables_dir)), target)
    written = spark.read.text(folder)
    key = F.from_json("value", "id bigint, user string")
    return written.select(key["user"].alias("user"), key["id"].alias("id"), F.col("value").alias("doc"))


EXPORT_SESSIONS_JSON_LINES_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """
SELECT user_id AS user, session_id AS id,
       '{"id":' || session_id || ',"start":' || epoch_ms(start_ts) || ',"stop":' || epoch_ms(stop_ts)
       || ',"tracks":' || to_json(tracks) || ',"count":' || size || ',"user":' || to_json(user_id)
       || '}' AS doc
FROM sessions"""
)


#: The index that holds all sessions with their songs.
SESSION_INDEX = "radio/sessions"


def session_index_job(
    spark: SparkSession,
    tables_dir: str,
    index: str = SESSION_INDEX,
    connector: str | None = None,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    **settings: str,
) -> DataFrame:
    """Publish every session with its song titles and artists to a named index, and return what it holds.

    ``connector`` gets ``index`` and ``settings`` as they are and must replace
    what the index held. Without one, the index lies in a shared folder
    (:mod:`cadence.sources.folder_index`).
    """
    if connector is None:
        spark.dataSource.register(FolderIndex)
        connector, settings = FolderIndex.name(), {"folder": f"{output_root(spark)}/index", **settings}
    sessions = sessionize(valid_session_plays(spark, tables_dir), gap_seconds, payload_cols=("track_name", "artist_name"))
    named = sessions.withColumnsRenamed({"tracks": "track_id", "track_names": "track_name", "artist_names": "artist_name"})
    docs = named.select(
        F.col("user_id").alias("user"),
        F.col("session_id").alias("id"),
        F.unix_millis("start_ts").alias("start"),
        F.unix_millis("stop_ts").alias("stop"),
        F.col("size").alias("count"),
        F.arrays_zip("track_id", "track_name", "artist_name").alias("songs"),
    )
    publish_documents(docs, index, connector, **settings)
    return spark.read.format(connector).options(**settings).load(index)


SESSION_INDEX_JOB_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """
SELECT user_id AS "user", session_id AS id, epoch_ms(min(ts)) AS start, epoch_ms(max(ts)) AS stop, count(*) AS "count",
       list({'track_id': track_id, 'track_name': track_name, 'artist_name': artist_name}
            ORDER BY ts, track_id, track_name, artist_name) AS songs
FROM numbered GROUP BY user_id, session_id"""
)


# ---- session statistics -----------------------------------------------------

#: Inactivity gaps worth comparing, in minutes.
GAPS_MINUTES = (5, 10, 20, 30, 60, 120, 720)


def session_gap_comparison(
    spark: SparkSession, tables_dir: str, gaps_minutes: tuple[int, ...] = GAPS_MINUTES
) -> DataFrame:
    """Number and size of the sessions that each gap gives, to choose the jobs' gap by.

    The log is read once, for the smallest gap. Sessions under a larger one are
    these sessions joined up, so each gap only reads the much shorter list of the one before.
    """
    stretches = valid_session_plays(spark, tables_dir).select(
        "user_id", "ts", F.col("ts").alias("stop"), "track_id", F.lit(1).cast("long").alias("size")
    )
    found = []
    for gap in sorted(gaps_minutes):
        # Only the plays themselves can tie; sessions of a listener start at different times.
        order = ["track_id"] if not found else []
        tagged = assign_sessions(stretches, gap * 60, order_cols=order, stop_col="stop")
        stretches = settled(
            tagged.groupBy("user_id", "session_id").agg(F.min("ts").alias("ts"), F.max("stop").alias("stop"), F.sum("size").alias("size"))
        ).drop("session_id")
        found.append(
            stretches.groupBy(F.lit(gap).alias("gap_minutes")).agg(
                F.count(F.lit(1)).alias("sessions"),
                F.count_if(F.col("size") == 1).alias("one_play_sessions"),
                F.max("size").alias("max_size"),
                F.avg("size").alias("avg_size"),
            )
        )
    return reduce(DataFrame.unionByName, found)


SESSION_GAP_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH {sessions_cte(gap)}
SELECT {gap} AS gap_minutes, count(*) AS sessions, count(*) FILTER (size = 1) AS one_play_sessions,
       max(size) AS max_size, avg(size) AS avg_size
FROM sessions HAVING count(*) > 0)"""
    for gap in GAPS_MINUTES
)


def session_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions have each size, and the plays they hold."""
    s = all_sessions(spark, tables_dir)
    return s.groupBy("size").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("size").cast("long").alias("plays")
    )


SESSION_SIZE_HISTOGRAM_SQL = (
    "WITH "
    + SESSIONS_CTE
    + "\nSELECT size, count(*) AS sessions, CAST(sum(size) AS BIGINT) AS plays FROM sessions GROUP BY size"
)


def user_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: sessions, mean and largest size, total and longest duration."""
    s = all_sessions(spark, tables_dir).withColumn("_d", session_duration_seconds())
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("size").cast("double").alias("avg_size"),
        F.max("size").alias("max_size"),
        F.sum("_d").cast("long").alias("total_seconds"),
        F.max("_d").alias("longest_seconds"),
    )


USER_SESSION_STATS_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """
SELECT user_id, count(*) AS sessions, avg(size) AS avg_size, max(size) AS max_size,
       CAST(sum(epoch(stop_ts) - epoch(start_ts)) AS BIGINT) AS total_seconds,
       CAST(max(epoch(stop_ts) - epoch(start_ts)) AS BIGINT) AS longest_seconds
FROM sessions GROUP BY user_id"""
)


def sessions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions started per UTC date, with listeners, plays and mean size."""
    s = all_sessions(spark, tables_dir).withColumn("start_date", F.to_date("start_ts"))
    return s.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("size").cast("long").alias("plays"),
        (F.sum("size") / F.count(F.lit(1))).cast("double").alias("avg_size"),
    )


SESSIONS_PER_DAY_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """
SELECT CAST(start_ts AS DATE) AS start_date, count(*) AS sessions,
       count(DISTINCT user_id) AS listeners, CAST(sum(size) AS BIGINT) AS plays,
       sum(size) / count(*) AS avg_size
FROM sessions GROUP BY 1"""
)


def top_sessions_by_duration(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` longest sessions in time, then larger, then by user and id."""
    s = all_sessions(spark, tables_dir).withColumn("duration_seconds", session_duration_seconds())
    s = s.select("user_id", "session_id", "start_ts", "stop_ts", "size", "duration_seconds")
    order = [
        F.col("duration_seconds").desc(),
        F.col("size").desc(),
        F.col("user_id"),
        F.col("session_id"),
    ]
    return rank_top(s, order, n)


TOP_SESSIONS_BY_DURATION_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """,
d AS (
    SELECT user_id, session_id, start_ts, stop_ts, size,
           CAST(epoch(stop_ts) - epoch(start_ts) AS BIGINT) AS duration_seconds
    FROM sessions
)
SELECT CAST(row_number() OVER (ORDER BY duration_seconds DESC, size DESC, user_id, session_id)
            AS BIGINT) AS rank, *
FROM d QUALIFY rank <= 100"""
)


def play_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between a listener's consecutive plays, counted per whole minute.

    Gaps within a day are counted per listener and day, at most one number for each
    minute of the day. The gap between two days lies between the last play of the
    one and the first play of the other. So no listener's history is sorted in one
    task, and the log is read once.
    """
    day = F.floor(F.col("_s") / (24 * 60 * 60))
    p = valid_session_plays(spark, tables_dir).select("user_id", F.unix_seconds("ts").alias("_s")).withColumn("_day", day)
    before = F.lag("_s").over(Window.partitionBy("user_id", "_day").orderBy("_s"))
    minutes = ((F.col("_s") - before) / 60).cast("long")
    counted = p.withColumn("gap_minutes", minutes).groupBy("user_id", "_day", "gap_minutes").agg(
        F.count(F.lit(1)).alias("gaps"), F.min("_s").alias("_first"), F.max("_s").alias("_last")
    )
    days = counted.groupBy("user_id", "_day").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.collect_list(F.when(F.col("gap_minutes").isNotNull(), F.struct("gap_minutes", "gaps"))).alias("_within"),
    )
    night = F.col("_first") - F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day"))
    between = F.struct((night / 60).cast("long").alias("gap_minutes"), F.lit(1).cast("long").alias("gaps"))
    days = days.select("_within", between.alias("_between"))
    gaps = days.select(F.inline(F.array_append("_within", F.col("_between")))).where("gap_minutes is not null")
    return gaps.groupBy("gap_minutes").agg(F.sum("gaps").alias("gaps"))


PLAY_GAP_HISTOGRAM_SQL = (
    "WITH "
    + SESSIONS_CTE
    + """,
g AS (
    SELECT epoch(ts) - epoch(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, track_id)) AS gap
    FROM session_plays
)
SELECT CAST(floor(gap / 60) AS BIGINT) AS gap_minutes, count(*) AS gaps
FROM g WHERE gap IS NOT NULL GROUP BY 1"""
)
