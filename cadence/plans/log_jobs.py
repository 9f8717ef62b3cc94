"""The log jobs: ingest, distinct tracks per listener, play charts.

Each job reads ``play_lines`` with its explicit schema, applies the validity
rules of its question, and writes its result tables below ``out_dir`` (a fresh
run folder when not given). The returned DataFrame reads the written table,
so collecting it never recomputes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.config import new_run_dir, use_utc
from cadence.operators import ingest as ing
from cadence.operators.listening import (
    distinct_tracks_per_user,
    distinct_user_tracks,
    track_play_counts as count_track_plays,
)
from cadence.operators.ranking import rank_top
from cadence.plans.log_sql import LISTENING_PLAYS_CTE, LOG_FIELDS_CTE, TRACK_PLAYS_CTE
from cadence.sources import tables
from cadence.sources.log_files import read_play_log
from cadence.sources.results import read_result, write_result

TOP_N = 100


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


# ---- ingest -----------------------------------------------------------------


def ingest_play_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed plays table; empty, ``#`` and short lines go to a quarantine table.

    Writes ``plays`` and ``quarantine`` (with file name, line number and
    reason) below ``out_dir``; every line lands in exactly one of them.
    """
    use_utc(spark)
    out = _out(spark, out_dir, "ingest_play_log")
    plays, quarantine = ing.ingest(tables.play_lines(spark, tables_dir))
    write_result(plays, f"{out}/plays")
    write_result(quarantine, f"{out}/quarantine")
    return read_result(spark, f"{out}/plays", schemas.PLAYS)


INGEST_PLAY_LOG_SQL = (
    "WITH "
    + LOG_FIELDS_CTE
    + """
SELECT line_id, user_id, ts_raw, ts, artist_id, artist_name, track_id, track_name,
       CAST(field_count AS INTEGER) AS field_count
FROM log_fields WHERE field_count >= 5"""
)


def text_log_ingest_job(spark: SparkSession, log_path: str, out_dir: str | None = None) -> DataFrame:
    """Typed plays from the text log files under ``log_path``, each with its file and line number.

    Writes ``plays`` and ``quarantine`` below ``out_dir`` as :func:`ingest_play_log`
    does. Files may be of any size, and reading them again gives the same rows.
    """
    use_utc(spark)
    out = _out(spark, out_dir, "text_log_ingest_job")
    lines = ing.parsed_lines(read_play_log(spark, log_path)).withColumn("reason", ing.ingest_outcome())
    plays = lines.where("reason is null").withColumn("ts", ing.parse_log_time("ts_raw"))
    plays = plays.withColumn("field_count", F.col("field_count").cast("int"))
    write_result(plays.select(*schemas.FILE_PLAYS.fieldNames()), f"{out}/plays")
    write_result(lines.where("reason is not null").select(*schemas.QUARANTINE.fieldNames()), f"{out}/quarantine")
    return read_result(spark, f"{out}/plays", schemas.FILE_PLAYS)


def session_play_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that cannot be a session play, with the first reason it fails."""
    use_utc(spark)
    p = ing.parsed_lines(tables.play_lines(spark, tables_dir))
    return (
        p.withColumn("reason", ing.line_outcome())
        .where(F.col("reason") != "valid")
        .select("line_id", "file_name", "line_no", "reason")
    )


#: First failing check per line, in the order comment, empty, fields, no_user,
#: no_track, bad_time.
LINE_OUTCOME_CTE = LOG_FIELDS_CTE + r""",
all_lines AS (
    SELECT l.line_id, l.file_name, l.line_no, l.text, r.field_count, r.user_id,
           r.track_id, r.ts
    FROM lines l LEFT JOIN log_fields r USING (line_id)
),
outcomes AS (
    SELECT line_id, file_name, line_no, ts,
           CASE WHEN starts_with(text, '#') THEN 'comment'
                WHEN text = '' THEN 'empty'
                WHEN field_count < 6 THEN 'fields'
                WHEN user_id = '' THEN 'no_user'
                WHEN track_id = '' THEN 'no_track'
                WHEN ts IS NULL THEN 'bad_time'
                ELSE 'valid' END AS reason
    FROM all_lines
)"""

SESSION_PLAY_REJECTS_SQL = (
    "WITH "
    + LINE_OUTCOME_CTE
    + """
SELECT line_id, file_name, line_no, reason FROM outcomes WHERE reason <> 'valid'"""
)


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: line count, count per outcome, and time range of valid lines."""
    use_utc(spark)
    p = ing.parsed_lines(tables.play_lines(spark, tables_dir))
    p = p.withColumn("_o", ing.line_outcome()).withColumn("_ts", ing.parse_log_time("ts_raw"))
    outcomes = (*ing.REJECT_REASONS, "valid")
    counts = [F.count(F.when(F.col("_o") == o, 1)).alias(o) for o in outcomes]
    valid_ts = F.when(F.col("_o") == "valid", F.col("_ts"))
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *counts,
        F.min(valid_ts).alias("min_ts"),
        F.max(valid_ts).alias("max_ts"),
    )


FILE_INGEST_SUMMARY_SQL = (
    "WITH "
    + LINE_OUTCOME_CTE
    + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'comment') AS comment,
       count(*) FILTER (WHERE reason = 'empty') AS empty,
       count(*) FILTER (WHERE reason = 'fields') AS fields,
       count(*) FILTER (WHERE reason = 'no_user') AS no_user,
       count(*) FILTER (WHERE reason = 'no_track') AS no_track,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'valid') AS valid,
       min(ts) FILTER (WHERE reason = 'valid') AS min_ts,
       max(ts) FILTER (WHERE reason = 'valid') AS max_ts
FROM outcomes GROUP BY file_name"""
)


# ---- distinct tracks per listener ------------------------------------------


def user_track_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(user_id, track_id)`` pairs of the listening plays."""
    return distinct_user_tracks(ing.listening_plays(tables.play_lines(spark, tables_dir)))


USER_TRACK_PAIRS_SQL = (
    "WITH " + LISTENING_PLAYS_CTE + "\nSELECT DISTINCT user_id, track_id FROM listening_plays"
)


def user_distinct_tracks_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Distinct tracks per listener, written as table ``user_tracks``.

    An existing ``user_tracks`` below ``out_dir`` is an error.
    """
    out = _out(spark, out_dir, "user_distinct_tracks_job")
    plays = ing.listening_plays(tables.play_lines(spark, tables_dir))
    write_result(distinct_tracks_per_user(plays), f"{out}/user_tracks")
    return read_result(spark, f"{out}/user_tracks", schemas.USER_TRACKS)


USER_DISTINCT_TRACKS_JOB_SQL = (
    "WITH "
    + LISTENING_PLAYS_CTE
    + """
SELECT user_id, count(DISTINCT track_id) AS distinct_tracks
FROM listening_plays GROUP BY user_id"""
)


# ---- play charts ------------------------------------------------------------


def track_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play count of every track id, with its smallest (title, artist) pair."""
    return count_track_plays(ing.track_plays(tables.play_lines(spark, tables_dir)))


TRACK_PLAY_COUNTS_SQL = (
    "WITH "
    + TRACK_PLAYS_CTE
    + """
SELECT track_id,
       min({'n': track_name, 'a': artist_name}).n AS track_name,
       min({'n': track_name, 'a': artist_name}).a AS artist_name,
       count(*) AS play_count
FROM track_plays GROUP BY track_id"""
)


def rank_tracks(counts: DataFrame, n: int) -> DataFrame:
    """Top ``n`` tracks by play_count desc, then track_id, ranked 1..n."""
    return rank_top(counts, [F.col("play_count").desc(), F.col("track_id")], n)


def top_tracks_job(
    spark: SparkSession, tables_dir: str, n: int = TOP_N, out_dir: str | None = None
) -> DataFrame:
    """Counts of all tracks as table ``track_counts``, top ``n`` as ``top_tracks``."""
    out = _out(spark, out_dir, "top_tracks_job")
    write_result(track_play_counts(spark, tables_dir), f"{out}/track_counts")
    counts = read_result(spark, f"{out}/track_counts", schemas.TRACK_COUNTS)
    write_result(rank_tracks(counts, n), f"{out}/top_tracks")
    return read_result(spark, f"{out}/top_tracks", schemas.TOP_TRACKS)


def _ranked_tracks_sql(n: int) -> str:
    return (
        "WITH "
        + TRACK_PLAYS_CTE
        + f""",
counts AS (
    SELECT track_id,
           min({{'n': track_name, 'a': artist_name}}).n AS track_name,
           min({{'n': track_name, 'a': artist_name}}).a AS artist_name,
           count(*) AS play_count
    FROM track_plays GROUP BY track_id
)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, track_id) AS BIGINT) AS rank,
       track_id, track_name, artist_name, play_count
FROM counts
QUALIFY rank <= {int(n)}"""
    )


TOP_TRACKS_JOB_SQL = _ranked_tracks_sql(TOP_N)


def rank_stored_track_counts(
    spark: SparkSession, tables_dir: str, n: int = 50, out_dir: str | None = None
) -> DataFrame:
    """Second stage of the chart: rank a stored counts table without the log.

    Writes the counts, reads them back with their schema, ranks the first
    ``n`` and writes those as ``top_tracks``.
    """
    out = _out(spark, out_dir, "rank_stored_track_counts")
    write_result(track_play_counts(spark, tables_dir), f"{out}/track_counts")
    stored = read_result(spark, f"{out}/track_counts", schemas.TRACK_COUNTS)
    write_result(rank_tracks(stored, n), f"{out}/top_tracks")
    return read_result(spark, f"{out}/top_tracks", schemas.TOP_TRACKS)


RANK_STORED_TRACK_COUNTS_SQL = _ranked_tracks_sql(50)
