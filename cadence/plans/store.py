"""Lookups and summaries over the published session store.

The store may hold reload duplicates; every lookup returns one canonical
document per ``(user, id)`` (see :mod:`cadence.operators.store`). Parameters
default to values the store itself suggests (the busiest listener, the track
in most documents), found with a one-row aggregate that is broadcast into the
lookup, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import store_dir
from cadence.operators import store as st
from cadence.plans.log_sql import SESSIONS_CTE
from cadence.plans.sessions import all_sessions
from cadence.sources import tables
from cadence.sources.results import read_result
from cadence.sources.store import publish_documents
from cadence import schemas

DOC_COLUMNS = ("id", "start", "stop", "tracks", "count", "user")
BRIEF_COLUMNS = ("user", "id", "start", "stop", "count")

#: Canonical documents in DuckDB: first indexed, then smallest doc_key.
CANONICAL_CTE = """
canonical AS (
    SELECT * FROM session_store
    QUALIFY row_number() OVER (PARTITION BY "user", id ORDER BY indexed_at, doc_key) = 1
)"""

_DOCS = 'id, start, stop, tracks, "count", "user"'
_BRIEF = '"user", id, start, stop, "count"'


def _epoch_ms(day: str) -> int:
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000)


def session_store_dedup(spark: SparkSession, tables_dir: str, target: str | None = None):
    """One document per session, written as the store's deduplicated table."""
    target = target or store_dir(spark, "session_store_dedup")
    canonical = st.dedup_documents(tables.session_store(spark, tables_dir))
    folder = publish_documents(canonical, target)
    return read_result(spark, folder, schemas.SESSION_STORE)


SESSION_STORE_DEDUP_SQL = (
    "WITH "
    + CANONICAL_CTE
    + """
SELECT doc_key, "user", id, start, stop, "count", tracks, timezone('UTC', indexed_at) AS indexed_at
FROM canonical"""
)


def sessions_of_size(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Sessions with exactly ``k`` plays."""
    docs = tables.session_store(spark, tables_dir)
    return st.sessions_of_size(docs, k).select(*BRIEF_COLUMNS)


SESSIONS_OF_SIZE_SQL = "WITH " + CANONICAL_CTE + f'\nSELECT {_BRIEF} FROM canonical WHERE "count" = 3'


def busiest_user(docs: DataFrame) -> DataFrame:
    """One row: the listener with the most documents (ties: smallest id)."""
    counts = docs.groupBy("user").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), "user").limit(1).select("user")


def sessions_for_user(spark: SparkSession, tables_dir: str, user: str | None = None) -> DataFrame:
    """All sessions of ``user`` (default: the listener with the most documents)."""
    docs = tables.session_store(spark, tables_dir)
    if user is not None:
        return st.sessions_for_user(docs, user).select(*DOC_COLUMNS)
    chosen = docs.join(F.broadcast(busiest_user(docs)), "user", "left_semi")
    return st.dedup_documents(chosen).select(*DOC_COLUMNS)


SESSIONS_FOR_USER_SQL = (
    "WITH "
    + CANONICAL_CTE
    + f""",
busiest AS (
    SELECT "user" FROM session_store GROUP BY "user" ORDER BY count(*) DESC, "user" LIMIT 1
)
SELECT {_DOCS} FROM canonical WHERE "user" IN (SELECT "user" FROM busiest)"""
)


def sessions_started_between(
    spark: SparkSession,
    tables_dir: str,
    lo: str = "2022-01-01T00:00:00",
    hi: str = "2022-02-01T00:00:00",
) -> DataFrame:
    """Sessions starting in ``[lo, hi)`` (UTC times)."""
    docs = tables.session_store(spark, tables_dir)
    return st.sessions_started_between(docs, _epoch_ms(lo), _epoch_ms(hi)).select(*DOC_COLUMNS)


SESSIONS_STARTED_BETWEEN_SQL = (
    "WITH "
    + CANONICAL_CTE
    + f"""
SELECT {_DOCS} FROM canonical
WHERE start >= {_epoch_ms("2022-01-01T00:00:00")} AND start < {_epoch_ms("2022-02-01T00:00:00")}"""
)


def most_common_track(docs: DataFrame) -> DataFrame:
    """One row ``track``: the track id found in the most documents (ties: smallest)."""
    per_doc = docs.select(F.explode(F.array_distinct("tracks")).alias("track"))
    counts = per_doc.groupBy("track").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), "track").limit(1).select("track")


def sessions_containing_track(
    spark: SparkSession, tables_dir: str, track_id: str | None = None
) -> DataFrame:
    """Sessions that play ``track_id`` at least once (default: the most common track)."""
    docs = tables.session_store(spark, tables_dir)
    if track_id is not None:
        return st.sessions_containing(docs, track_id).select(*DOC_COLUMNS)
    track = F.broadcast(most_common_track(docs))
    hits = docs.join(track, F.array_contains("tracks", F.col("track")), "left_semi")
    keys = hits.select(*st.SESSION_KEY).distinct()
    canonical = st.dedup_documents(docs.join(keys, list(st.SESSION_KEY), "left_semi"))
    return canonical.join(track, F.array_contains("tracks", F.col("track")), "left_semi").select(
        *DOC_COLUMNS
    )


SESSIONS_CONTAINING_TRACK_SQL = (
    "WITH "
    + CANONICAL_CTE
    + f""",
common AS (
    SELECT t AS track FROM (SELECT unnest(list_distinct(tracks)) AS t FROM session_store)
    GROUP BY t ORDER BY count(*) DESC, t LIMIT 1
)
SELECT {_DOCS} FROM canonical WHERE list_contains(tracks, (SELECT track FROM common))"""
)


def max_session_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the largest play count in the store (null when empty)."""
    return st.max_session_size(tables.session_store(spark, tables_dir))


MAX_SESSION_SIZE_SQL = 'SELECT max("count") AS max_session FROM session_store'


def longest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session at the largest play count; ties all kept."""
    return st.longest_sessions(tables.session_store(spark, tables_dir)).select(*BRIEF_COLUMNS)


LONGEST_SESSIONS_SQL = (
    "WITH "
    + CANONICAL_CTE
    + f"""
SELECT {_BRIEF} FROM canonical WHERE "count" = (SELECT max("count") FROM session_store)"""
)


def longest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single first session at the largest play count."""
    return st.longest_session(tables.session_store(spark, tables_dir)).select(*BRIEF_COLUMNS)


LONGEST_SESSION_SQL = f"""
SELECT {_BRIEF} FROM session_store
ORDER BY "count" DESC, "user", id, indexed_at, doc_key LIMIT 1"""


def store_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: sessions, plays, largest count, first start, last stop."""
    return st.store_session_summary(tables.session_store(spark, tables_dir))


STORE_SESSION_SUMMARY_SQL = (
    "WITH "
    + CANONICAL_CTE
    + """
SELECT "user", count(*) AS sessions, CAST(sum("count") AS BIGINT) AS plays,
       max("count") AS max_count, min(start) AS first_start, max(stop) AS last_stop
FROM canonical GROUP BY "user\""""
)


def session_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the published store with every session rebuilt from the play log.

    Reports the sessions the store lacks, the documents it holds that the log
    does not produce, and documents whose times, size or tracks differ; a
    matching session is left out. The store's canonical document stands for
    each session.
    """
    published = st.dedup_documents(tables.session_store(spark, tables_dir))
    rebuilt = st.session_documents(all_sessions(spark, tables_dir))
    return st.reconcile_documents(published, rebuilt)


SESSION_STORE_RECONCILE_SQL = (
    "WITH "
    + SESSIONS_CTE
    + ",\n"
    + CANONICAL_CTE.strip()
    + """,
rebuilt AS (
    SELECT user_id AS "user", session_id AS id, epoch_ms(start_ts) AS start,
           epoch_ms(stop_ts) AS stop, size AS "count", tracks
    FROM sessions
),
joined AS (
    SELECT "user", id,
           c.start AS store_start, r.start AS log_start, c.stop AS store_stop, r.stop AS log_stop,
           c."count" AS store_count, r."count" AS log_count, c.tracks AS store_tracks,
           r.tracks AS log_tracks, c.present IS NOT NULL AS in_store, r.present IS NOT NULL AS in_log
    FROM (SELECT *, true AS present FROM canonical) c
    FULL OUTER JOIN (SELECT *, true AS present FROM rebuilt) r USING ("user", id)
)
SELECT "user", id,
       CASE WHEN NOT in_store THEN 'missing' WHEN NOT in_log THEN 'extra' ELSE 'changed' END AS status,
       store_start, log_start, store_stop, log_stop, store_count, log_count,
       CASE WHEN in_store AND in_log THEN store_tracks IS NOT DISTINCT FROM log_tracks END AS tracks_match
FROM joined
WHERE NOT in_store OR NOT in_log
   OR store_start IS DISTINCT FROM log_start OR store_stop IS DISTINCT FROM log_stop
   OR store_count IS DISTINCT FROM log_count OR store_tracks IS DISTINCT FROM log_tracks"""
)
