"""Session documents and lookups over a published session store.

A store may hold a document twice (a reload writes it again under a new
``doc_key`` with a later ``indexed_at``). A session is identified by
``(user, id)``; its canonical document is the one indexed first, then the
smallest ``doc_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_KEY = ("user", "id")


def session_documents(sessions: DataFrame) -> DataFrame:
    """Store documents ``id, start, stop, tracks, count, user`` from sessions.

    Accepts the sessions table or a ranked one (the rank is dropped). Times
    become epoch milliseconds; ``id`` is the per-user session number.
    """
    return sessions.select(
        F.col("session_id").cast("long").alias("id"),
        F.unix_millis("start_ts").alias("start"),
        F.unix_millis("stop_ts").alias("stop"),
        F.col("tracks"),
        F.col("size").cast("long").alias("count"),
        F.col("user_id").alias("user"),
    )


def dedup_documents(docs: DataFrame) -> DataFrame:
    """One document per ``(user, id)``: earliest ``indexed_at``, then smallest ``doc_key``.

    Groups hold one or two documents, so the window is partitioned by the
    full session key and no listener's documents meet in one task.
    """
    w = Window.partitionBy(*SESSION_KEY).orderBy(F.col("indexed_at").asc_nulls_last(), "doc_key")
    return docs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def lookup(docs: DataFrame, predicate: Column, *, on_key_only: bool = False) -> DataFrame:
    """Canonical documents of the sessions matching ``predicate``.

    When the predicate reads only key columns (``user``/``id``) it is applied
    before deduplication and reaches the Parquet scan. Otherwise the matching
    keys are found first with the predicate pushed down, the store is
    semi-joined to those keys, and the predicate is checked again on the
    canonical document, so a duplicate that differs never leaks through.
    """
    if on_key_only:
        return dedup_documents(docs.where(predicate))
    keys = docs.where(predicate).select(*SESSION_KEY).distinct()
    candidates = docs.join(keys, list(SESSION_KEY), "left_semi")
    return dedup_documents(candidates).where(predicate)


def sessions_of_size(docs: DataFrame, k: int) -> DataFrame:
    return lookup(docs, F.col("count") == F.lit(k))


def sessions_for_user(docs: DataFrame, user: str) -> DataFrame:
    return lookup(docs, F.col("user") == F.lit(user), on_key_only=True)


def sessions_started_between(docs: DataFrame, lo_ms: int, hi_ms: int) -> DataFrame:
    """Sessions with ``lo_ms <= start < hi_ms`` (epoch milliseconds)."""
    return lookup(docs, (F.col("start") >= F.lit(lo_ms)) & (F.col("start") < F.lit(hi_ms)))


def sessions_containing(docs: DataFrame, track_id: str) -> DataFrame:
    return lookup(docs, F.array_contains("tracks", F.lit(track_id)))


def max_session_size(docs: DataFrame) -> DataFrame:
    """One row: ``max_session``, the largest count (null for an empty store)."""
    return docs.agg(F.max("count").alias("max_session"))


def longest_sessions(docs: DataFrame) -> DataFrame:
    """Every session whose count equals the store-wide maximum; ties all kept.

    The maximum is a one-row aggregate, so broadcasting it is always safe.
    """
    m = F.broadcast(docs.agg(F.max("count").alias("_m")))
    at_max = F.col("count") == F.col("_m")
    keys = docs.join(m, at_max, "left_semi").select(*SESSION_KEY).distinct()
    canonical = dedup_documents(docs.join(keys, list(SESSION_KEY), "left_semi"))
    return canonical.join(m, at_max, "left_semi")


def longest_session(docs: DataFrame) -> DataFrame:
    """The single first document by count desc, user, id, indexed_at, doc_key."""
    return docs.orderBy(
        F.col("count").desc(), "user", "id", F.col("indexed_at").asc_nulls_last(), "doc_key"
    ).limit(1)


def store_session_summary(docs: DataFrame) -> DataFrame:
    """Per user: sessions, plays, max_count, first_start and last_stop."""
    return dedup_documents(docs).groupBy("user").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("count").cast("long").alias("plays"),
        F.max("count").alias("max_count"),
        F.min("start").alias("first_start"),
        F.max("stop").alias("last_stop"),
    )


def reconcile_documents(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Sessions where a published store and documents rebuilt from the log disagree.

    ``published`` must hold one document per ``(user, id)`` (see
    :func:`dedup_documents`). One row per disagreeing session with ``status``
    ``missing`` (rebuilt, not published), ``extra`` (published, not rebuilt) or
    ``changed`` (both, but start, stop, count or tracks differ), the store's and
    the log's brief fields side by side, and ``tracks_match`` (null unless both
    sides exist). Both inputs are keyed uniquely, so the full outer join
    shuffles on the whole session key and no listener meets in one task.
    """
    fields = ("start", "stop", "count", "tracks")
    pub = published.select(*SESSION_KEY, *[F.col(c).alias("store_" + c) for c in fields])
    reb = rebuilt.select(*SESSION_KEY, *[F.col(c).alias("log_" + c) for c in fields], F.lit(True).alias("_in_log"))
    pub = pub.withColumn("_in_store", F.lit(True))
    both = pub.join(reb, list(SESSION_KEY), "full")
    same = F.col("store_start").eqNullSafe(F.col("log_start"))
    for c in fields[1:]:
        same = same & F.col("store_" + c).eqNullSafe(F.col("log_" + c))
    status = (
        F.when(F.col("_in_store").isNull(), F.lit("missing"))
        .when(F.col("_in_log").isNull(), F.lit("extra"))
        .when(~same, F.lit("changed"))
    )
    tracks_match = F.when(
        F.col("_in_store") & F.col("_in_log"), F.col("store_tracks").eqNullSafe(F.col("log_tracks"))
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            *SESSION_KEY,
            "status",
            "store_start",
            "log_start",
            "store_stop",
            "log_stop",
            "store_count",
            "log_count",
            tracks_match.alias("tracks_match"),
        )
    )
