"""Listening sessions: plays of one listener at most ``gap`` apart.

Per listener, plays are ordered by ``(ts, track_id)``. A play starts a new
session when it comes strictly more than ``gap`` after the previous play, so a
gap of exactly ``gap`` stays inside the session. Sessions are numbered
1, 2, ... per listener in time order.

Scale
-----
A single listener can hold a large share of all plays, so the plays are never
sorted per listener. They are partitioned by ``(listener, time bucket)``
(a day by default) instead:

1. inside each bucket a window finds the gap to the previous play;
2. a small per-bucket summary (first and last time, breaks inside the bucket)
   is ordered per listener -- one row per active bucket, bounded by the time
   span, not by the number of plays -- to decide whether each bucket's first
   play opens a session and how many sessions came before the bucket;
3. the summary is joined back on ``(listener, bucket)`` and a running sum
   inside the bucket numbers the sessions.

The big input is shuffled once, on ``(listener, bucket)``; the session
aggregate then combines partial per-bucket pieces map-side before its own
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The default gap between sessions: 20 minutes.
DEFAULT_GAP_SECONDS = 20 * 60

#: Width of the time buckets that partition one listener's plays.
DEFAULT_BUCKET_SECONDS = 24 * 60 * 60

_US = 1_000_000


def assign_sessions(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    *,
    user_col: str = "user_id",
    ts_col: str = "ts",
    order_cols: Sequence[str] = ("track_id",),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    session_col: str = "session_id",
    micros_col: str | None = None,
    stop_col: str | None = None,
) -> DataFrame:
    """Add ``session_id`` (1, 2, ... per user) to plays with a non-null time.

    With ``stop_col`` the rows are stretches of listening that do not overlap, such
    as sessions under a smaller gap, and the gap runs from one's end to the next's start.

    ``order_cols`` break ties between plays of the same instant; identical
    rows share a session whichever of them comes first. With ``micros_col``
    the play time is also kept as epoch microseconds under that name.
    Columns beyond user, time and order columns are carried along, but make Spark
    scan and shuffle the plays a second time for the summary. Name them last in
    ``order_cols`` to avoid that: sessions do not depend on the order of ties.
    """
    gap_us = int(gap_seconds * _US)
    bucket_us = int(bucket_seconds * _US)
    keys = [user_col]
    # ``p`` feeds both the per-bucket summary and the final numbering. Stating
    # the non-null keys up front gives both uses the same filters; when the
    # caller passes only the user, time and order columns (as ``sessionize``
    # does) both also read the same columns, and Spark runs the exchange once.
    plays = plays.where(F.col(user_col).isNotNull() & F.col(ts_col).isNotNull())
    p = plays.withColumn("_us", F.unix_micros(F.col(ts_col))).withColumn(
        "_b", F.floor(F.col("_us") / F.lit(bucket_us))
    )
    p = p.where(F.col("_b").isNotNull())
    end = "_us"
    if stop_col:
        p, end = p.withColumn("_end", F.unix_micros(stop_col)), "_end"
    w_bucket = Window.partitionBy(*keys, "_b").orderBy("_us", *order_cols)
    prev = F.lag(end).over(w_bucket)
    p = p.withColumn(
        "_brk",
        F.when(prev.isNull(), F.lit(None).cast("int"))
        .when(F.col("_us") - prev > gap_us, 1)
        .otherwise(0),
    )

    w_user = Window.partitionBy(*keys).orderBy("_b")
    summary = p.groupBy(*keys, "_b").agg(
        F.min("_us").alias("_first"),
        F.max(end).alias("_last"),
        F.coalesce(F.sum("_brk"), F.lit(0)).alias("_inner"),
    )
    prev_last = F.lag("_last").over(w_user)
    summary = summary.withColumn(
        "_head",
        F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_us), 1).otherwise(0),
    )
    summary = summary.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_inner") + F.col("_head")).over(
                w_user.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*keys, "_b", "_head", "_offset")

    tagged = p.join(summary, [*keys, "_b"], "inner").withColumn(
        "_flag", F.coalesce(F.col("_brk"), F.col("_head"))
    )
    # Default frame of an ordered window is RANGE UNBOUNDED PRECEDING .. CURRENT
    # ROW, so rows tied on the whole order key get the same running sum.
    session = (F.col("_offset") + F.sum("_flag").over(w_bucket)).cast("long")
    out = tagged.withColumn(session_col, session)
    if micros_col:
        out = out.withColumnRenamed("_us", micros_col)
    return out.drop("_us", "_end", "_b", "_brk", "_head", "_offset", "_flag")


def sessionize(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    *,
    payload_cols: Sequence[str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per session: ``user_id, session_id, start_ts, stop_ts, size, tracks``.

    ``start_ts``/``stop_ts`` are the first and last play times (equal for a
    one-play session), ``size`` counts plays with repeats, and ``tracks`` lists
    track ids ordered by ``(ts, track_id)``. Each name in ``payload_cols`` adds
    an array ``<name>s`` aligned with ``tracks``.
    """
    cols = ["user_id", "ts", "track_id", *payload_cols]
    tagged = assign_sessions(
        plays.select(*cols), gap_seconds, order_cols=["track_id", *payload_cols], bucket_seconds=bucket_seconds, micros_col="_t"
    )
    # Times travel as epoch microseconds: the plan then reads the same
    # columns on both sides of the session numbering.
    item = F.struct(
        F.col("_t").alias("t"),
        F.col("track_id").alias("track_id"),
        *[F.col(c).alias(c) for c in payload_cols],
    )
    agg = tagged.groupBy("user_id", "session_id").agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_stop"),
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(item)).alias("_items"),
    )
    extra = [F.col(f"_items.{c}").alias(f"{c}s") for c in payload_cols]
    return agg.select(
        "user_id",
        "session_id",
        F.timestamp_micros("_start").alias("start_ts"),
        F.timestamp_micros("_stop").alias("stop_ts"),
        "size",
        F.col("_items.track_id").alias("tracks"),
        *extra,
    )


def session_duration_seconds(start: str = "start_ts", stop: str = "stop_ts"):
    """Whole seconds between the first and the last play of a session."""
    return (F.unix_seconds(F.col(stop)) - F.unix_seconds(F.col(start))).cast("long")
