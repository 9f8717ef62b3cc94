"""Exactly-once deduplication of re-sent play events.

A client may send the same event (same ``event_id``) again, seconds or days
later. The stream keeps, per ``event_id``, the copy with the earliest
``received_at``; ties go to the smallest ``played_at``, then ``track_id``,
then ``user_id``, then the other columns, nulls last in each. A copy arriving
in a later micro-batch never adds a row.

It is a streaming aggregation in update mode, run in the JVM: per key the
state holds the best copy so far and the first and last micro-batch that saw
the key (Spark's batch timestamp). A key is new in a batch exactly when both
equal that batch's timestamp; only those rows are written. Each micro-batch
writes its own ``batch_id=N`` folder. A batch replayed after a failure finds
its folder complete (Spark's ``_SUCCESS`` marker) when only the offset commit
was lost, and writes nothing; only a folder this query left incomplete is
rewritten. Output is exactly-once together with the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence import schemas

EVENT_COLUMNS = [f.name for f in schemas.SCROBBLE_EVENTS.fields]
_VALUE_COLUMNS = [c for c in EVENT_COLUMNS if c != "event_id"]


#: Columns compared, nulls last, after ``received_at`` to choose among copies:
#: the stated tie-break (played_at, track_id, user_id), then every other column,
#: so copies equal on those keys resolve to the most complete one.
TIE_BREAK = (
    "played_at",
    "track_id",
    "user_id",
    "track_name",
    "artist_id",
    "artist_name",
    "ms_played",
    "client",
    "context",
    "context.kind",
    "context.ref",
)


def _best_copy_key():
    parts = [F.col("received_at").alias("_received_at")]
    for i, c in enumerate(TIE_BREAK):
        parts += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_k{i}")]
    return F.struct(*parts, *[F.col(c).alias(f"v_{c}") for c in _VALUE_COLUMNS])


def first_copies(events: DataFrame) -> DataFrame:
    """Streaming aggregate per ``event_id``: best copy and first/last batch time."""
    return (
        events.withColumn("_batch_ts", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(_best_copy_key()).alias("_best"),
            F.min("_batch_ts").alias("_first_batch"),
            F.max("_batch_ts").alias("_last_batch"),
        )
    )


def new_events(updates: DataFrame) -> DataFrame:
    """Rows of one micro-batch's updates whose ``event_id`` was never seen before."""
    return updates.where(F.col("_first_batch") == F.col("_last_batch")).select(
        "event_id", *[F.col(f"_best.v_{c}").alias(c) for c in _VALUE_COLUMNS]
    )


def start_dedup(events: DataFrame, target: str, checkpoint: str, *, available_now: bool = True):
    """Start the dedup query writing distinct events below ``target``."""

    from cadence.sources.snapshots import exists

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        folder = f"{target}/batch_id={batch_id}"
        if exists(updates.sparkSession, f"{folder}/_SUCCESS"):
            return
        new_events(updates).write.mode("overwrite").parquet(folder)

    writer = (
        first_copies(events)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def wait(query: StreamingQuery) -> None:
    """Block until an available-now query has drained its input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
