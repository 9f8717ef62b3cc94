"""Joins in time: intervals that overlap, and the last thing that happened before another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.blocks import block_count, compare_blocks, packed
from cadence.operators.numbering import settled

#: Slots sent to every executor at most (a few bytes each); more of them are joined by shuffle.
BROADCAST_SLOTS = 1_000_000
#: Overlaps that a task holds at a time, apart from those of a single owner.
OVERLAPS_HELD = 1_000_000


def overlapping_pairs(intervals: DataFrame, slot: int, chunk: int = 1000, *, totals: bool = False) -> DataFrame:
    """``a, b, start, stop``: for intervals of two owners that share a moment, the owners and what they share.

    ``intervals`` has ``who, start, stop``, with both ends included; ``a < b``.
    Of two that overlap, the later one starts within the other, so each interval
    lies in all time slots that it covers, but looks for others only in the one
    where it starts, and every pair is found once. Slots with more than ``chunk``
    intervals are cut into parts, and each pair of parts is a group of its own, so a
    busy time is spread over many tasks. A slot should be about as long as an interval.

    With ``totals``, there is one row ``a, b, overlaps, shared, first`` for each two
    owners instead: how many overlaps they have, their summed length and the first
    moment of all. As most owners meet sooner or later, these are found by comparing
    blocks of owners, not slots: a task sees all that two owners share, so overlaps
    are summed where they are found and never shuffled.
    """
    if totals:
        return _overlap_totals(intervals)
    at = {c: F.floor(F.col(c) / F.lit(slot)).cast("long") for c in ("start", "stop")}
    spans = intervals.select("who", "start", "stop", F.explode(F.sequence(at["start"], at["stop"])).alias("slot"))
    parts = settled(spans.groupBy("slot").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("parts")))
    parts = F.broadcast(parts) if parts.count() <= BROADCAST_SLOTS else parts
    own = F.pmod(F.xxhash64("who", "start"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    spans = spans.join(parts, "slot").withColumn("own", own).withColumn("other", every)
    hosts = spans.select("slot", F.col("own").alias("i"), F.col("other").alias("j"), *[F.col(c).alias(f"h_{c}") for c in ("who", "start", "stop")])
    guests = spans.where(F.col("slot") == at["start"]).select("slot", F.col("other").alias("i"), F.col("own").alias("j"), "who", "start", "stop")
    inside = (F.col("h_start") <= F.col("start")) & (F.col("start") <= F.col("h_stop")) & (F.col("h_who") != F.col("who"))
    once = (F.col("h_start") < F.col("start")) | (F.col("h_who") < F.col("who"))
    return hosts.join(guests, ["slot", "i", "j"]).where(inside & once).select(
        F.least("who", "h_who").alias("a"), F.greatest("who", "h_who").alias("b"), "start", F.least("stop", "h_stop").alias("stop")
    )


def _overlap_totals(intervals: DataFrame, blocks: int | None = None) -> DataFrame:
    rows = settled(intervals.select("who", "start", "stop").dropna())
    blocks = blocks or block_count(rows.count())
    owners = packed(rows.withColumn("block", F.pmod(F.xxhash64("who"), F.lit(blocks)).cast("int")))
    schema = "a string, b string, overlaps long, shared long, first long"
    return compare_blocks(owners, owners, blocks, _shared_by_owners, schema, once=True)


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` up to its ``end``, and which range each is of."""
    sizes = end - first
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) + (first - np.cumsum(sizes) + sizes)[which], which


def _shared_by_owners(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
    """What each owner of ``left`` shares with each of ``right``; these are the same owners or all different."""
    coded = [side["who"].combine_chunks().dictionary_encode() for side in (left, right)]
    names = sorted({name for who in coded for name in who.dictionary.to_pylist()})
    number = {name: i for i, name in enumerate(names)}
    (who, start, stop), (other, begin, end) = (
        (np.array([number[x] for x in codes.dictionary.to_pylist()])[codes.indices.to_numpy()], side["start"].to_numpy(), side["stop"].to_numpy())
        for codes, side in zip(coded, (left, right))
    )
    order = np.lexsort((start, who))
    who, start, stop = who[order], start[order], stop[order]
    order = np.argsort(begin)
    other, begin, end = other[order], begin[order], end[order]
    # Overlaps before each interval, then before its owner, tell where to cut between owners.
    found = np.searchsorted(begin, stop, "right") - np.searchsorted(np.sort(end), start)
    before = (np.cumsum(found) - found)[np.searchsorted(who, who)]
    cuts = np.flatnonzero(np.diff(before // OVERLAPS_HELD)) + 1
    same = coded[0].dictionary[0] == coded[1].dictionary[0]
    names = pa.array(names, pa.string())
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(who)]):
        own, since, until = who[low:high], start[low:high], stop[low:high]
        # The later one of two starts within the other.
        theirs, ours = _ranges(np.searchsorted(begin, since), np.searchsorted(begin, until, "right"))
        order = np.argsort(since)
        places, hosts = _ranges(*(np.searchsorted(since[order], x, "right") for x in (begin, end)))
        ours, theirs = np.concatenate([ours, order[places]]), np.concatenate([theirs, hosts])
        a, b = own[ours], other[theirs]
        if same:
            ours, theirs = ours[a < b], theirs[a < b]
            a, b = own[ours], other[theirs]
        pair = np.minimum(a, b) * len(names) + np.maximum(a, b)
        if not len(pair):
            continue
        order = np.argsort(pair, kind="stable")
        pair, ours, theirs = pair[order], ours[order], theirs[order]
        edges = np.flatnonzero(np.diff(pair, prepend=-1))
        first = np.maximum(since[ours], begin[theirs])
        shared = np.minimum(until[ours], end[theirs]) - first
        a, b = (names.take(pa.array(x)) for x in np.divmod(pair[edges], len(names)))
        numbers = np.diff(edges, append=len(pair)), np.add.reduceat(shared, edges), np.minimum.reduceat(first, edges)
        yield pa.record_batch([a, b, *map(pa.array, numbers)], ["a", "b", "overlaps", "shared", "first"])


def last_before(events: DataFrame, marks: DataFrame, bucket: int) -> DataFrame:
    """``events`` with ``mark``: the owner's latest mark strictly before each event, however long ago.

    ``events`` has ``who, at`` and further columns, ``marks`` has ``who, at,
    mark``. The mark is null if there is none before, or if the event has no time
    or owner. Each owner's time is cut into buckets of ``bucket`` units, which are
    searched apart; the last mark of each bucket is then carried on to later ones,
    so one owner's history is never sorted in one task.
    """
    payload = [c for c in events.columns if c not in ("who", "at")]
    mark_type = marks.schema["mark"].dataType
    rows = events.select("who", "at", F.struct(*payload, F.lit(True).alias("_event")).alias("event"), F.lit(None).cast(mark_type).alias("mark"))
    timed = rows.where("who is not null and at is not null")
    both = timed.unionByName(marks.select("who", "at", "mark"), allowMissingColumns=True)
    both = both.withColumn("bucket", F.floor(F.col("at") / F.lit(bucket)))
    # Events come before marks of the same moment, which do not count for them.
    order = Window.partitionBy("who", "bucket").orderBy("at", F.col("event").isNull())
    found = both.withColumn("near", F.last("mark", ignorenulls=True).over(order)).where("event is not null")
    last = both.groupBy("who", "bucket").agg(F.max_by("mark", F.when(F.col("mark").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy("who").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("who", "bucket", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = found.join(carried, ["who", "bucket"]).select("who", "at", "event", F.coalesce("near", "carried").alias("mark"))
    untimed = rows.where("who is null or at is null")
    return found.union(untimed).select("who", "at", *[F.col(f"event.{c}").alias(c) for c in payload], "mark")
