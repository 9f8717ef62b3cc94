"""Consecutive numbers for the rows of a table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.config import checkpoint_root


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def numbered(frame: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``frame`` sorted by ``order``, with its place from 0 on, without gaps, in ``name``.

    The sort deals rows out by range, and only one count per partition is gathered,
    so no task holds more than its share, however many rows tie on the first columns.
    """
    placed = settled(frame.orderBy(*order)).select("*", F.monotonically_increasing_id().alias("_id"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(F.shiftright("_id", 33).alias("_part")).agg(F.max(place) + 1).collect()
    before, total = [], 0
    for part, size in sorted(sizes):
        before.append((part, total))
        total += size
    offsets = frame.sparkSession.createDataFrame(before, "_part long, _before long")
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    return placed.join(F.broadcast(offsets), "_part").select(*frame.columns, (F.col("_before") + place).alias(name))
