"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import checkpoint_root, new_run_dir, table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` computed once and kept as a Parquet table in the shared folder.

    Takes less disk than :func:`settled` where rows are many and short, but does not keep partitions.
    """
    folder = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content. Repeated rows share it, and nulls are allowed."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts)


def chunks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges ``(start, stop)`` of consecutive items whose sizes add up to about ``limit``."""
    start = total = i = 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield start, i
            start, total = i, 0
    if start < i:
        yield start, i


def numbered(frame: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``frame`` sorted by ``order``, with its place from 0 on, without gaps, in ``name``.

    The sort deals rows out by range, and only one count per partition is gathered,
    so no task holds more than its share, however many rows tie on the first columns.
    """
    placed = settled(frame.orderBy(*order)).select("*", F.monotonically_increasing_id().alias("_id"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(F.shiftright("_id", 33).alias("_part")).agg(F.max(place) + 1).collect()
    before, total = {}, 0
    for part, size in sorted(sizes):
        before[part], total = total, total + size
    spark = frame.sparkSession
    offsets = spark.createDataFrame(list(before.items()), "_part long, _before long")
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    return placed.join(F.broadcast(offsets), "_part").select(
        *frame.columns, (F.col("_before") + place).alias(name)
    )
