"""Which hashes occur often, as a bitmap of fixed size.

A filter for what cannot matter before it is shuffled: a clear bit proves that a
hash is rare. Hashes that share a bit only let more through, so results do not
depend on the size of the bitmap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap as a power of two: 16 MiB, whatever the corpus.
HASH_BITS = 27


def often(frame: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]], least: int) -> np.ndarray:
    """A bitmap of the 64-bit hashes whose times add up to ``least``.

    ``hashes`` gets the batches of ``frame`` and yields distinct ascending hashes
    with their times, some millions at once. They travel packed: a task sends one
    array for every range of hashes, and each range is summed up by itself. There are
    as many ranges as shuffle partitions, or up to twice that.
    """
    # Times count no further than needed.
    times_type = np.min_scalar_type(least)
    range_bits = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        for found, times in hashes(batches):
            edges = [*np.searchsorted(found, first).tolist(), len(found)]
            keys, times = found.astype(np.uint32), np.minimum(times, least).astype(times_type)
            rows = [(i, keys[a:b].tobytes(), times[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
                yield pa.record_batch(columns, ["range", "keys", "times"])

    def summed(part: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(part["keys"].to_pylist()), np.uint32)
        times = np.frombuffer(b"".join(part["times"].to_pylist()), times_type)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        found = keys[starts[np.add.reduceat(times[order], starts, dtype=np.int64) >= least]]
        return pa.table({"place": (found & np.uint32((1 << HASH_BITS) - 1)).astype(np.int64)})

    found = frame.mapInArrow(packed, "range int, keys binary, times binary").groupBy("range").applyInArrow(summed, "place long")
    return bitmap(found)


def bitmap(places: DataFrame) -> np.ndarray:
    """The bitmap with the bits set that column ``place`` names."""
    # Spark's bitmaps count places from 1. One short bitmap for each bucket gives the driver a fixed size.
    place = F.col("place") + 1
    buckets = places.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
    bits = np.zeros((1 << HASH_BITS) // 8, np.uint8)
    for bucket, part in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def among(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned 64-bit) may be one of those that ``bits`` was made of."""
    place = hashes & np.uint64((1 << HASH_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
