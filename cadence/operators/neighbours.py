"""Vectors for items from what stands near them in sequences.

Items get similar vectors if the same items stand around them. The neighbours of
each item are added up in a row of a few hundred columns, to which items are dealt
by hash, and the rows are then turned to their main directions. So a row stays
short however many items there are, each play is looked at once, and what the
driver gathers has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.numbering import settled

#: Hashed columns for each number of the final vectors.
COLUMNS = 16
#: Places in which the occurrences of items are counted by hash, as a power of two.
PLACE_BITS = 20
#: Places of sequences whose neighbours are added up at a time, and rows that are filled with zeros at a time.
HELD, DENSE = 1 << 18, 1 << 13

ROWS = "item string, columns array<int>, amounts array<float>"


def _rows(items: pa.Array, cells: np.ndarray, amounts: np.ndarray, width: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The sums of ``amounts`` by cell, ``item * width + column``: items, their offsets, columns and sums."""
    cells, cell = np.unique(cells, return_inverse=True)
    sums = np.bincount(cell, amounts)
    offsets = np.searchsorted(cells, np.arange(len(items) + 1) * width)
    return items, offsets, cells % width, sums


def _batch(items: pa.Array, offsets: np.ndarray, columns: np.ndarray, sums: np.ndarray) -> pa.Table:
    lists = (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, t)) for x, t in ((columns, pa.int32()), (sums, pa.float32())))
    return pa.table([items, *lists], ["item", "columns", "amounts"])


def neighbour_rows(sequences: DataFrame, width: int, window: int, per_group: int) -> DataFrame:
    """``item, columns, amounts``: a row of length 1 for each item of ``items`` in ``sequences``.

    Items up to ``window`` places away count, the nearer and the rarer ones more.
    """
    keyed = sequences.select("items", F.transform("items", lambda item: F.xxhash64(item)).alias("keys"))
    place = F.col("key").bitwiseAND((1 << PLACE_BITS) - 1)
    counted = keyed.select(F.explode("keys").alias("key")).groupBy(place.cast("int").alias("place")).count().toArrow()
    times = np.ones(1 << PLACE_BITS, np.float32)
    times[counted["place"].to_numpy()] = counted["count"].to_numpy()
    weights = sequences.sparkSession.sparkContext.broadcast(1 / np.sqrt(times))
    groups = 1 + int(counted["count"].to_numpy().sum()) // per_group

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, keys = (batch.column(c).flatten() for c in ("items", "keys"))
            lengths = batch.column("items").value_lengths().to_numpy()
            sequence, keys = np.repeat(np.arange(len(lengths)), lengths), keys.to_numpy()
            column = (keys >> PLACE_BITS) % width
            amount = np.where(keys < 0, -1, 1) * weights.value[keys & ((1 << PLACE_BITS) - 1)]
            for first in range(0, len(keys), HELD):
                known = items[first : first + HELD].dictionary_encode()
                own, here = known.indices.to_numpy().astype(np.int64), np.arange(first, min(first + HELD, len(keys)))
                cells, amounts = [], []
                for away in (k for k in range(-window, window + 1) if k):
                    there = np.clip(here + away, 0, len(keys) - 1)
                    both = (there == here + away) & (sequence[there] == sequence[here])
                    cells.append(own[both] * width + column[there[both]])
                    amounts.append(amount[there[both]] / abs(away))
                yield from _batch(*_rows(known.dictionary, np.concatenate(cells), np.concatenate(amounts), width)).to_batches()

    def summed(part: pa.Table) -> pa.Table:
        known = part["item"].combine_chunks().dictionary_encode()
        columns, amounts = (part[c].combine_chunks().flatten().to_numpy() for c in ("columns", "amounts"))
        own = np.repeat(known.indices.to_numpy().astype(np.int64), part["columns"].combine_chunks().value_lengths().to_numpy())
        items, offsets, columns, sums = _rows(known.dictionary, own * width + columns, amounts, width)
        # Roots keep a few frequent neighbours from outweighing all others.
        sizes = np.maximum(np.add.reduceat(np.abs(sums), offsets[:-1]), 1e-30)
        return _batch(items, offsets, columns, np.sign(sums) * np.sqrt(np.abs(sums) / np.repeat(sizes, np.diff(offsets))))

    found = keyed.mapInArrow(near, ROWS)
    return found.groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group")).applyInArrow(summed, ROWS)


def _filled(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The items and whole rows of ``batches``, some thousands at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, DENSE):
            part = batch.slice(first, DENSE)
            rows = np.zeros((part.num_rows, width), np.float32)
            own = np.repeat(np.arange(part.num_rows), part.column("columns").value_lengths().to_numpy())
            rows[own, part.column("columns").flatten().to_numpy()] = part.column("amounts").flatten().to_numpy()
            yield part.column("item"), rows


def neighbour_vectors(sequences: DataFrame, dim: int, window: int, per_group: int) -> DataFrame:
    """``item, vector``: ``dim`` numbers for each item of the arrays ``items``, which have two items or more.

    The neighbours of about ``per_group`` places are put together at a time.
    """
    width = COLUMNS * dim
    rows = settled(neighbour_rows(sequences, width, window, per_group))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, filled in _filled(batches, width):
            total += filled.T @ filled
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(list(total))], ["line", "sums"])

    def added(part: pa.Table) -> pa.Table:
        sums = part["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"line": part["line"][:1], "sums": pa.array([sums])})

    schema = "line int, sums array<double>"
    lines = rows.mapInArrow(products, schema).groupBy("line").applyInArrow(added, schema).toArrow().sort_by("line")
    if not len(lines):
        return rows.select("item", F.col("amounts").cast("array<double>").alias("vector"))
    main = np.linalg.eigh(lines["sums"].combine_chunks().flatten().to_numpy().reshape(width, width))[1][:, : -dim - 1 : -1]
    # A direction and its opposite are equally good, so the sign is settled here.
    main = (main * np.sign(main[np.abs(main).argmax(axis=0), np.arange(dim)])).astype(np.float32)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, filled in _filled(batches, width):
            yield pa.record_batch([items, pa.array(list((filled @ main).astype(np.float64)))], ["item", "vector"])

    return rows.mapInArrow(turned, "item string, vector array<double>")
