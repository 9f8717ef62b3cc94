"""Comparisons of every row with every other, block by block.

Rows are packed into blocks. A task compares one pair of blocks, or one block with a
few others in turn, and passes on results only. So blocks are all that is shuffled,
never pairs of rows, and what a task holds does not grow with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.numbering import settled

#: Blocks number the root of the rows over this, so that blocks and their number grow alike.
ROWS_SCALE = 20_000
#: So many blocks are compared with the same one in turn if only the best results of all are kept.
IN_TURN = 3


def block_count(rows: int) -> int:
    """How many blocks to cut ``rows`` rows into."""
    return max(1, round((rows / ROWS_SCALE) ** 0.5))


def packed(rows: DataFrame) -> DataFrame:
    """``block, data``: the rows of each ``block`` as one compressed Arrow stream."""

    def pack(part: pa.Table) -> pa.Table:
        sink, content = pa.BufferOutputStream(), part.drop_columns("block").combine_chunks()
        with pa.ipc.new_stream(sink, content.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
            stream.write_table(content)
        return pa.table({"block": part["block"][:1], "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return settled(rows.groupBy("block").applyInArrow(pack, "block int, data binary"))


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    blocks: int,
    compare: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    *,
    once: bool = False,
    keep: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """What ``compare`` yields for every block of ``left`` with every block of ``right``.

    Both come from :func:`packed` and have blocks from 0 to ``blocks - 1``. With
    ``once``, two different blocks meet in one order only, the smaller number first.

    ``keep`` picks the results to pass on from those that a block of ``left`` has had so
    far. Blocks of ``right`` then meet it a few in turn, so that fewer results are
    shuffled. It may be left with results that other tasks surpass. Not for use with ``once``.
    """

    def found(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        for _, a, b in rows:
            yield from compare(*(pa.ipc.open_stream(x.as_buffer()).read_all() for x in (a, b)))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("i").to_pylist(), batch.column("a"), batch.column("b")))
        if keep is None:
            yield from found(rows)
            return
        for _, same in groupby(rows, itemgetter(0)):
            kept: list[pa.RecordBatch] = []
            for row in same:
                if several := [*kept, *found([row])]:
                    kept = keep(pa.Table.from_batches(several)).to_batches()
            yield from kept

    turns = -(-blocks // IN_TURN) if keep else blocks
    first, last = F.lit(0), F.lit(blocks - 1)
    a = left.select(F.col("block").alias("i"), F.explode(F.sequence(F.col("block") if once else first, F.lit(turns - 1))).alias("turn"), F.col("data").alias("a"))
    b = right.select(F.explode(F.sequence(first, F.col("block") if once else last)).alias("i"), F.pmod("block", F.lit(turns)).alias("turn"), F.col("data").alias("b"))
    # A fixed number of partitions: blocks are small for the work they make, so adaptive execution would merge them.
    a, b = (side.repartition(blocks * blocks, "i", "turn") for side in (a, b))
    return a.hint("merge").join(b, ["i", "turn"]).select("i", "a", "b").mapInArrow(pairs, schema)
