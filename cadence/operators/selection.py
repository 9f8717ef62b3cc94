"""Exact percentiles of whole numbers, without sorting them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A step splits a range of values into 2 ** STEP_BITS smaller ones.
STEP_BITS = 10


def exact_percentiles(counts: DataFrame, percents: Sequence[int]) -> dict[int, int]:
    """For each percent, the smallest value that at least so many percent of all numbers do not exceed.

    ``counts`` has distinct whole numbers ``value`` and how many there are of
    each, ``times``; it is read several times, so it should be stored. Numbers are
    first counted by wide ranges. The range that holds a percentile is then
    counted by narrower ones, and so on down to single values, so what the driver
    sees depends on the number of percents alone. Without numbers, nothing is returned.
    """
    low, high, total = counts.agg(F.min("value"), F.max("value"), F.sum("times")).first()
    if not total:
        return {}
    shift = max(low.bit_length(), high.bit_length()) // STEP_BITS * STEP_BITS
    ranges = _counted(counts, shift)
    # How many numbers lie below the range that a percentile is in.
    found = {p: _locate(ranges, 0, p * total) for p in percents}
    while shift:
        shift -= STEP_BITS
        wanted = sorted({at for at, _ in found.values()})
        ranges = _counted(counts.where(F.shiftright("value", shift + STEP_BITS).isin(wanted)), shift)
        inside: dict[int, list[tuple[int, int]]] = {at: [] for at in wanted}
        for at, times in ranges:
            inside[at >> STEP_BITS].append((at, times))
        found = {p: _locate(inside[at], below, p * total) for p, (at, below) in found.items()}
    return {p: value for p, (value, _) in found.items()}


def _counted(counts: DataFrame, shift: int) -> list[tuple[int, int]]:
    ranges = counts.groupBy(F.shiftright("value", shift).alias("at")).agg(F.sum("times").alias("times"))
    return sorted(map(tuple, ranges.collect()))


def _locate(ranges: list[tuple[int, int]], below: int, hundredfold: int) -> tuple[int, int]:
    """The first of ``ranges`` up to which ``hundredfold / 100`` numbers lie, and the count before it."""
    for at, times in ranges:
        if 100 * (below + times) >= hundredfold:
            break
        below += times
    return at, below
