"""Approximate answers with bounded memory: distinct counts, quantiles,
heavy hitters and reproducible samples.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
  group keeps a fixed-size, mergeable sketch, so partial aggregation map-side
  sends sketches, not distinct values, through the shuffle. Small groups stay
  exact because the sketch keeps single values until it fills up.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged
  across partitions).
* Heavy hitters use mergeable Misra-Gries summaries: each task reduces its
  rows to at most ``k`` counters, the summaries are added up, and every
  estimate undercounts by at most ``N / (k + 1)``.
* Sampling hashes a stable row key with a seed, so the sample does not depend
  on partitioning and a recomputed task keeps exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def approx_distinct(
    df: DataFrame, group_cols: Sequence[str], col: str, out: str, lg_k: int = 12
) -> DataFrame:
    """Per group, an HLL estimate of the distinct non-null values of ``col``.

    ``lg_k = 12`` gives a relative standard error of about 1.6%.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    est = F.hll_sketch_estimate(sketch).cast("long").alias(out)
    if group_cols:
        return df.groupBy(*group_cols).agg(est)
    return df.agg(est)


def approx_quantiles(df: DataFrame, col: str, fractions: Sequence[float], accuracy: int = 10_000):
    """One row per fraction ``q``: ``q`` and an approximate ``size_q`` of ``col``.

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    qs = [float(q) for q in fractions]
    values = F.percentile_approx(F.col(col), qs, accuracy)
    row = df.agg(values.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return row.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("v").cast("long").alias(f"{col}_q")
    )


_SUMMARY = StructType([StructField("key", StringType(), True), StructField("est", LongType(), True)])


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch["key"]
            rows += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from all and keep the
                # positive ones: each such step removes at least (k+1) times
                # the amount it undercounts, so the total error stays n/(k+1).
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(object), "est": counters.values})
        # A row with a null key carries the number of rows the task read.
        total = pd.DataFrame({"key": [None], "est": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(
    df: DataFrame, col: str, phi: float, *, report_fraction: float | None = None, k: int | None = None
) -> DataFrame:
    """Values of ``col`` holding more than ``phi`` of all rows, with estimates.

    With ``k`` counters per task the estimates undercount by at most
    ``N / (k + 1)``. By default ``k`` makes that error ``phi / 20`` of ``N`` and
    values are reported above ``0.75 * phi``: every value above ``phi`` is
    reported, none at or below ``phi / 2``, and every estimate is within
    ``phi / 20`` of ``N``. Null values are not counted.
    """
    k = k or int(20 / phi)
    report = report_fraction if report_fraction is not None else 0.75 * phi
    keys = df.select(F.col(col).cast("string").alias("key")).where(F.col("key").isNotNull())
    partial = keys.mapInPandas(_misra_gries(k), _SUMMARY)
    merged = partial.groupBy("key").agg(F.sum("est").cast("long").alias("est"))
    total = merged.where(F.col("key").isNull()).agg(F.sum("est")).scalar()
    return merged.where(F.col("key").isNotNull() & (F.col("est") > F.lit(report) * total)).select(
        F.col("key").alias(col), "est"
    )


def hash_sample(df: DataFrame, key: Column | str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample keeping each row with probability ``fraction``.

    The decision is a hash of ``(seed, key)``: the same seed and input give
    the same rows on any cluster and after any task retry.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    k = F.col(key) if isinstance(key, str) else key
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(int(seed)), k), F.lit(scale)) / F.lit(float(scale))
    return df.where(u < F.lit(float(fraction)))
