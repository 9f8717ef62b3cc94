"""Rankings: global top-n and top-k per group, with total orders.

Ties are never left to chance: every ranking ends its order with a unique key,
so the same input gives the same ranks on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _check_n(n: int) -> None:
    if not isinstance(n, int) or isinstance(n, bool):
        raise TypeError(f"n must be an int, got {n!r}")
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")


def rank_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n in a leading column.

    The limit comes first, so Spark plans a ``TakeOrderedAndProject``: each
    partition keeps its own n best rows and only those meet in one task.
    Ties are cut at ``n``; ``n = 0`` gives no rows.
    """
    _check_n(n)
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank_col: str = "rank",
    salt_cols: Sequence[str] | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    With ``salt_cols`` (a key unique within the group) the ranking runs in two
    stages: first within ``(group, hash(salt) % salt_buckets)``, then over the
    at most ``salt_buckets * k`` survivors of each group. The result is exact,
    and a group holding a large share of the rows is spread over many tasks.
    """
    _check_n(k)
    rank = F.row_number()
    cols = list(df.columns)
    if salt_cols:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
        staged = df.withColumn("_salt", salt)
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = staged.withColumn("_r", rank.over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    out = df.withColumn(rank_col, rank.over(w).cast("long")).where(F.col(rank_col) <= k)
    lead = [c for c in group_cols]
    return out.select(*lead, rank_col, *[c for c in cols if c not in lead])
