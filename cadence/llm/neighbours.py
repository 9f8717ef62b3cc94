"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are filed by direction alone, so how likely a neighbour is found depends
on its angle to the query and not on how long other vectors are. Each table
applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) and files a vector under its nearest signed axis; a query looks into
the buckets of its nearest few axes. Candidates are compared by their exact inner
product, in blocks of bounded size, in double precision.

Equal vectors are searched once. Only as many of their ids as a result can hold
are kept, the smallest first, which is also how ties are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import read, settled

#: Queries, and candidates, compared by one task at a time.
BLOCK = 4096


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of the rows of ``x``, whose width is a power of two."""
    rng, n = np.random.default_rng(seed), x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], n)
        half = 1
        while half < n:
            x = x.reshape(-1, n // (2 * half), 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
            half *= 2
        x = x.reshape(-1, n) / np.sqrt(n)
    return x


def _file(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """``key, vector, bucket``: the ``probes`` nearest signed axes of each vector in each table."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(float)
            wide = np.zeros((len(x), 1 << x.shape[1].bit_length()))
            wide[:, : x.shape[1]] = x
            for table in range(tables):
                y = rotate(wide, table)
                count = min(probes, y.shape[1])
                axes = np.argpartition(-np.abs(y), count - 1, axis=1)[:, :count]
                negative = np.take_along_axis(y, axes, axis=1) < 0
                buckets = (table * y.shape[1] + axes) * 2 + negative
                rows = pa.array(np.repeat(np.arange(len(x)), count))
                columns = [batch.column("key").take(rows), batch.column("vector").take(rows)]
                yield pa.record_batch([*columns, pa.array(buckets.ravel())], ["key", "vector", "bucket"])

    return vectors.select("key", "vector").mapInArrow(hashed, "key long, vector array<double>, bucket long")


def _blocked(queries: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``bucket, part, block``: each query meets each candidate of its bucket in one such group.

    ``part`` numbers the blocks of queries and ``block`` those of candidates, so
    no group holds much more than ``BLOCK`` rows of either side.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    # One row per bucket: their count is set by the tables and the width, not by the data.
    sizes = F.broadcast(settled(blocks(queries, "parts").join(blocks(candidates, "blocks"), "bucket")))
    own, every = F.pmod(F.xxhash64("key"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    candidates = candidates.join(sizes, "bucket").withColumn("block", own).withColumn("part", every)
    own, every = F.pmod(F.xxhash64("key"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = queries.join(sizes, "bucket").withColumn("part", own).withColumn("block", every)
    return queries, candidates


def _compare(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``key, other, score``: the best ``k`` candidates of each query in each block of its buckets."""
    queries, candidates = _blocked(queries, candidates)

    def best(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"key": [], "other": [], "score": []})]
        if len(asked) and len(stored):
            stored = stored.sort_values("first_id")
            keys, x = stored["key"].to_numpy(), np.stack(stored["vector"].to_numpy())
            for start in range(0, len(asked), 512):
                part = asked.iloc[start : start + 512]
                scores = np.stack(part["vector"].to_numpy()) @ x.T
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(scores, top, axis=1).ravel()
                asks = np.repeat(part["key"].to_numpy(), top.shape[1])
                found.append(pd.DataFrame({"key": asks, "other": keys[top.ravel()], "score": score}))
        return pd.concat(found[1:] or found)

    by = ["bucket", "part", "block"]
    # New names for the same columns, as both sides may come from one table.
    queries = queries.select("key", "vector", *by).toDF("key", "vector", *by)
    pairs = queries.groupBy(*by).cogroup(
        candidates.select("key", "vector", "first_id", *by).groupBy(*by)
    )
    return pairs.applyInPandas(best, "key long, other long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 16, probes: int = 16) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row, the ``k`` largest inner products found.

    ``vectors`` has ``vec_id`` and ``embedding``. A query's own id is not its
    neighbour; ties go to the smaller id. Rows without an id, and vectors that
    are null, zero, of another width than most, or hold a null or non-finite
    number, take no part. A row that repeats an id and vector counts once.
    """
    x = F.col("embedding").cast("array<double>")
    size = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), x.alias("vector"), size.alias("size"), is_query.alias("asks")
    )
    rows = rows.where("size > 0 and size < double('infinity')")
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    rows = rows.where(F.size("vector") == (common["width"] if common else 0)).withColumn("key", F.xxhash64("vector"))
    rows = settled(rows.select("vec_id", "key", "vector", "asks"))

    order = Window.partitionBy("key").orderBy("vec_id")
    members = rows.select("key", "vec_id").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    members = settled(members)
    firsts = members.where("nth = 1").select("key", F.col("vec_id").alias("first_id"))
    one = rows.join(firsts.withColumnRenamed("first_id", "vec_id"), ["key", "vec_id"]).dropDuplicates(["key"])
    stored = settled(one.select("key", "vector", F.col("vec_id").alias("first_id")))
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "key").distinct()
    asked = settled(stored.join(asking.select("key").distinct(), "key", "left_semi"))

    filed = _file(stored, tables, 1).join(firsts, "key")
    found = _compare(_file(asked, tables, probes), filed, k + 1)
    found = settled(found.groupBy("key", "other").agg(F.max("score").alias("score")))
    # In a small or lopsided table a query's buckets may hold too little: it is compared with all rows, in blocks.
    few = asked.join(found.groupBy("key").count().where(F.col("count") > k).select("key"), "key", "left_anti")
    if stored.count() > 0 and not few.isEmpty():
        everywhere = _compare(few.withColumn("bucket", F.lit(0)), stored.withColumn("bucket", F.lit(0)), k + 1)
        found = found.join(few.select("key"), "key", "left_anti").union(everywhere)
    # The best k + 1 of each distinct query, then its neighbours' ids, then those of every row that asks.
    firsts = firsts.withColumnRenamed("key", "other")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "first_id")
    found = found.join(firsts, "other").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    ids = members.select(F.col("key").alias("other"), "vec_id")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    found = found.select("key", "other", "score").join(ids, "other")
    found = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = asking.join(found.select("key", "vec_id", "score"), "key").where("query_id != vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
