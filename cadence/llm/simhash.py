"""SimHash near-duplicates with covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority of that bit in the XXH64
hashes of its word shingles. To find every pair within ``radius`` bits, each bit
position gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector
``v`` gives one table, keyed by the fingerprint bits whose vector has an odd
product with ``v``. Any ``radius`` positions leave some ``v`` orthogonal to all
their vectors, so in that table two fingerprints that differ there still agree:
no pair is missed, whatever the data.

Equal fingerprints count once. Small buckets are compared by a join; larger ones
are cut into blocks, and each pair of blocks is a task that returns only as many
links as connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read, settled
from cadence.operators.graph import connected_components

SEED = 42
#: Buckets of more fingerprints than this are cut into blocks of that size.
SMALL, BLOCK = 32, 2048
#: Shingles hashed at a time.
CHUNK = 1 << 15


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + CHUNK], ends[i : i + CHUNK])]
        bits = np.unpackbits(np.frombuffer(b"".join(part), np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id, text_key, fingerprint`` of whole texts.

    Words are separated by ASCII white space, and only A-Z is lower-cased. A
    text of fewer than ``width`` words is one shingle; a null or blank text has
    fingerprint 0. ``text_key`` tells rows with one id but different texts apart.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), width) for t in batch.column("text")], pa.int64())
            yield pa.record_batch([*batch.columns[:2], found], ["doc_id", "text_key", "fingerprint"])

    slim = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return slim.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """One signed 64-bit mask per table; every ``radius`` bit positions are left out of at least one."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        bits = sum(1 << i for i in range(64) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def near_pairs(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between values of column ``fingerprint`` at most ``radius`` bits apart.

    ``distinct`` must not repeat a value. Two values within the radius are always
    connected by links, directly or through others.
    """
    tables = F.posexplode(F.array(*[F.lit(m) for m in covering_masks(radius)])).alias("table", "mask")
    rows = distinct.select("fingerprint", tables).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"
    )
    sizes = rows.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = settled(rows.join(sizes, ["table", "key"]))

    small = rows.where(F.col("size") <= SMALL).drop("size")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = small.join(small.withColumnRenamed("fingerprint", "other"), ["table", "key"]).where(
        (F.col("fingerprint") < F.col("other")) & (apart <= radius)
    )

    blocks = F.ceil(F.col("size") / BLOCK)
    large = rows.where(F.col("size") > SMALL).withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks))
    large = large.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    large = large.withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))

    def connect(block: pd.DataFrame) -> pd.DataFrame:
        left, links = block["fingerprint"].to_numpy(), []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                a = reached.pop()
                # Unsigned, as the bits of a negative number would be those of its absolute value.
                near = np.bitwise_count((left ^ a).view(np.uint64)) <= radius
                reached += (found := left[near].tolist())
                links += [(a, b) for b in found]
                left = left[~near]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    forests = large.groupBy("table", "key", "low", "high").applyInPandas(connect, "a long, b long")
    return pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(forests).distinct()


def near_duplicates(documents: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits; null if no reachable row has an id.
    """
    rows = settled(fingerprints(documents, width))
    classes = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_pairs(classes.select("fingerprint"), radius))
    classes = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(firsts, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
