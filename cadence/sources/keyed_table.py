"""A table with one row per key that is kept current by small changes.

Rows lie in buckets by a hash of their key. A change reads and rewrites only the
buckets whose keys it touches, and a version file (:mod:`cadence.sources.versions`)
then points to the new ones. Each change has a number, and one that is already
part of the table is passed over, so a job may repeat its last change after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.sources.versions import read_version, write_version


class KeyedTable:
    """The table in ``folder``, of rows ``schema`` with a unique ``key``.

    ``buckets`` is fixed by the first change: about as many as the full table
    should have files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.folder, self.schema, self.key, self.buckets = spark, folder.rstrip("/"), schema, key, buckets

    def _load(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{part}" for part in parts])

    def read(self) -> DataFrame:
        """All rows as of the latest change."""
        version = read_version(self.spark, self.folder)
        return self._load(sorted(version["parts"].values()) if version else [])

    def merge(self, changes: DataFrame, number: int, **combine: Column) -> list[int]:
        """Put ``changes`` (one row per key) into the table as change ``number``; return the buckets rewritten.

        A new row takes the place of the one with its key. For columns in
        ``combine``, the given expression decides, in which ``old`` and ``new``
        name the two rows; ``old`` is null for a new key.
        """
        version = read_version(self.spark, self.folder)
        if version and version["change"] >= number:
            return []
        parts, buckets = (version["parts"], version["buckets"]) if version else ({}, self.buckets)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        changes = changes.select(*self.schema.fieldNames()).withColumn("bucket", bucket).persist()
        try:
            touched = sorted(r.bucket for r in changes.select("bucket").distinct().collect())
            if touched:
                old = self._load([parts[str(b)] for b in touched if str(b) in parts]).withColumn("bucket", bucket)
                both = old.select(self.key, F.struct("*").alias("old")).join(
                    changes.select(self.key, F.struct("*").alias("new")), self.key, "full"
                )
                row = F.coalesce("new", "old")
                columns = [
                    F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(combine[c]).alias(c) if c in combine else row[c].alias(c)
                    for c in (*self.schema.fieldNames(), "bucket")
                ]
                name = f"change-{number:012d}-{uuid.uuid4().hex[:8]}"
                rows = both.select(columns).repartition("bucket")
                rows.write.partitionBy("bucket").parquet(f"{self.folder}/{name}")
                parts = parts | {str(b): f"{name}/bucket={b}" for b in touched}
        finally:
            changes.unpersist()
        write_version(self.spark, self.folder, {"change": number, "buckets": buckets, "parts": parts}, version)
        return touched
