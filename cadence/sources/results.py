"""Persisting result sets and reading them back.

Results are Parquet folders. Writing to an existing folder is an error unless
the caller asks to replace it, so a rerun never mixes two runs' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_result(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path``; by default fail if it exists."""
    df.write.mode(mode).parquet(path)
    return path


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored result with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)
