"""Scans of the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.config import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(tables_dir, name))


def play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_lines")


def scrobble_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scrobble_events")


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listeners")


def session_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_store")
