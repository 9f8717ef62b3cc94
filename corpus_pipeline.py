"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns what it keeps, in the columns of ``docs``; only the last one returns
packed pieces instead. ``run`` writes each stage's result to the shared folder,
so the next one starts from a table and a lost executor costs no earlier stage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import new_run_dir
from cadence.llm import decontamination, language_id, line_dedup, packing, simhash
from cadence.llm.common import read


def _resized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, set to the length of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a single letter go.

    If no document is labelled, one language stands for all, so letters still decide.
    """
    model = language_id.train(docs)
    if not model.languages:
        model = language_id.LanguageModel(["any"], np.zeros((2, 1), np.float32), np.zeros(1))
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines seen before; those that have no other line go."""
    found = line_dedup.drop_repeated_lines(docs)
    return _resized(found.where("found.removed = 0 or found.removed < found.lines").select("row.*"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    groups = simhash.near_duplicates(docs)
    # A group without any id is told by its fingerprint.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    chosen = groups.groupBy(group.alias("group")).agg(first.alias("first")).select("first.doc_id", "first.text_key")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key", F.lit(True).alias("repeated"))
    chosen = chosen.alias("c").join(
        repeated.alias("r"), F.expr("c.doc_id <=> r.doc_id and c.text_key = r.text_key"), "left"
    ).select("c.*", F.col("r.repeated").isNotNull().alias("repeated"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    kept = rows.join(chosen, F.expr("row.doc_id <=> doc_id and key = text_key")).select("row", "key", "repeated")
    # Only rows that are there several times need to be told apart.
    once = kept.where("not repeated").select("row")
    several = kept.where("repeated").groupBy("row.doc_id", "key").agg(F.first("row").alias("row")).select("row")
    return once.union(several).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.benchmark_passages(docs, read(spark, tables_dir, "benchmark"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    return rows.join(found.select("text_key").distinct(), "text_key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs, folder = read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
