"""Erasing listeners: remove everything stored about people who ask for it.

The tables are written anew without their rows, side by side in one folder that
other jobs can read as their tables folder. A single version file then puts all
of them in force together; until then, and after a run that stopped halfway,
:func:`tables_in_force` still names the tables from before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import output_root, table_path
from cadence.functions.lines import line_text
from cadence.sources.results import read_result, write_result
from cadence.sources.versions import read_version, write_version


def _log_owners() -> list[Column]:
    """Whom a log line belongs to: its first field, and what that says if the line was commented out."""
    text = F.col("line")
    first = F.when(text.contains("\t"), F.substring_index(text, "\t", 1)).otherwise(line_text(text))
    return [first, F.regexp_replace(first, "^[ #]+", "")]


#: For each table, the listener ids that its rows belong to.
OWNERS = {
    "play_lines": _log_owners,
    "scrobble_events": lambda: [F.col("user_id")],
    "listeners": lambda: [F.col("user_id")],
    "session_store": lambda: [F.col("user")],
}

RECEIPT = "user_id string, table_name string, removed long"


def tables_in_force(spark: SparkSession, tables_dir: str, target: str) -> str:
    """The tables folder after all erasures published in ``target``; ``tables_dir`` before the first one."""
    version = read_version(spark, target)
    return f"{target.rstrip('/')}/{version['tables']}" if version else tables_dir


def erase_listeners(spark: SparkSession, tables_dir: str, user_ids: Iterable[str], target: str | None = None) -> DataFrame:
    """Write all tables without the rows of ``user_ids``; return how many were removed, per id and table.

    Ids are compared exactly. In the log, lines that were commented out with
    ``#`` go as well. A row of two of the ids counts for both. All other rows and
    all columns stay as they are. The receipt has a row for every id and table
    and is kept with the new tables.
    """
    target = (target or f"{output_root(spark)}/erasures/{uuid.uuid4().hex[:12]}").rstrip("/")
    before = read_version(spark, target)
    folder = f"tables-{uuid.uuid4().hex[:12]}"
    wanted = sorted(set(user_ids))
    # The ids come from the caller's memory, so they fit into that of a task.
    ids = F.broadcast(spark.createDataFrame([(i,) for i in wanted], "user_id string"))
    counts = []
    for name, owners in OWNERS.items():
        # Without a declared schema, so that columns added later are kept too.
        rows = spark.read.parquet(table_path(tables_dir, name))
        owned = rows.select(F.explode(F.array_distinct(F.array(*owners()))).alias("user_id")).join(ids, "user_id")
        counts.append(owned.groupBy("user_id", F.lit(name).alias("table_name")).agg(F.count(F.lit(1)).alias("removed")))
        kept = rows
        for owner in owners():
            kept = kept.withColumn("_owner", owner).join(ids.withColumnRenamed("user_id", "_owner"), "_owner", "left_anti")
            kept = kept.drop("_owner")
        write_result(kept.select(rows.columns), table_path(f"{target}/{folder}", name))
    all_rows = spark.createDataFrame([(i, name) for i in wanted for name in OWNERS], "user_id string, table_name string")
    found = all_rows.join(reduce(DataFrame.union, counts), ["user_id", "table_name"], "left")
    receipt = f"{target}/{folder}/erasure_receipt.parquet"
    write_result(found.select("user_id", "table_name", F.coalesce("removed", F.lit(0)).alias("removed")), receipt)
    write_version(spark, target, {"tables": folder}, before)
    return read_result(spark, receipt, RECEIPT)
