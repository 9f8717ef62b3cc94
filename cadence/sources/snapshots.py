"""Versioned snapshots: replace a published table without deleting anything.

Each publish writes a new folder ``<target>/v=<version>``; the current
snapshot is the greatest version whose write completed (Spark's job commit
leaves a ``_SUCCESS`` marker last). Readers therefore switch to a new
snapshot atomically, a failed publish is simply ignored, and older snapshots
stay for rollback until an operator's retention job removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_version(order: int | None = None) -> str:
    """A version name that sorts after earlier ones: ``order`` or the clock."""
    key = order if order is not None else time.time_ns() // 1000
    return f"{PREFIX}{key:020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame, target: str, format: str = "parquet", order: int | None = None, **options
) -> str:
    """Write ``df`` as a new snapshot of ``target``; return its folder."""
    folder = f"{target.rstrip('/')}/{new_version(order)}"
    df.write.mode("errorifexists").format(format).options(**options).save(folder)
    return folder


def publish_snapshot(spark: SparkSession, df: DataFrame, target: str, format: str = "parquet", **options) -> str:
    """Replace what any reader of the folder ``target`` sees by ``df``; return the new snapshot's folder.

    The rows are first written to a folder whose name starts with ``_``, which
    Spark and most loaders pass over. Then the snapshots published before get such
    a name, and the new one loses it. So a failed write changes nothing, and no
    reader ever finds two snapshots. If a run stops between those renames,
    :func:`restore_snapshot` finishes its work, as the next run does first.
    """
    restore_snapshot(spark, target)
    version = new_version()
    fs, parent = _fs(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hidden = path(parent, "_next-" + version[len(PREFIX) :])
    df.write.mode("errorifexists").format(format).options(**options).save(hidden.toString())
    moves = [
        (path(parent, name), path(parent, "_old-" + name[len(PREFIX) :]))
        for name in (s.getPath().getName() for s in fs.listStatus(parent))
        if name.startswith(PREFIX)
    ]
    for source, aim in [*moves, (hidden, path(parent, version))]:
        if not fs.rename(source, aim):
            raise OSError(f"could not rename {source.toString()} to {aim.toString()}")
    return f"{target.rstrip('/')}/{version}"


def restore_snapshot(spark: SparkSession, target: str) -> str | None:
    """Show plain readers of ``target`` a snapshot again if a run stopped just before that.

    The old snapshots are hidden only once the new one is complete, so the latest
    complete one among those hidden is the one to show. Returns its folder, or
    None if there was nothing to do.
    """
    fs, parent = _fs(spark, target)
    if not fs.exists(parent):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(parent)]
    hidden = [n for n in names if n.startswith(("_next-", "_old-")) and fs.exists(path(parent, n + "/_SUCCESS"))]
    if not hidden or any(n.startswith(PREFIX) for n in names):
        return None
    latest = max(hidden, key=lambda n: n.split("-", 1)[1])
    version = PREFIX + latest.split("-", 1)[1]
    if not fs.rename(path(parent, latest), path(parent, version)):
        raise OSError(f"could not restore {latest} in {target}")
    return f"{target.rstrip('/')}/{version}"


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest complete snapshot of ``target``, or None."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, name + "/_SUCCESS")):
            return f"{target.rstrip('/')}/{name}"
    return None


def read_snapshot(spark: SparkSession, target: str, schema: StructType, format: str = "parquet"):
    """The current snapshot of ``target`` (empty with ``schema`` if none)."""
    folder = current_snapshot(spark, target)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(format).load(folder)
