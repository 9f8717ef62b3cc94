"""Session-level settings shared by every job.

Jobs never invent storage locations of their own on a cluster: durable
intermediate data (checkpoints, written tables that cut lineage, streaming
state) goes under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private folder, which is
what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Optional setting naming where jobs write their result tables by default.
OUTPUT_DIR_CONF = "spark.cadence.outputDir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every log time is read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this application.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a private folder is created and registered; on
    a cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) "
            "before cadence jobs run on a cluster"
        )
    return sc.getCheckpointDir()


def state_root(spark: SparkSession) -> str:
    """Where jobs keep what they must find again after the application restarts.

    Spark gives each application its own subfolder for checkpoints, so this is
    the folder that ``spark.checkpoint.dir`` names itself.
    """
    own = checkpoint_root(spark)
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir") or own).rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from whatever folder a job starts."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(hadoop).makeQualified(folder).toString().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default parent folder of result tables written by jobs."""
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return state_root(spark) + "/cadence-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below :func:`output_root`."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def store_dir(spark: SparkSession, name: str) -> str:
    """Stable location of a published store snapshot, replaced on publish."""
    return f"{output_root(spark)}/store/{name}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
