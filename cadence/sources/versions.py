"""Version files: one small file says which data folders make up a table, or several tables.

Data is written to new folders first and counts only once a version names it. A
version appears by a rename, so readers see all of a change or none of it, and a
run that stops halfway leaves the version before in force.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def read_version(spark: SparkSession, folder: str) -> dict | None:
    """The latest version below ``folder``, or None if there is none yet. ``number`` counts versions from 1."""
    jvm, fs, path = _hadoop(spark, f"{folder}/_versions")
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json")]
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path, max(names)))
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_version(spark: SparkSession, folder: str, content: dict, after: dict | None) -> dict:
    """Put ``content`` in force as the version that follows ``after``; fail if another one came first."""
    jvm, fs, path = _hadoop(spark, f"{folder}/_versions")
    version = {**content, "number": (after or {}).get("number", 0) + 1}
    fs.mkdirs(path)
    draft = jvm.org.apache.hadoop.fs.Path(path, f"_draft-{uuid.uuid4().hex}")
    final = jvm.org.apache.hadoop.fs.Path(path, f"{version['number']:012d}.json")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(version).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another run published version {version['number']} of {folder} first")
    return version
