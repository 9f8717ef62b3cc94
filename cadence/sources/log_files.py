"""Raw play-log files: tab-separated text, one play per line.

``read_play_log`` gives the columns of the ``play_lines`` table, so every job
runs unchanged on text logs. Lines are read with ``read.text``, never the CSV
reader: CSV quoting would swallow fields after an unclosed ``"`` and cannot
tell five fields from six with an empty last one.

Large files are split over many tasks, none of which knows how many lines come
before its own. So the lines of each split are counted first; a line's number is
its place in its split plus the lines of the splits before it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.config import qualified
from cadence.operators.numbering import numbered, settled

#: Up to this many splits (some 100 bytes each) are sent to every executor. A larger log is joined by shuffle.
BROADCAST_SPLITS = 1_000_000
#: A line's id is the number of its file times this, plus its number in the file.
LINES_PER_FILE = 1 << 33


def _name_below(spark: SparkSession, path: str) -> Column:
    """The file's path below ``path``, or from the root if ``path`` is a pattern. A single file keeps its own name."""
    # Spark gives paths as URLs, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    whole = F.regexp_replace(whole, "^file:/+", "/")
    root = re.sub("^file:/+", "/", qualified(spark, path))
    inside = F.substring(whole, len(root) + 2, 1 << 30)
    return F.when(whole == root, F.regexp_extract(whole, "[^/]*$", 0)).when(whole.startswith(root + "/"), inside).otherwise(whole)


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the log files under ``path`` as ``line_id, file_name, line_no, line``.

    A line ends at a line feed, a carriage return or both together. ``line_no``
    counts the lines of a file from 1, and ``line_id`` numbers all lines by file
    name, then line, with gaps between files. Neither depends on how files are
    split. If a file changes while it is read, the read fails.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    split = [
        _name_below(spark, path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").alias("_changed"),
    ]
    # Ids rise by one from line to line, so they tell a line's place in its split.
    lines = text.select(*split, F.col("value").alias("line"), F.monotonically_increasing_id().alias("_row"))
    counts = lines.groupBy("file_name", "_start", "_changed").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    counts = settled(counts)
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = counts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    files = numbered(counts.select("file_name").distinct(), "_file", "file_name")
    splits = settled(splits.join(files, "file_name"))
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    found = lines.join(splits, ["file_name", "_start", "_changed"], "left")
    number = F.col("_before") + F.col("_row") - F.col("_first") + 1
    number = F.when(number.isNull(), F.raise_error(F.concat(F.lit("changed while it was read: "), "file_name"))).otherwise(number)
    return found.withColumn("line_no", number.cast("long")).select(
        (F.col("_file") * LINES_PER_FILE + F.col("line_no")).alias("line_id"), "file_name", "line_no", "line"
    )


def write_play_log(lines: DataFrame, path: str) -> str:
    """Write ``lines`` as text files below ``path``, each named by its ``file_name``, in order of their line numbers."""
    spark = lines.sparkSession
    named = lines.select(F.hex("file_name").alias("file"), "line_no", "line_id", "line")
    ordered = named.repartition("file").sortWithinPartitions("file", "line_no", "line_id")
    ordered.select("file", "line").write.mode("errorifexists").partitionBy("file").text(f"{path}/_parts")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = hadoop.Path(f"{path}/_parts")
    fs = parts.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(parts):
        name = folder.getPath().getName()
        if name.startswith("file="):
            aim = hadoop.Path(f"{path}/{bytes.fromhex(name[5:]).decode()}")
            fs.mkdirs(aim.getParent())
            # A file's lines stay in one task, which writes them in one piece.
            (part,) = fs.listStatus(folder.getPath())
            fs.rename(part.getPath(), aim)
    return path
