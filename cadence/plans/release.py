"""Releasing the log as a dataset that can be shared: numbers instead of listener ids.

Listeners are numbered in the order of a hash of their id and a secret, so the
numbers are the same for the same log and secret, and say nothing about the ids
to those who lack the secret. The list that links both is written apart from the
released files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import new_run_dir, use_utc
from cadence.operators import ingest as ing
from cadence.operators.numbering import numbered
from cadence.sources import tables
from cadence.sources.results import write_result

#: Up to this many listeners are sent to every executor; more are joined by shuffle.
BROADCAST_LISTENERS = 2_000_000
FIELDS = ("user", "time", "artist_id", "artist_name", "track_id", "track_name")


def listener_numbers(user_ids: DataFrame, secret: str) -> DataFrame:
    """``user_id, user`` for each distinct ``user_id``: ``user_`` and a number from 1 on, of six digits or more."""
    # Hashed twice, so that longer ids with a known beginning tell nothing either.
    keyed = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), "user_id"), 256)), 256)
    places = numbered(user_ids.select("user_id").distinct().withColumn("keyed", keyed), "place", "keyed", "user_id")
    number = (F.col("place") + 1).cast("string")
    padded = F.when(F.length(number) < 6, F.lpad(number, 6, "0")).otherwise(number)
    return places.select("user_id", F.concat(F.lit("user_"), padded).alias("user"))


def dataset_release_job(spark: SparkSession, tables_dir: str, secret: str, out_dir: str | None = None) -> DataFrame:
    """Write the plays usable for sessions, and their listeners' profiles, without listener ids; return the plays.

    ``released/plays`` holds tab-separated lines in the log's order of fields,
    which the library reads like any log, and ``released/listeners`` the profiles.
    ``private/listener_numbers`` links ids and numbers and must not be shared. Line
    breaks within a field become spaces.
    """
    if not secret:
        raise ValueError("without a secret, the numbers would follow from the listener ids")
    use_utc(spark)
    out = (out_dir or new_run_dir(spark, "dataset_release_job")).rstrip("/")
    plays = ing.session_plays(tables.play_lines(spark, tables_dir))
    write_result(listener_numbers(plays, secret), f"{out}/private/listener_numbers")
    numbers = spark.read.parquet(f"{out}/private/listener_numbers")
    numbers = F.broadcast(numbers) if numbers.count() <= BROADCAST_LISTENERS else numbers
    time = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time")
    released = plays.join(numbers, "user_id").select("user", time, *[F.translate(c, "\r\n", "  ").alias(c) for c in FIELDS[2:]])
    released.select(F.concat_ws("\t", *FIELDS)).write.mode("errorifexists").text(f"{out}/released/plays")
    profiles = tables.listeners(spark, tables_dir).join(numbers, "user_id")
    write_result(profiles.select("user", "gender", "age", "country", "registered_at"), f"{out}/released/listeners")
    fields = F.split("value", "\t", -1)
    lines = spark.read.option("lineSep", "\n").text(f"{out}/released/plays")
    return lines.select(*[fields[i].alias(name) for i, name in enumerate(FIELDS)])
