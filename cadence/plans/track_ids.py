"""One id for each song: merge the catalog's duplicate entries, in catalog and log.

A song that the catalog lists several times splits its plays over several ids, so
charts rank it too low. The job keeps the id that the log uses most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import output_root, table_path, use_utc
from cadence.functions.lines import field, line_text, split_fields
from cadence.operators.numbering import settled
from cadence.plans.log_sql import LOG_FIELDS_CTE
from cadence.sources import tables
from cadence.sources.results import write_result
from cadence.sources.versions import read_version, write_version

#: Place of the track id in a log line.
TRACK_FIELD = 4
#: Up to this many replaced ids are sent to every executor; more are joined by shuffle.
BROADCAST_IDS = 2_000_000


def _with_track_id(lines: DataFrame) -> DataFrame:
    """Log lines with ``fields`` and their ``track_id``, null for comments and short lines."""
    text = line_text("line")
    split = lines.withColumn("fields", split_fields(text))
    return split.withColumn("track_id", F.when(~text.startswith("#"), field("fields", TRACK_FIELD)))


def duplicate_tracks(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """``track_id, kept_id, lines``: ids of songs that have several, the one to use instead, and log lines with the old id.

    Entries are one song if artist and title are equal but for case and outer
    spaces. Entries without an id, artist or title are left alone. The id on most
    lines stays, the smallest of equally frequent ones.
    """
    song = [F.lower(F.trim(c)).alias(c) for c in ("artist_name", "track_name")]
    entries = catalog.select("track_id", *song).where("track_id != '' and artist_name != '' and track_name != ''").distinct()
    several = entries.groupBy("artist_name", "track_name").count().where("count > 1").drop("count")
    entries = entries.join(several, ["artist_name", "track_name"])
    plays = _with_track_id(lines).groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    counted = entries.join(plays, "track_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    kept = counted.groupBy("artist_name", "track_name").agg(F.min(F.struct(-F.col("lines"), "track_id")).alias("kept"))
    merged = counted.join(kept, ["artist_name", "track_name"]).select("track_id", F.col("kept.track_id").alias("kept_id"), "lines")
    return merged.where("track_id != kept_id")


def track_id_merge_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write log and catalog anew with one id for each song; return the ids that were replaced.

    Both tables lie in one folder below ``target``, named by its latest version
    file, so they come into force together.
    """
    use_utc(spark)
    target = (target or f"{output_root(spark)}/track_ids/{uuid.uuid4().hex[:12]}").rstrip("/")
    before, folder = read_version(spark, target), f"tables-{uuid.uuid4().hex[:12]}"
    lines, catalog = tables.play_lines(spark, tables_dir), tables.tracks(spark, tables_dir)
    replaced = settled(duplicate_tracks(catalog, lines))
    new_ids = replaced.select("track_id", "kept_id")
    new_ids = F.broadcast(new_ids) if new_ids.count() <= BROADCAST_IDS else new_ids
    found = _with_track_id(lines).join(new_ids, "track_id", "left")
    fields = F.transform("fields", lambda text, at: F.when(at == TRACK_FIELD, F.col("kept_id")).otherwise(text))
    corrected = F.concat(F.array_join(fields, "\t"), F.when(F.col("line").endswith("\r"), "\r").otherwise(""))
    found = found.withColumn("line", F.when(F.col("kept_id").isNull(), F.col("line")).otherwise(corrected))
    write_result(found.select(lines.columns), table_path(f"{target}/{folder}", "play_lines"))
    write_result(catalog.join(new_ids, "track_id", "left_anti").select(catalog.columns), table_path(f"{target}/{folder}", "tracks"))
    write_version(spark, target, {"tables": folder}, before)
    return replaced


TRACK_ID_MERGE_JOB_SQL = (
    "WITH "
    + LOG_FIELDS_CTE
    + """,
entries AS (SELECT DISTINCT track_id, lower(trim(artist_name)) AS artist, lower(trim(track_name)) AS title FROM tracks
            WHERE track_id <> '' AND trim(artist_name) <> '' AND trim(track_name) <> ''),
plays AS (SELECT track_id, count(*) AS lines FROM log_fields WHERE field_count >= 5 GROUP BY 1),
counted AS (SELECT e.*, coalesce(lines, 0) AS lines FROM entries e LEFT JOIN plays USING (track_id)),
kept AS (SELECT *, first_value(track_id) OVER (PARTITION BY artist, title ORDER BY lines DESC, track_id) AS kept_id FROM counted)
SELECT track_id, kept_id, lines FROM kept WHERE track_id <> kept_id"""
)
