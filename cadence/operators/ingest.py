"""From raw log lines to typed plays.

Each question about the log has its own notion of a usable line, so ingest
applies no filter beyond splitting; the ``*_plays`` functions below apply the
rules of one question each:

* ``listening_plays``  user and track known (distinct tracks, listeners)
* ``track_plays``      six fields and a track id (play charts)
* ``session_plays``    six fields, user, track and a readable time (sessions)

All of them are narrow projections and filters, so they fuse into the scan's
whole-stage code and let Spark prune the columns nobody reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.lines import (
    LINE_TIME_PATTERN,
    field,
    line_text,
    parse_log_time,
    parse_time_prefix,
    split_fields,
)

#: Reasons a line cannot serve as a session play, in the order they are tested.
REJECT_REASONS = ("comment", "empty", "fields", "no_user", "no_track", "bad_time")

#: Positional names of the six log fields.
LOG_FIELDS = ("user_id", "ts_raw", "artist_id", "artist_name", "track_id", "track_name")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without one trailing CR), ``fields`` and ``field_count``."""
    return (
        lines.withColumn("text", line_text("line"))
        .withColumn("fields", split_fields("text"))
        .withColumn("field_count", F.size("fields"))
    )


def is_comment(text: Column | str = "text") -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return c.startswith("#")


def drop_comments(lines: DataFrame) -> DataFrame:
    """Lines whose first character is not ``#`` (a leading space does not count)."""
    return lines.where(~is_comment("text"))


def with_log_fields(split: DataFrame) -> DataFrame:
    """Name the six positional fields; a missing field is null."""
    return split.select(
        "*", *[field("fields", i).alias(name) for i, name in enumerate(LOG_FIELDS)]
    )


def with_event_time(plays: DataFrame) -> DataFrame:
    """Add ``ts``, the UTC event time parsed from ``ts_raw`` (null when unreadable)."""
    return plays.withColumn("ts", parse_log_time("ts_raw"))


def require_fields(plays: DataFrame, *cols: str) -> DataFrame:
    """Keep rows whose listed string fields are non-empty (null also fails)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return plays.where(cond)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its text, fields, field count and named fields."""
    return with_log_fields(split_lines(lines))


# A play rule is one anchored pattern on the line text, so the pushed-down
# filter reads every line once; fields are split afterwards, only for the lines
# kept. Field k (0-based) is preceded by exactly k tabs.

FIELD_INDEX = {name: i for i, name in enumerate(LOG_FIELDS)}


def play_line_pattern(min_fields: int, required: tuple[str, ...] = ()) -> str:
    """Pattern of a non-comment line with ``min_fields`` fields, ``required`` non-empty."""
    idx = {FIELD_INDEX[c] for c in required}
    if any(i >= min_fields for i in idx):
        raise ValueError("a required field must lie within min_fields")
    parts = [r"[^\t]+" if i in idx else r"[^\t]*" for i in range(min_fields)]
    return "^(?!#)" + r"\t".join(parts)


def plays_with(lines: DataFrame, min_fields: int, *required: str) -> DataFrame:
    """Non-comment lines with ``min_fields`` or more fields and ``required`` fields set.

    Columns: the input's, plus ``text``, ``fields``, ``field_count`` and the
    named log fields (``track_name`` is null on five-field lines).
    """
    pattern = play_line_pattern(min_fields, tuple(required))
    kept = lines.withColumn("text", line_text("line")).where(F.col("text").rlike(pattern))
    return with_log_fields(
        kept.withColumn("fields", split_fields("text")).withColumn("field_count", F.size("fields"))
    )


def log_records(lines: DataFrame, min_fields: int) -> DataFrame:
    """Non-comment lines with at least ``min_fields`` fields, fields named."""
    return plays_with(lines, min_fields)


def listening_plays(lines: DataFrame) -> DataFrame:
    """Plays with a known user and track id: five or more fields, both non-empty."""
    return plays_with(lines, 5, "user_id", "track_id")


def track_plays(lines: DataFrame) -> DataFrame:
    """Plays that count for a track: six or more fields and a non-empty track id."""
    return plays_with(lines, 6, "track_id")


def full_plays(lines: DataFrame) -> DataFrame:
    """Six-field plays with user and track id, whatever their time says."""
    return plays_with(lines, 6, "user_id", "track_id")


def session_plays(lines: DataFrame) -> DataFrame:
    """Plays usable for sessions: six fields, user, track and a readable UTC time."""
    text = line_text("line")
    readable = parse_time_prefix(F.regexp_extract(text, LINE_TIME_PATTERN, 1)).isNotNull()
    kept = lines.where(text.rlike(play_line_pattern(6, ("user_id", "track_id"))) & readable)
    return with_event_time(full_plays(kept))


def line_outcome() -> Column:
    """First reason a split line cannot be a session play, or ``'valid'``.

    Needs the columns of :func:`parsed_lines`.
    """
    ts = parse_log_time("ts_raw")
    return (
        F.when(is_comment("text"), "comment")
        .when(F.col("text") == "", "empty")
        .when(F.col("field_count") < 6, "fields")
        .when(F.col("user_id") == "", "no_user")
        .when(F.col("track_id") == "", "no_track")
        .when(ts.isNull(), "bad_time")
        .otherwise("valid")
    )


def ingest_outcome() -> Column:
    """Whether a split line becomes a typed play (``None``) or is quarantined."""
    return (
        F.when(is_comment("text"), "comment")
        .when(F.col("text") == "", "empty")
        .when(F.col("field_count") < 5, "fields")
    )


def typed_plays(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed plays table: one row per line with at least five fields. Columns in ``keep`` are carried along."""
    return parsed.select(
        "line_id",
        "user_id",
        "ts_raw",
        parse_log_time("ts_raw").alias("ts"),
        "artist_id",
        "artist_name",
        "track_id",
        "track_name",
        F.col("field_count").cast("int").alias("field_count"),
        *keep,
    )


def ingest(lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed plays, quarantined lines with a reason).

    Every input line lands in exactly one of the two outputs. Both carry along the columns in ``keep``.
    """
    p = parsed_lines(lines).withColumn("_reject", ingest_outcome())
    plays = typed_plays(p.where(F.col("_reject").isNull()), keep)
    quarantine = p.where(F.col("_reject").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", F.col("_reject").alias("reason"), *keep
    )
    return plays, quarantine
