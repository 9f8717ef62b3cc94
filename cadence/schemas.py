"""Explicit schemas of every table the jobs read or write.

Inputs are never schema-inferred: a scan states the columns it expects, so a
changed upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ---- input tables ---------------------------------------------------------

PLAY_LINES = _s(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

SCROBBLE_EVENTS = _s(
    ("event_id", StringType()),
    ("user_id", StringType()),
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("artist_id", StringType()),
    ("artist_name", StringType()),
    ("played_at", TimestampType()),
    ("received_at", TimestampType()),
    ("ms_played", IntegerType()),
    ("client", StringType()),
    ("context", _s(("kind", StringType()), ("ref", StringType()))),
)

TRACKS = _s(
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("artist_id", StringType()),
    ("artist_name", StringType()),
    ("duration_ms", IntegerType()),
    ("genres", ArrayType(StringType())),
    ("added_at", TimestampType()),
)

LISTENERS = _s(
    ("user_id", StringType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("country", StringType()),
    ("registered_at", TimestampType()),
)

SESSION_STORE = _s(
    ("doc_key", StringType()),
    ("user", StringType()),
    ("id", LongType()),
    ("start", LongType()),
    ("stop", LongType()),
    ("count", LongType()),
    ("tracks", ArrayType(StringType())),
    ("indexed_at", TimestampType()),
)

INPUT_TABLES = {
    "play_lines": PLAY_LINES,
    "scrobble_events": SCROBBLE_EVENTS,
    "tracks": TRACKS,
    "listeners": LISTENERS,
    "session_store": SESSION_STORE,
}

# ---- tables the jobs produce ----------------------------------------------

PLAYS = _s(
    ("line_id", LongType()),
    ("user_id", StringType()),
    ("ts_raw", StringType()),
    ("ts", TimestampType()),
    ("artist_id", StringType()),
    ("artist_name", StringType()),
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("field_count", IntegerType()),
)

#: Plays that keep the log file and line they came from.
FILE_PLAYS = StructType(_s(("file_name", StringType()), ("line_no", LongType())).fields + PLAYS.fields[1:])

QUARANTINE = _s(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)

USER_TRACKS = _s(("user_id", StringType()), ("distinct_tracks", LongType()))

TRACK_COUNTS = _s(
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("artist_name", StringType()),
    ("play_count", LongType()),
)

TOP_TRACKS = StructType([StructField("rank", LongType(), True)] + TRACK_COUNTS.fields)

SESSIONS = _s(
    ("user_id", StringType()),
    ("session_id", LongType()),
    ("start_ts", TimestampType()),
    ("stop_ts", TimestampType()),
    ("size", LongType()),
    ("tracks", ArrayType(StringType())),
)

TOP_SESSIONS = StructType([StructField("rank", LongType(), True)] + SESSIONS.fields)

SESSION_DOCS = _s(
    ("id", LongType()),
    ("start", LongType()),
    ("stop", LongType()),
    ("tracks", ArrayType(StringType())),
    ("count", LongType()),
    ("user", StringType()),
)

DATE = DateType()
