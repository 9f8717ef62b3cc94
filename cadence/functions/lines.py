"""Expressions that read one raw play-log line.

A line is ``user<TAB>time<TAB>artist_id<TAB>artist_name<TAB>track_id<TAB>track_name``.
Fields are positional; nothing is quoted, so a field may hold a lone ``"``.
Lines written on Windows end in one carriage return, which is not part of the
last field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading ``year-month-dayThour:minute:second`` of a log time: a four-digit
#: year, one or two digits for the other parts, and no digit right after the
#: seconds. Group 1 is the prefix; anything after it (``Z``, a fraction, an
#: offset) is ignored.
LOG_TIME_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})(?:\D|$)"


#: The same prefix for the time field (field 1) matched on a whole line, so a
#: filter can test it with one pattern instead of splitting the line first.
LINE_TIME_PATTERN = r"^[^\t]*\t(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})(?!\d)"


def line_text(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(text: Column | str) -> Column:
    """All tab-separated fields, empty ones kept (``split`` with limit -1)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, "\t", -1)


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, or null when the line is shorter."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.get(c, i)


def parse_time_prefix(prefix: Column) -> Column:
    """UTC time of an extracted ``LOG_TIME_PATTERN`` prefix; null for '' or impossible."""
    return F.when(prefix != "", F.concat(prefix, F.lit("Z")).try_cast("timestamp"))


def parse_log_time(raw: Column | str) -> Column:
    """Event time of a log field, read as UTC; null when absent or impossible.

    Only the leading ``LOG_TIME_PATTERN`` counts. Impossible dates and times
    (30 February, month 13, hour 24 or 25, second 60) give null rather than
    rolling over. The prefix is cast with an explicit ``Z`` offset, so the
    result does not depend on the session time zone; Spark's string-to-
    timestamp cast accepts one- or two-digit fields.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return parse_time_prefix(F.regexp_extract(c, LOG_TIME_PATTERN, 1))
