"""DuckDB SQL fragments shared by the reference SQL of the log queries.

They restate the log rules in plain SQL: one trailing carriage return is not
part of the line, ``#`` lines are comments, fields split on every tab, and the
log time is the leading ``yyyy-M-dTH:m:s`` prefix read as UTC.
"""

from __future__ import annotations

#: CTEs ``lines``, ``records`` and ``log_fields`` over view ``play_lines``.
LOG_FIELDS_CTE = r"""
lines AS (
    SELECT line_id, file_name, line_no, line,
           regexp_replace(line, '\r$', '') AS text
    FROM play_lines
),
records AS (
    SELECT line_id, file_name, line_no, text, string_split(text, chr(9)) AS f
    FROM lines
    WHERE NOT starts_with(text, '#')
),
log_fields AS (
    SELECT line_id, file_name, line_no, text, len(f) AS field_count,
           f[1] AS user_id, f[2] AS ts_raw, f[3] AS artist_id, f[4] AS artist_name,
           f[5] AS track_id, CASE WHEN len(f) >= 6 THEN f[6] END AS track_name,
           try_strptime(
               regexp_extract(f[2], '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})(\D|$)', 1),
               '%Y-%m-%dT%H:%M:%S') AS ts
    FROM records
)"""

#: Plus ``listening_plays``: five fields, user and track id non-empty.
LISTENING_PLAYS_CTE = LOG_FIELDS_CTE + r""",
listening_plays AS (
    SELECT * FROM log_fields
    WHERE field_count >= 5 AND user_id <> '' AND track_id <> ''
)"""

#: Plus ``track_plays``: six fields and a non-empty track id.
TRACK_PLAYS_CTE = LOG_FIELDS_CTE + r""",
track_plays AS (
    SELECT * FROM log_fields WHERE field_count >= 6 AND track_id <> ''
)"""

#: Plus ``session_plays``: six fields, user, track id and a readable time.
SESSION_PLAYS_CTE = LOG_FIELDS_CTE + r""",
session_plays AS (
    SELECT * FROM log_fields
    WHERE field_count >= 6 AND user_id <> '' AND track_id <> '' AND ts IS NOT NULL
)"""


def sessions_cte(gap_minutes: int) -> str:
    """CTEs up to ``numbered`` (plays with session_id) and ``sessions``."""
    return SESSION_PLAYS_CTE + f""",
flagged AS (
    SELECT *,
           CASE WHEN lag(ts) OVER w IS NULL
                  OR ts - lag(ts) OVER w > INTERVAL {int(gap_minutes)} MINUTE
                THEN 1 ELSE 0 END AS brk
    FROM session_plays
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, track_id)
),
numbered AS (
    SELECT *,
           CAST(sum(brk) OVER (PARTITION BY user_id ORDER BY ts, track_id) AS BIGINT) AS session_id
    FROM flagged
),
sessions AS (
    SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS stop_ts,
           CAST(count(*) AS BIGINT) AS size,
           list(track_id ORDER BY ts, track_id) AS tracks
    FROM numbered
    GROUP BY user_id, session_id
)"""


#: Sessions with the standard 20-minute gap.
SESSIONS_CTE = sessions_cte(20)
