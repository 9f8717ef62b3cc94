"""Column expressions shared by the operators; all are built-in Spark functions."""

from cadence.functions.lines import (
    LOG_TIME_PATTERN,
    field,
    line_text,
    parse_log_time,
    split_fields,
)

__all__ = ["LOG_TIME_PATTERN", "field", "line_text", "parse_log_time", "split_fields"]
