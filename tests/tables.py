"""Write small input tables that a test builds, in the layout the jobs read."""

from __future__ import annotations

import os

from cadence import schemas


def write_play_lines(spark, folder: str, files: dict[str, list[str]]) -> str:
    """``files`` maps a log file name to its lines; line ids follow insertion order."""
    rows, line_id = [], 1
    for name, lines in files.items():
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, name, no, line))
            line_id += 1
    df = spark.createDataFrame(rows, schemas.PLAY_LINES)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "play_lines.parquet"))
    return folder


def write_table(spark, folder: str, name: str, rows: list[tuple]) -> str:
    df = spark.createDataFrame(rows, schemas.INPUT_TABLES[name])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def tab(*fields: str) -> str:
    return "\t".join(fields)
