"""Raw text logs give the same results as the stored line table, however they are split."""

from __future__ import annotations

import os
import random
import re

import pytest

from cadence import schemas
from cadence.operators import ingest as ing
from cadence.operators.sessions import sessionize
from cadence.plans import log_jobs
from cadence.sources import log_files, tables
from tests.conftest import data_dir


def test_text_round_trip(spark, scratch):
    d = os.path.join(data_dir(), "sf0.001")
    stored = tables.play_lines(spark, d)
    log_files.write_play_log(stored, scratch + "/logs")
    text = log_files.read_play_log(spark, scratch + "/logs")
    assert text.count() == stored.count()

    def sessions(lines):
        s = sessionize(ing.session_plays(lines))
        return sorted(tuple(r) for r in s.select("user_id", "start_ts", "size", "tracks").collect())

    assert sessions(text) == sessions(stored)
    places = [{(r.file_name, r.line_no) for r in lines.select("file_name", "line_no").collect()} for lines in (text, stored)]
    assert places[0] == places[1]


#: Made-up log files with every kind of line end, empty lines and an unfinished last line.
FILES = {
    "2022/03/a b+c%20é.tsv": "one\ntwo\r\nthree\rfour\r\r\n\n\r\nlast",
    "2022/03/b.tsv": "\r\n" * 40 + "x\r" * 40 + "\n",
    "long.tsv": "".join(random.Random(7).choices(["a", "ü", "\n", "\r", "\r\n", "word\t"], k=5000)),
    "one.tsv": "no end",
}


@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 20])
def test_lines_are_numbered_however_files_are_split(spark, scratch, split_bytes):
    want = []
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as out:
            out.write(text)
        pieces = re.split("\r\n|\r|\n", text)
        pieces = pieces[:-1] if not pieces[-1] else pieces
        want += [(name, i, line) for i, line in enumerate(pieces, 1)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        got = log_files.read_play_log(spark, scratch).collect()
        one = log_files.read_play_log(spark, f"{scratch}/one.tsv").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(want)
    by_id = sorted(got, key=lambda r: r.line_id)
    assert [(r.file_name, r.line_no) for r in by_id] == sorted((name, i) for name, i, _ in want)
    assert [(r.file_name, r.line_no, r.line) for r in one] == [("one.tsv", 1, "no end")]


def test_every_line_is_a_play_or_in_quarantine(spark, scratch):
    rows = [(1, "f/x.tsv", 1, "#u\tt\ta\tb\tc\td"), (2, "f/x.tsv", 3, "u\t2021-5-4T1:2:3Z\ta\tA\tt1\tOne\r"), (3, "f/x.tsv", 2, "")]
    rows += [(4, "f/x.tsv", 4, "u\tnever\ta\tA\tt1"), (5, "f/y.tsv", 1, "u\tv\rw"), (6, "f/y.tsv", 1, "u\tnever\ta\tA\tt1")]
    log_files.write_play_log(spark.createDataFrame(rows, schemas.PLAY_LINES), f"{scratch}/logs")
    plays = log_jobs.text_log_ingest_job(spark, f"{scratch}/logs", f"{scratch}/out").collect()
    assert sorted((r.file_name, r.line_no, r.track_name, r.field_count, r.ts is None) for r in plays) == [
        ("f/x.tsv", 3, "One", 6, False),
        ("f/x.tsv", 4, None, 5, True),
        ("f/y.tsv", 3, None, 5, True),
    ]
    rejected = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted((r.file_name, r.line_no, r.line, r.reason) for r in rejected) == [
        ("f/x.tsv", 1, "#u\tt\ta\tb\tc\td", "comment"),
        ("f/x.tsv", 2, "", "empty"),
        ("f/y.tsv", 1, "u\tv", "fields"),
        ("f/y.tsv", 2, "w", "fields"),
    ]
