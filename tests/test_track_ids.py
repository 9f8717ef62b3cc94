"""Merging the ids of one song changes those ids in log and catalog, and nothing else."""

from __future__ import annotations

import datetime as dt

from cadence.plans import track_ids
from cadence.sources.versions import read_version
from tests.tables import tab, write_play_lines, write_table

WHEN = dt.datetime(2021, 5, 4)


def test_log_and_catalog_change_together(spark, scratch):
    names = [("t1", " One", "A"), ("t2", "ONE ", "a"), ("t3", "One", "B"), ("t4", " ", "A"), ("t5", "", "A"), ("", "One", "A"), ("T1", "one", "A")]
    write_table(spark, scratch, "tracks", [(i, title, None, artist, None, None, WHEN) for i, title, artist in names])
    lines = [tab("u", "x", "a", "A", "t2", "One\r"), tab("u", "x", "a", "A", "t2\r"), tab("u", "t1", "t1", "t1", "t1", "t1", "t1", "")]
    lines += [tab("#u", "x", "a", "A", "t1", "One"), tab("u", "x", "a", "t1"), "", tab("u", "x", "a", "A", "t3", "One")]
    write_play_lines(spark, scratch, {"f": lines})
    replaced = track_ids.track_id_merge_job(spark, scratch, f"{scratch}/merged").collect()
    assert sorted(map(tuple, replaced)) == [("T1", "t2", 0), ("t1", "t2", 1)]
    folder = f"{scratch}/merged/{read_version(spark, f'{scratch}/merged')['tables']}"
    new = [r.line for r in spark.read.parquet(f"{folder}/play_lines.parquet").orderBy("line_id").collect()]
    assert new == [*lines[:2], tab("u", "t1", "t1", "t1", "t2", "t1", "t1", ""), *lines[3:]]
    assert sorted(r.track_id for r in spark.read.parquet(f"{folder}/tracks.parquet").collect()) == ["", "t2", "t3", "t4", "t5"]
    assert track_ids.track_id_merge_job(spark, folder, f"{scratch}/merged").collect() == []
