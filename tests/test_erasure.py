"""Erasing listeners removes all their rows, keeps all others and switches tables together."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from cadence.plans import erasure
from tests.tables import tab, write_play_lines, write_table

WHEN = dt.datetime(2021, 5, 4)

#: Made-up log lines; the first field names the listener.
LINES = {
    "bob": [tab("bob", "t"), tab("#bob", "t"), " # #bob\tx", "bob", "bob\r", "##bob"],
    "#bob": [tab("#bob", "t"), "##bob"],
    "": ["", "# ", "\r", tab("", "x")],
    None: [tab("Bob", "t"), tab("bob ", "t"), "bob\r\r", tab("x", "bob"), tab("x", "bob"), "bobby"],
}


@pytest.fixture()
def tables_dir(spark, scratch):
    lines = [line for name in ("bob", "", None) for line in LINES[name]]
    write_play_lines(spark, scratch, {"f": lines})
    events = [(f"e{i}", user, *[None] * 4, WHEN, WHEN, None, None, None) for i, user in enumerate(["bob", "bob", "ann", "#bob"])]
    write_table(spark, scratch, "scrobble_events", events)
    write_table(spark, scratch, "listeners", [("bob", "m", 30, None, None), ("ann", None, None, None, None)])
    return write_table(spark, scratch, "session_store", [("k1", "ann", 1, 0, 0, 1, ["t"], WHEN), ("k2", "ann", 1, 0, 0, 1, ["t"], WHEN)])


def rows(spark, folder: str) -> dict[str, Counter]:
    return {name: Counter(map(str, spark.read.parquet(f"{folder}/{name}.parquet").collect())) for name in erasure.OWNERS}


def test_rows_go_and_others_stay(spark, tables_dir):
    target = f"{tables_dir}/erased"
    assert erasure.tables_in_force(spark, tables_dir, target) == tables_dir
    receipt = {(r.user_id, r.table_name): r.removed for r in erasure.erase_listeners(spark, tables_dir, ["bob", "bob", "nobody"], target).collect()}
    assert receipt == {
        ("bob", "play_lines"): 6,
        ("bob", "scrobble_events"): 2,
        ("bob", "listeners"): 1,
        ("bob", "session_store"): 0,
    } | {("nobody", name): 0 for name in erasure.OWNERS}
    old, new = rows(spark, tables_dir), rows(spark, erasure.tables_in_force(spark, tables_dir, target))
    assert new["session_store"] == old["session_store"]
    for name, gone in (("play_lines", 6), ("scrobble_events", 2), ("listeners", 1)):
        assert new[name] < old[name] and old[name].total() - new[name].total() == gone
    left = spark.read.parquet(f"{erasure.tables_in_force(spark, tables_dir, target)}/play_lines.parquet")
    assert sorted(r.line for r in left.collect()) == sorted(LINES[""] + LINES[None])


def test_second_run_removes_nothing(spark, tables_dir):
    target, ids = f"{tables_dir}/erased", ["#bob", "bob", ""]
    first = erasure.erase_listeners(spark, tables_dir, ids, target).where("removed > 0").collect()
    assert {(r.user_id, r.table_name): r.removed for r in first}[("#bob", "play_lines")] == 1
    again = erasure.erase_listeners(spark, erasure.tables_in_force(spark, tables_dir, target), ids, target)
    assert again.where("removed > 0").count() == 0


def test_stop_halfway_leaves_all_old_tables(spark, tables_dir, monkeypatch):
    target = f"{tables_dir}/erased"
    erasure.erase_listeners(spark, tables_dir, ["ann"], target)
    before = erasure.tables_in_force(spark, tables_dir, target)
    write = erasure.write_result

    def stop_at_last(df, path):
        if os.path.basename(path) == "session_store.parquet":
            raise OSError("stopped")
        return write(df, path)

    monkeypatch.setattr(erasure, "write_result", stop_at_last)
    with pytest.raises(OSError, match="stopped"):
        erasure.erase_listeners(spark, before, ["bob"], target)
    assert erasure.tables_in_force(spark, tables_dir, target) == before
