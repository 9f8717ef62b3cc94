"""Golden cases: small logs with hand-derived results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cadence.plans import log_jobs, sessions, store
from tests.tables import tab, write_play_lines, write_table

T = "2009-05-04T10:00:00Z"

LOG = [
    tab("#userid", "timestamp", "artid", "artname", "traid", "traname"),
    tab("u1", "2009-05-04T10:40:01Z", "a1", "Alpha", "t1", "One"),
    tab("u1", "2009-05-04T10:00:00Z", "a1", "Alpha", "t1", "One"),
    tab("u1", "2009-05-04T10:20:00Z", "a1", "Alpha", "t2", "Two"),
    tab("u2", "2009-05-04T23:50:00Z", "a2", '"Béta', "t3", "Three"),
    tab("u2", "2009-05-05T00:05:00Z", "a1", "Alpha", "t1", "One"),
    tab("u2", "2009-05-05T00:20:00Z", "a1", "Alpha", "t1", "One"),
    tab("u3", "2009-05-04T10:00:00Z", "a1", "Alpha", "t2", "Two"),
    tab("u3", "2009-05-04T10:15:00Z", "", "Gamma", "", "No id"),
    tab("u3", "2009-05-04T10:30:00Z", "a1", "Alpha", "t2", "Two"),
]


def utc(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def log_dir(spark, scratch):
    return write_play_lines(spark, scratch, {"scrobbles/2009/05/2009-05-05-a.tsv": LOG})


def test_ranked_sessions(spark, log_dir, scratch):
    top = sessions.top_sessions_job(spark, log_dir, out_dir=scratch + "/out")
    got = [
        (r.rank, r.user_id, r.session_id, r.start_ts, r.stop_ts, r.size, r.tracks)
        for r in top.orderBy("rank").collect()
    ]
    assert got == [
        (1, "u2", 1, utc("2009-05-04 23:50:00"), utc("2009-05-05 00:20:00"), 3, ["t3", "t1", "t1"]),
        (2, "u1", 1, utc("2009-05-04 10:00:00"), utc("2009-05-04 10:20:00"), 2, ["t1", "t2"]),
        (3, "u1", 2, utc("2009-05-04 10:40:01"), utc("2009-05-04 10:40:01"), 1, ["t1"]),
        (4, "u3", 1, utc("2009-05-04 10:00:00"), utc("2009-05-04 10:00:00"), 1, ["t2"]),
        (5, "u3", 2, utc("2009-05-04 10:30:00"), utc("2009-05-04 10:30:00"), 1, ["t2"]),
    ]


def test_written_tables_and_existing_target(spark, log_dir, scratch):
    out = scratch + "/users"
    counts = log_jobs.user_distinct_tracks_job(spark, log_dir, out_dir=out)
    assert sorted(map(tuple, counts.collect())) == [("u1", 2), ("u2", 2), ("u3", 1)]
    with pytest.raises(Exception):
        log_jobs.user_distinct_tracks_job(spark, log_dir, out_dir=out)


def test_track_counts_and_chart(spark, log_dir, scratch):
    top = log_jobs.top_tracks_job(spark, log_dir, n=10, out_dir=scratch + "/t")
    got = [(r.rank, r.track_id, r.play_count) for r in top.orderBy("rank").collect()]
    assert got == [(1, "t1", 4), (2, "t2", 3), (3, "t3", 1)]
    stored = spark.read.parquet(scratch + "/t/track_counts")
    assert stored.count() == 3


TIES = [
    tab("u1", T, "a2", "Alpha", "t2", "Two (live)"),
    tab("u1", T, "a1", "Alpha", "t1", "One"),
    tab("u1", T, "a1", "Alpha", "t1", "One"),
    tab("u2", T, "a3", "Zeta", "t2", "Two"),
    tab("u2", "2009-05-04T10:19:00Z", "a3", "Zeta", "t3", "Three"),
]


def test_ties_duplicates_and_names(spark, scratch):
    d = write_play_lines(spark, scratch, {"scrobbles/2009/05/2009-05-04-b.tsv": TIES})
    one = log_jobs.top_tracks_job(spark, d, n=1, out_dir=scratch + "/n1").collect()
    assert [(r.track_id, r.play_count) for r in one] == [("t1", 2)]
    assert log_jobs.top_tracks_job(spark, d, n=0, out_dir=scratch + "/n0").count() == 0
    assert log_jobs.top_tracks_job(spark, d, n=10, out_dir=scratch + "/n10").count() == 3
    counts = {r.track_id: r for r in log_jobs.track_play_counts(spark, d).collect()}
    assert (counts["t2"].track_name, counts["t2"].artist_name) == ("Two", "Zeta")
    with pytest.raises(ValueError):
        log_jobs.top_tracks_job(spark, d, n=-1, out_dir=scratch + "/neg")
    first = sessions.top_sessions_job(spark, d, n=1, out_dir=scratch + "/s").first()
    assert (first.user_id, first.tracks) == ("u1", ["t1", "t1", "t2"])


MALFORMED = [
    ("comment", "#u\t" + T + "\ta\tA\tt\tN", (False, False, False)),
    ("hash not first", " #u\t" + T + "\ta\tA\tt\tN", (True, True, True)),
    ("empty", "", (False, False, False)),
    ("four fields", "u\t" + T + "\ta\tA", (False, False, False)),
    ("five fields", "u\t" + T + "\ta\tA\tt", (True, False, False)),
    ("empty title", "u\t" + T + "\ta\tA\tt\t", (True, True, True)),
    ("seven fields", "u\t" + T + "\ta\tA\tt\tN\tx", (True, True, True)),
    ("empty user", "\t" + T + "\ta\tA\tt\tN", (False, True, False)),
    ("empty track", "u\t" + T + "\ta\tA\t\tN", (False, False, False)),
    ("space track", "u\t" + T + "\ta\tA\t \tN", (True, True, True)),
    ("empty time", "u\t\ta\tA\tt\tN", (True, True, False)),
    ("bad time", "u\tjunk\ta\tA\tt\tN", (True, True, False)),
    ("carriage return", "u\t" + T + "\ta\tA\t\r", (False, False, False)),
]


def test_malformed_lines(spark, scratch):
    from cadence.operators import ingest as ing
    from cadence.sources import tables

    d = write_play_lines(spark, scratch, {"scrobbles/2009/05/2009-05-04-c.tsv": [m[1] for m in MALFORMED]})
    lines = tables.play_lines(spark, d)

    def ids(df):
        return {r.line_id for r in df.select("line_id").collect()}

    users, tracks = ids(ing.listening_plays(lines)), ids(ing.track_plays(lines))
    plays = ids(ing.session_plays(lines))
    rejected = ids(log_jobs.session_play_rejects(spark, d))
    for line_id, (case, _, kept) in enumerate(MALFORMED, start=1):
        got = (line_id in users, line_id in tracks, line_id in plays)
        assert got == kept, case
        assert (line_id in rejected) == (not kept[2]), case


TIMES = [
    ("2009-05-04T10:00:00", utc("2009-05-04 10:00:00")),
    ("2009-05-04T10:00:00Z", utc("2009-05-04 10:00:00")),
    ("2009-05-04T10:00:00.9+02:00", utc("2009-05-04 10:00:00")),
    ("2009-5-4T1:2:3", utc("2009-05-04 01:02:03")),
    ("2009-05-04 10:00:00", None),
    ("2009-02-30T25:00:00Z", None),
    ("2009-02-28T24:00:00Z", None),
    ("2009-05-04T10:00:60", None),
    ("2009-05-04T10:00:001", None),
    ("NULL", None),
    ("1241431200", None),
]


def test_log_times(spark, scratch):
    lines = [tab("u", raw, "a", "A", f"t{i}", "N") for i, (raw, _) in enumerate(TIMES)]
    d = write_play_lines(spark, scratch, {"scrobbles/2009/05/2009-05-04-d.tsv": lines})
    got = {r.track_id: r.ts for r in log_jobs.ingest_play_log(spark, d, scratch + "/o").collect()}
    assert got == {f"t{i}": want for i, (_, want) in enumerate(TIMES)}


def test_ingest_routes_every_line_once(spark, scratch):
    lines = [m[1] for m in MALFORMED]
    d = write_play_lines(spark, scratch, {"scrobbles/2009/05/2009-05-04-e.tsv": lines})
    plays = log_jobs.ingest_play_log(spark, d, scratch + "/o")
    quarantine = spark.read.parquet(scratch + "/o/quarantine")
    assert plays.count() + quarantine.count() == len(lines)
    assert {r.reason for r in quarantine.collect()} == {"comment", "empty", "fields"}
    five = plays.where("field_count = 5").first()
    assert five.track_name is None


def _docs_store(spark, folder, log_dir, scratch):
    docs = sessions.publish_all_sessions(spark, log_dir, target=scratch + "/store")
    rows = [
        (f"k{i}", r.user, r.id, r.start, r.stop, r["count"], r.tracks, dt.datetime(2023, 1, 1))
        for i, r in enumerate(docs.collect())
    ]
    return write_table(spark, folder, "session_store", rows)


def test_documents_and_lookups(spark, log_dir, scratch):
    docs = sessions.session_export_job(spark, log_dir, n=1, target=scratch + "/top")
    doc = docs.first()
    assert (doc.id, doc.start, doc.stop, doc.tracks, doc["count"], doc.user) == (
        1, 1241481000000, 1241482800000, ["t3", "t1", "t1"], 3, "u2"
    )
    again = sessions.session_export_job(spark, log_dir, n=1, target=scratch + "/top")
    assert again.count() == 1
    lines = sessions.export_sessions_json_lines(spark, log_dir, target=scratch + "/json")
    text = {(r.user, r.id): r.doc for r in lines.collect()}[("u2", 1)]
    assert text == (
        '{"id":1,"start":1241481000000,"stop":1241482800000,'
        '"tracks":["t3","t1","t1"],"count":3,"user":"u2"}'
    )
    assert json.loads(text)["tracks"] == ["t3", "t1", "t1"]

    d = _docs_store(spark, scratch + "/tables", log_dir, scratch)

    def keys(df):
        return sorted((r.user, r.id) for r in df.collect())

    assert store.max_session_size(spark, d).first().max_session == 3
    assert keys(store.longest_sessions(spark, d)) == [("u2", 1)]
    assert keys(store.longest_session(spark, d)) == [("u2", 1)]
    assert keys(store.sessions_of_size(spark, d, 1)) == [("u1", 2), ("u3", 1), ("u3", 2)]
    assert keys(store.sessions_for_user(spark, d, "u1")) == [("u1", 1), ("u1", 2)]
    between = store.sessions_started_between(spark, d, "2009-05-04T10:00:00", "2009-05-04T10:30:00")
    assert keys(between) == [("u1", 1), ("u3", 1)]
    assert keys(store.sessions_containing_track(spark, d, "t1")) == [("u1", 1), ("u1", 2), ("u2", 1)]
    assert store.sessions_for_user(spark, d, "nobody").count() == 0


def test_store_reconcile(spark, log_dir, scratch):
    docs = {(r.user, r.id): r for r in sessions.publish_all_sessions(spark, log_dir, target=scratch + "/all").collect()}
    t0, t1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)

    def row(key, r, **change):
        v = {"start": r.start, "stop": r.stop, "count": r["count"], "tracks": r.tracks, **change}
        return (key, r.user, r.id, v["start"], v["stop"], v["count"], v["tracks"], t0)

    u11, u12, u21, u31 = docs[("u1", 1)], docs[("u1", 2)], docs[("u2", 1)], docs[("u3", 1)]
    rows = [
        row("a", u11, tracks=list(reversed(u11.tracks))),
        row("b", u12),
        row("c", u21),
        # A later reload of u2/1 with a wrong size; the first copy stands and agrees.
        row("d", u21, count=9)[:-1] + (t1,),
        row("e", u31, stop=u31.stop + 1000),
        ("f", "u9", 1, 0, 0, 1, ["t1"], t0),
    ]
    d = write_table(spark, scratch + "/tables", "session_store", rows)
    write_play_lines(spark, d, {"scrobbles/2009/05/2009-05-05-a.tsv": LOG})
    got = {(r.user, r.id): (r.status, r.tracks_match, r.store_count, r.log_count)
           for r in store.session_store_reconcile(spark, d).collect()}
    assert got == {
        ("u1", 1): ("changed", False, 2, 2),
        ("u3", 1): ("changed", True, 1, 1),
        ("u3", 2): ("missing", None, None, 1),
        ("u9", 1): ("extra", None, 1, None),
    }


def test_store_duplicates(spark, scratch):
    rows = [
        ("b", "u1", 1, 0, 10, 2, ["x", "y"], dt.datetime(2023, 1, 2)),
        ("a", "u1", 1, 0, 10, 2, ["x", "y"], dt.datetime(2023, 1, 3)),
        ("c", "u2", 1, 5, 5, 5, ["z"] * 5, dt.datetime(2023, 1, 2)),
        ("d", "u2", 1, 5, 5, 3, ["z"] * 3, dt.datetime(2023, 1, 1)),
    ]
    d = write_table(spark, scratch, "session_store", rows)
    dedup = {(r.user, r.id): r.doc_key for r in store.session_store_dedup(spark, d, scratch + "/s").collect()}
    assert dedup == {("u1", 1): "b", ("u2", 1): "d"}
    assert store.max_session_size(spark, d).first().max_session == 5
    # The canonical copy of u2/1 has 3 plays, so no session reaches the maximum of 5.
    assert store.longest_sessions(spark, d).count() == 0
    assert store.sessions_of_size(spark, d, 5).count() == 0
    assert [r.user for r in store.sessions_of_size(spark, d, 3).collect()] == ["u2"]
    summary = {r.user: (r.sessions, r.plays) for r in store.store_session_summary(spark, d).collect()}
    assert summary == {"u1": (1, 2), "u2": (1, 3)}


def test_empty_store(spark, scratch):
    d = write_table(spark, scratch, "session_store", [])
    assert store.max_session_size(spark, d).first().max_session is None
    assert store.longest_session(spark, d).count() == 0
