"""The feed streams: exactly-once across restarts, late and re-sent events.

Events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from cadence import config, schemas
from cadence.streaming import dedup, feeds, runs


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


BATCH_1 = [
    ("e1", "u1", "t1", "One", "a1", "A", t("2021-05-04 10:00:00"), t("2021-05-04 10:00:05"), 1000, "ios 1", None),
    ("e1", "u1", "t1", "One", "a1", "A", t("2021-05-04 10:00:00"), t("2021-05-04 10:00:09"), 1000, "ios 1", None),
    ("e2", "u1", "t2", "Two", "a1", "A", t("2021-05-04 10:20:00"), t("2021-05-04 10:20:01"), 50000, None, None),
    ("e3", "u2", None, None, None, None, None, t("2021-05-04 11:00:00"), None, "Web ", None),
]
BATCH_2 = [
    ("e1", "u1", "t1", "One", "a1", "A", t("2021-05-04 10:00:00"), t("2021-05-06 10:00:00"), 1000, "ios 1", None),
    ("e4", "u1", "t3", "Three", "a1", "A", t("2021-05-04 10:40:00"), t("2021-05-06 12:00:00"), 20000, "ios 1", None),
]


def _write(spark, folder, name, rows):
    """Place the rows as one Parquet file ``name`` in ``folder``, as a feed delivers it."""
    staging = tempfile.mkdtemp(prefix="cadence-feed-")
    spark.createDataFrame(rows, schemas.SCROBBLE_EVENTS).coalesce(1).write.parquet(staging + "/out")
    (part,) = glob.glob(staging + "/out/part-*.parquet")
    shutil.copy(part, os.path.join(folder, name))


def test_feed_table_may_be_a_folder_of_files(spark, scratch):
    feed = f"{scratch}/{runs.FEED_TABLE}.parquet"
    os.makedirs(feed)
    for i, rows in enumerate((BATCH_1[:2], BATCH_1[2:], BATCH_2)):
        _write(spark, feed, f"part-{i}.parquet", rows)
    assert sorted(r.event_id for r in runs.stream_dedup_scrobbles(spark, scratch).collect()) == ["e1", "e2", "e3", "e4"]


def test_state_folder_outlives_the_application(spark, scratch):
    assert config.state_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert config.qualified(spark, scratch) == config.qualified(spark, f"file://{scratch}/")


def test_dedup_and_counts_survive_a_restart(spark, scratch):
    feed = scratch + "/feed"
    os.makedirs(feed)
    _write(spark, feed, "part-1.parquet", BATCH_1)
    reader = spark.readStream.schema(schemas.SCROBBLE_EVENTS)
    target, ckpt = scratch + "/events", scratch + "/ckpt"
    dedup.wait(dedup.start_dedup(reader.parquet(feed), target, ckpt))
    first = spark.read.parquet(target)
    assert sorted(r.event_id for r in first.collect()) == ["e1", "e2", "e3"]
    assert first.where("event_id = 'e1'").first().received_at == t("2021-05-04 10:00:05")
    # A new query on the same checkpoint sees only the new file; the re-send adds nothing.
    _write(spark, feed, "part-2.parquet", BATCH_2)
    dedup.wait(dedup.start_dedup(reader.parquet(feed), target, ckpt))
    rows = spark.read.parquet(target).collect()
    assert sorted(r.event_id for r in rows) == ["e1", "e2", "e3", "e4"]

    events = runs.event_stream(spark, target)
    out = scratch + "/counts"
    q = (
        feeds.track_play_counts(events)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", scratch + "/ckpt-counts")
        .trigger(availableNow=True)
        .start()
    )
    dedup.wait(q)
    counts = {r.track_id: (r.plays, r.listeners) for r in spark.read.parquet(out).collect()}
    assert counts == {"t1": (1, 1), "t2": (1, 1), "t3": (1, 1)}


def test_late_event_merges_sessions(spark, scratch):
    rows = BATCH_1 + BATCH_2
    events = spark.createDataFrame(rows, schemas.SCROBBLE_EVENTS).dropDuplicates(["event_id"])
    s = feeds.finish_sessions(feeds.user_sessions(events)).collect()
    assert [(r.user_id, r.plays, r.tracks) for r in s] == [("u1", 3, ["t1", "t2", "t3"])]
    late = feeds.late_arrivals(events).collect()
    assert [r.event_id for r in late] == ["e4"]
    mix = {(r.platform, r.events) for r in feeds.client_mix(events).collect()}
    assert ("ios", 2) in mix and (None, 1) in mix


def test_watermark_finalizes_sessions_and_drops_too_late_events(spark, scratch):
    feed = scratch + "/feed"
    os.makedirs(feed)

    def ev(i, played, received):
        return (f"w{i}", "u9", f"t{i}", "T", "a", "A", t(played), t(received), 1000, "ios 1", None)

    # Two sessions on one day, then an event three hours later that moves the watermark past them.
    _write(spark, feed, "part-1.parquet", [
        ev(1, "2021-05-04 08:00:00", "2021-05-04 08:00:01"),
        ev(2, "2021-05-04 08:10:00", "2021-05-04 08:10:01"),
        ev(3, "2021-05-04 09:00:00", "2021-05-04 09:00:01"),
        ev(4, "2021-05-04 12:00:00", "2021-05-04 12:00:01"),
    ])
    reader = spark.readStream.schema(schemas.SCROBBLE_EVENTS).option("maxFilesPerTrigger", 1)
    out = scratch + "/sessions"
    build = feeds.finish_sessions(feeds.watermarked_sessions(reader.parquet(feed)))

    def run():
        q = (
            build.writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", scratch + "/ckpt")
            .trigger(availableNow=True)
            .start(out)
        )
        dedup.wait(q)
        return sorted((r.session_start, r.plays) for r in spark.read.parquet(out).collect())

    assert run() == [(t("2021-05-04 08:00:00"), 2), (t("2021-05-04 09:00:00"), 1)]
    # Played at 08:15 but arriving after the watermark passed 08:00-08:30: dropped.
    _write(spark, feed, "part-2.parquet", [ev(5, "2021-05-04 08:15:00", "2021-05-04 13:00:00")])
    assert run() == [(t("2021-05-04 08:00:00"), 2), (t("2021-05-04 09:00:00"), 1)]
