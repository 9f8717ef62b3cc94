"""A released log gives the same sessions under new ids, and keeps the old ones out."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators import ingest as ing
from cadence.operators.sessions import sessionize
from cadence.plans import release, sessions
from cadence.sources.log_files import read_play_log
from tests.conftest import data_dir
from tests.tables import tab, write_play_lines, write_table


def test_same_sessions_under_new_ids(spark, scratch):
    tables_dir = os.path.join(data_dir(), "sf0.001")
    plays = release.dataset_release_job(spark, tables_dir, "made up for the test", scratch)
    want = sessions.valid_session_plays(spark, tables_dir)
    assert plays.count() == want.count() and plays.columns == list(release.FIELDS)
    numbers = dict(spark.read.parquet(f"{scratch}/private/listener_numbers").select("user_id", "user").collect())
    assert sorted(numbers.values()) == [f"user_{i:06}" for i in range(1, len(numbers) + 1)]

    def found(rows) -> Counter:
        return Counter((r.user_id, r.start_ts, r.size, tuple(r.tracks)) for r in rows.collect())

    released = found(sessionize(ing.session_plays(read_play_log(spark, f"{scratch}/released/plays"))))
    original = found(sessions.user_sessions(spark, tables_dir))
    assert released == Counter({(numbers[user], *rest): n for (user, *rest), n in original.items()})
    profiles = spark.read.parquet(f"{scratch}/released/listeners")
    known = spark.read.parquet(f"{tables_dir}/listeners.parquet").where(F.col("user_id").isin(list(numbers)))
    assert profiles.count() == known.count() and set(profiles.toPandas()["user"]) <= set(numbers.values())


def test_numbers_depend_on_the_secret_alone(spark, scratch):
    lines = [tab(f"listener-{i % 40}", "2021-5-4T1:2:3+02:00", "a", "A\rB", "t", "One \n") for i in range(80)]
    write_play_lines(spark, scratch, {"f": lines})
    write_table(spark, scratch, "listeners", [("listener-1", "f", 30, "UK", None), ("nobody", "f", 30, "UK", None)])
    runs = []
    for i, secret in enumerate(["one", "one", "two"]):
        plays = release.dataset_release_job(spark, scratch, secret, f"{scratch}/{i}").collect()
        assert {tuple(r)[1:] for r in plays} == {("2021-05-04T01:02:03Z", "a", "A B", "t", "One  ")}
        runs.append(dict(spark.read.parquet(f"{scratch}/{i}/private/listener_numbers").select("user_id", "user").collect()))
        texts = [open(p, "rb").read() for p in glob.glob(f"{scratch}/{i}/released/**/part-*", recursive=True)]
        assert texts and not any(b"listener-" in t for t in texts)
        assert spark.read.parquet(f"{scratch}/{i}/released/listeners").count() == 1
    assert runs[0] == runs[1] != runs[2]
    with pytest.raises(ValueError, match="secret"):
        release.dataset_release_job(spark, scratch, "", f"{scratch}/none")
