"""The folder index: whole writes replace each other, and failed ones change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.plans import sessions
from cadence.sources.folder_index import FolderIndex
from tests.tables import tab, write_play_lines


@pytest.fixture()
def index(spark, scratch):
    spark.dataSource.register(FolderIndex)

    def write(docs, mode="overwrite", name="radio/sessions"):
        docs.write.format("folder_index").option("folder", scratch).mode(mode).save(name)

    def users(name="radio/sessions"):
        return sorted(r.user for r in spark.read.format("folder_index").option("folder", scratch).load(name).collect())

    return write, users


def test_writes_replace_or_add(spark, index):
    write, users = index
    docs = spark.createDataFrame([("a", [1]), ("b", None)], "user string, songs array<int>")
    write(docs)
    write(docs.where("user = 'a'"), name="other")
    write(docs.where("user = 'b'"))
    assert users() == ["b"] and users("other") == ["a"]
    write(docs, "append")
    assert users() == ["a", "b", "b"]
    write(docs.limit(0))
    assert users() == []


def test_failed_write_leaves_the_old_documents(spark, index):
    write, users = index
    docs = spark.createDataFrame([(c,) for c in "abcdefgh"], "user string").repartition(4)
    write(docs)
    broken = docs.select(F.when(F.col("user") == "f", F.raise_error(F.lit("lost"))).otherwise(F.upper("user")).alias("user"))
    with pytest.raises(Exception, match="lost"):
        write(broken)
    assert users() == list("abcdefgh")


def test_needs_a_folder(spark):
    spark.dataSource.register(FolderIndex)
    with pytest.raises(Exception, match="needs folder"):
        spark.range(1).write.format("folder_index").mode("overwrite").save("name")


def test_job_publishes_songs_in_play_order(spark, scratch):
    def line(minute: int, track: str, name: str, artist: str = "A") -> str:
        return tab("u", f"2021-05-04T10:{minute:02}:00Z", "a1", artist, track, name)

    lines = [line(5, "t2", "Two"), line(0, "t1", " One "), line(5, "t2", "two"), line(5, "t2", "Two", ""), line(40, "t1", "One")]
    write_play_lines(spark, scratch, {"f": lines})
    for _ in range(2):
        docs = sessions.session_index_job(spark, scratch, index="a name", folder=f"{scratch}/index").collect()
    assert [(r.id, r["count"], [tuple(s) for s in r.songs]) for r in sorted(docs, key=lambda r: r.id)] == [
        (1, 4, [("t1", " One ", "A"), ("t2", "Two", ""), ("t2", "Two", "A"), ("t2", "two", "A")]),
        (2, 1, [("t1", "One", "A")]),
    ]
