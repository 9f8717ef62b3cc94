"""Publishing replaces what readers find, in folders and through connectors."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from cadence.sources import snapshots
from cadence.sources.store import export_json_lines, publish_documents

SCHEMA = "id long, start long, stop long, tracks array<string>, count long, user string"


def _docs(spark, users):
    return spark.createDataFrame([(1, 0, 1000, ["t"], 1, u) for u in users], SCHEMA)


def test_plain_readers_see_only_the_last_publish(spark, tmp_path):
    target = str(tmp_path / "docs")
    publish_documents(_docs(spark, ["a", "b"]), target)
    publish_documents(_docs(spark, ["b", "c"]), target)
    assert sorted(r.user for r in spark.read.parquet(target).collect()) == ["b", "c"]


@pytest.mark.parametrize("steps", range(3))
def test_stop_between_steps_is_made_good(spark, tmp_path, monkeypatch, steps):
    """The run stops after some of its renames: hiding the old documents, then showing the new ones."""
    target = str(tmp_path / "docs")
    publish_documents(_docs(spark, ["old"]), target)
    fs, parent = snapshots._fs(spark, target)

    class Stopping:
        done = 0

        def __getattr__(self, name):
            return getattr(fs, name)

        def rename(self, source, aim):
            if self.done == steps:
                raise OSError("stopped")
            self.done += 1
            return fs.rename(source, aim)

    stopping = Stopping()
    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "_fs", lambda *_: (stopping, parent))
        if steps < 2:
            with pytest.raises(OSError, match="stopped"):
                publish_documents(_docs(spark, ["new"]), target)
        else:
            publish_documents(_docs(spark, ["new"]), target)
    restored = snapshots.restore_snapshot(spark, target)
    assert (restored is not None) == (steps == 1)
    assert [r.user for r in spark.read.parquet(target).collect()] == ["old" if steps == 0 else "new"]


def test_exported_lines_are_replaced(spark, tmp_path):
    target = str(tmp_path / "lines")
    for users in (["a", "b"], ["b"]):
        export_json_lines(_docs(spark, users), target)
    assert [json.loads(r.value)["user"] for r in spark.read.text(target).collect()] == ["b"]


def test_connector_gets_target_and_settings_unchanged(spark, tmp_path):
    class Index(DataSource):
        """Stands in for a search index: notes what it was asked to do."""

        @classmethod
        def name(cls):
            return "noted_index"

        def writer(self, schema, overwrite):
            options = dict(self.options)

            class Writer(DataSourceWriter):
                def write(self, rows):
                    for _ in rows:
                        pass
                    return WriterCommitMessage()

                def commit(self, messages):
                    with open(os.path.join(options["notes"], "asked.json"), "w") as out:
                        json.dump({"path": options["path"], "nodes": options["nodes"], "overwrite": overwrite}, out)

            return Writer()

    spark.dataSource.register(Index)
    publish_documents(_docs(spark, ["a"]), "radio/sessions", "noted_index", nodes="one,two", notes=str(tmp_path))
    asked = json.loads((tmp_path / "asked.json").read_text())
    assert asked == {"path": "radio/sessions", "nodes": "one,two", "overwrite": True}
