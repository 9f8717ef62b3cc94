"""A document index in a shared folder, for where no search server is at hand.

It is a Spark connector like that of a search server: documents go to a named
index, and loading that name gives them back. Each task stores its documents in a
file of its own. Only when all have succeeded does one small version file name
the documents that count, so readers see a whole write or none of it, and a
failed one leaves the documents from before in place.

    spark.dataSource.register(FolderIndex)
    docs.write.format("folder_index").option("folder", folder).mode("overwrite").save("radio/sessions")
    spark.read.format("folder_index").option("folder", folder).load("radio/sessions")
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class Stored(WriterCommitMessage):
    """The file that one task wrote, or none if it had no documents."""

    file: str | None


@dataclass
class StoredPart(InputPartition):
    file: str


class _Folder:
    """Where the files of one index lie."""

    def __init__(self, options: dict):
        missing = [name for name in ("folder", "path") if not options.get(name)]
        if missing:
            raise ValueError(f"folder_index needs {' and '.join(missing)}: the shared folder, and the name of the index")
        root = options["folder"].rstrip("/")
        if root.startswith("file:"):
            root = re.sub("^file:/+", "/", root)
        self.files, path = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
        self.path = f"{path}/{options['path'].strip('/')}"

    def current(self) -> dict:
        """The schema and files of the latest whole write."""
        found = self.files.get_file_info(fs.FileSelector(f"{self.path}/versions", allow_not_found=True))
        names = [f.path for f in found if f.path.endswith(".json")]
        if not names:
            raise FileNotFoundError(f"nothing is published in {self.path}")
        with self.files.open_input_stream(max(names)) as version:
            return json.loads(version.read())

    def commit(self, version: dict) -> None:
        self.files.create_dir(f"{self.path}/versions")
        name = f"{self.path}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        with self.files.open_output_stream(f"{name}.part") as out:
            out.write(json.dumps(version).encode())
        self.files.move(f"{name}.part", f"{name}.json")


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict, schema: StructType, overwrite: bool):
        self.options, self.schema, self.overwrite = options, schema.json(), overwrite

    def write(self, batches: Iterator[pa.RecordBatch]) -> Stored:
        folder, writer, name = _Folder(self.options), None, None
        try:
            for batch in batches:
                if writer is None:
                    folder.files.create_dir(f"{folder.path}/documents")
                    name = f"{folder.path}/documents/{uuid.uuid4().hex}.parquet"
                    writer = pq.ParquetWriter(name, batch.schema, filesystem=folder.files)
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return Stored(name)

    def commit(self, messages: list[Stored | None]) -> None:
        folder = _Folder(self.options)
        files = [m.file for m in messages if m and m.file]
        if not self.overwrite:
            try:
                files = folder.current()["files"] + files
            except FileNotFoundError:
                pass
        folder.commit({"schema": self.schema, "files": files})

    def abort(self, messages: list[Stored | None]) -> None:
        """Nothing to undo: no version names the files of this write."""


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[StoredPart]:
        return [StoredPart(file) for file in _Folder(self.options).current()["files"]]

    def read(self, partition: StoredPart) -> Iterator[pa.RecordBatch]:
        if partition is not None:  # an empty index has no files, but Spark still asks once
            with _Folder(self.options).files.open_input_file(partition.file) as file:
                yield from pq.ParquetFile(file).iter_batches()


class FolderIndex(DataSource):
    """Connector ``folder_index``: option ``folder`` is the shared folder, the path is the index's name."""

    @classmethod
    def name(cls) -> str:
        return "folder_index"

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(_Folder(dict(self.options)).current()["schema"]))

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        return _Writer(dict(self.options), schema, overwrite)
