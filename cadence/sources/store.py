"""Publishing session documents to a queryable store.

A store is either a folder of documents (Parquet for lookups with pushdown, or
JSON lines for an external search indexer to bulk-load) or whatever a connector
writes to, such as a named index. Publishing replaces what was published before,
so running it twice still shows one copy of each document to every reader. In a
folder, earlier snapshots stay under names that readers pass over (see
:mod:`cadence.sources.snapshots`). The write is a map-only job: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.snapshots import publish_snapshot

#: Order of the keys of a published session document.
DOCUMENT_FIELDS = ("id", "start", "stop", "tracks", "count", "user")

#: Formats that Spark writes as a folder of files.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text", "xml")


def publish_documents(docs: DataFrame, target: str, format: str = "parquet", **options) -> str:
    """Publish ``docs`` to ``target`` in place of what it held; return where they are.

    For a file format, ``target`` is a folder and the result is the new snapshot
    in it. Any other ``format`` names a connector, which gets ``target`` and
    ``options`` as they are and is asked to overwrite.
    """
    if format in FILE_FORMATS:
        return publish_snapshot(docs.sparkSession, docs, target, format, **options)
    docs.write.format(format).options(**options).mode("overwrite").save(target)
    return target


def json_documents(docs: DataFrame) -> DataFrame:
    """``user, id, doc``: each document as compact JSON with keys in store order."""
    doc = F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_FIELDS]))
    return docs.select("user", "id", doc.alias("doc"))


def export_json_lines(docs: DataFrame, target: str) -> str:
    """Write one JSON document per line as the new current export of ``target``."""
    return publish_documents(json_documents(docs).select("doc"), target, "text")
