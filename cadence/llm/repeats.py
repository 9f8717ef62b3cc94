"""Long passages that occur more than once in a corpus, byte by byte.

Texts are cut into phrases by prefix-free parsing. A rolling hash runs over each
text, and a position triggers if its hash is the smallest in some window of the
wanted length. So every such window has a trigger, and equal windows have it at
the same place, whatever stands around them. A phrase here is all that the windows
of one trigger cover together.

The dictionary of phrases and the parse give the order of the corpus in two steps.
Windows of different triggers cannot be equal, so they are first ordered by
trigger. If a phrase occurs again as a whole, all its windows repeat. Only phrases
that share the trigger but differ are cut further: into short runs of windows, told
apart by the bytes that all windows of a run have in common, and where these recur
again, into single windows. Of equal phrases one is enough. Everything is counted by hash, so a passage that
stands in a third of all texts is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import chunks, read, row_key, stored

#: Multiplier of the rolling hash and its inverse modulo 2**64; bytes that a trigger looks at.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
GRAM = 24
#: Windows handled at a time.
CHUNK = 1 << 19


@lru_cache(8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(1)
def _values() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any part of a piece of text, from sums over its prefixes."""

    def __init__(self, text: np.ndarray):
        # One table serves nearly every text.
        size = max(1 << 20, 1 << len(text).bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_values()[text] * _powers(BASE, size)[: len(text)], out=self.sums[1:])
        self.back = _powers(INVERSE, size)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stops] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return _mix((self.sums[size:] - self.sums[:n]) * self.back[:n])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def phrases(text: bytes, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, count, at, trigger, phrase`` of runs of windows with a common trigger.

    A run has ``count`` windows of ``size`` bytes, from ``start`` on, and its
    trigger stands ``at``. ``trigger`` and ``phrase`` are hashes; ``phrase`` also
    covers where the trigger stands.
    """
    gram = min(GRAM, size)
    place_bits = np.uint64(21)
    for first in range(0, len(text) - size + 1, CHUNK):
        part = np.frombuffer(text, np.uint8)[first : first + CHUNK + size - 1]
        hashes = Hashes(part)
        grams = hashes.windows(gram)
        # The leftmost of equal hashes wins, so equal windows agree on their trigger.
        placed = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
        at = (_sliding_min(placed, size - gram + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        count = np.diff(np.append(start, len(at)))
        trigger = at[start]
        phrase = hashes.of(start, start + count - 1 + size)
        yield start + first, count, trigger + first, grams[trigger], _shaped(phrase, trigger - start, count)


def _shaped(span: np.ndarray, ahead: np.ndarray, count: np.ndarray) -> np.ndarray:
    return _mix(span + _mix((ahead * CHUNK + count).astype(np.uint64)))


def shorter_runs(text: bytes, size: int, width: int, runs: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs from :func:`phrases`, in order, cut into runs of up to ``width`` windows.

    ``runs`` has ``start, count, at, trigger, copies``; the last is handed on behind
    the columns of :func:`phrases`. The new trigger is what all windows at these
    distances from the old one share.
    """
    for some in np.split(np.arange(len(runs[0])), np.flatnonzero(np.diff(runs[0] // CHUNK)) + 1):
        start, count, at, trigger, copies = (c[some] for c in runs)
        base = start[0]
        hashes = Hashes(np.frombuffer(text, np.uint8)[base : (start + count).max() - 1 + size])
        # Windows of one band have their start at about the same distance before the trigger.
        far, near = (at - start) // width, (at - start - count + 1) // width
        bands = far - near + 1
        start, count, at, trigger, copies, far = (np.repeat(c, bands) for c in (start, count, at, trigger, copies, far))
        band = far - np.arange(len(far)) + np.repeat(np.cumsum(bands) - bands, bands)
        shared = at - band * width
        first = np.maximum(start, shared - width + 1)
        counts = np.minimum(start + count - 1, shared) - first + 1
        here = shared - base
        trigger = _mix(hashes.of(here, here - width + 1 + size) + _mix((band + trigger).view(np.uint64)))
        phrase = hashes.of(first - base, first - base + counts - 1 + size)
        yield first, counts, at, trigger, _shaped(phrase, shared - first, counts), copies


def _long(parts: tuple[np.ndarray, ...]) -> pa.Array:
    x = np.concatenate(parts)
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def _batches(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns of many short parts, put together into batches of fair size."""
    held, rows = [], 0
    for columns in parts:
        held.append(columns)
        rows += len(columns[0])
        if rows >= 1 << 16:
            yield pa.record_batch([_long(c) for c in zip(*held)], names)
            held, rows = [], 0
    if held:
        yield pa.record_batch([_long(c) for c in zip(*held)], names)


def repeated_windows(documents: DataFrame, size: int) -> DataFrame:
    """``doc, start, count``: runs of windows of ``size`` bytes that also start elsewhere.

    ``documents`` has ``doc``, a key of the row's content, and ``text``.
    """

    names = ["doc", "start", "count", "at", "trigger", "phrase", "copies"]
    schema = ", ".join(f"{n} long" for n in names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                    for columns in phrases(text.as_buffer(), size):
                        n = len(columns[0])
                        yield np.full(n, doc), *columns, np.ones(n, np.int64)

        return _batches(parts(), names)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            for a, b in chunks((len(t.as_buffer()) for t in batch.column("text")), 1 << 25):
                texts = pa.array([pack(t.as_buffer()) for t in batch.column("text")[a:b]], pa.binary())
                yield pa.record_batch([batch.column("doc")[a:b], texts], ["doc", "text"])

    def cut(width: int):
        def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            unpack = zstandard.ZstdDecompressor().decompress

            def parts() -> Iterator[tuple[np.ndarray, ...]]:
                for batch in batches:
                    for doc, text, runs in zip(*(batch.column(n) for n in ("doc", "text", "runs"))):
                        columns = [runs.values.field(i).to_numpy() for i in range(5)]
                        order = np.argsort(columns[0])
                        for out in shorter_runs(unpack(text.as_buffer()), size, width, tuple(c[order] for c in columns)):
                            yield np.full(len(out[0]), doc.as_py()), *out

            return _batches(parts(), names)

        return cut_runs

    long_enough = documents.where(F.octet_length("text") >= size).select("doc", "text")
    found, parsed = [], stored(long_enough.mapInArrow(parse, schema), "phrases")
    # Texts go to their runs once per level, so they travel compressed.
    packed = long_enough.mapInArrow(compress, "doc long, text binary")
    for width in (max(1, size // 8), 1, None):
        # The dictionary: each phrase once, with a place where it can be read.
        dictionary = parsed.groupBy("trigger", "phrase").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("doc", "start", "count", "at")).alias("place")
        )
        dictionary = stored(dictionary, "dictionary")
        again = dictionary.where("copies > 1").select("trigger", "phrase")
        # Phrases with copies were found on the level before, with all their windows.
        found.append(parsed.where("copies = 1").join(again, ["trigger", "phrase"]).select("doc", "start", "count"))
        if width:
            mixed = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
            runs = dictionary.join(mixed.select("trigger"), "trigger").select("place.*", "trigger", "copies")
            runs = runs.groupBy("doc").agg(F.collect_list(F.struct(*names[1:5], "copies")).alias("runs"))
            parsed = stored(packed.join(runs, "doc").mapInArrow(cut(width), schema), "phrases")
    return reduce(DataFrame.union, found)


def drop_repeats(documents: DataFrame, size: int = 400) -> DataFrame:
    """``documents`` without the bytes of any ``size``-byte string that occurs more than once.

    Returns the row in the struct ``row``, and ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes of its
    ``text``. Strings may overlap, and are judged on the text as it comes in.
    They do not cross from one document to the next. A null text is empty. Rows
    that repeat both id and text are copies of each other like any others.
    """
    keyed = documents.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("doc"), "text")
    found = repeated_windows(keyed.select("doc", "text"), size)
    found = found.distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    joined = keyed.drop("text").join(found, "doc", "left").select("row", "runs")
    out = joined.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field("text")
            for a, b in chunks((len(t.as_py() or "") for t in texts), 1 << 23):
                rows = []
                for text, runs in zip(texts[a:b], batch.column("runs")[a:b]):
                    text, removed, spans = (text.as_py() or "").encode("utf-8", "replace"), 0, 0
                    size_before = len(text)
                    if runs.is_valid:
                        runs = runs.values
                        start = runs.field("start").to_numpy()
                        edge = np.zeros(size_before + 1, np.int64)
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + runs.field("count").to_numpy() - 1 + size, -1)
                        gone = np.cumsum(edge[:-1]) > 0
                        removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                        text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    rows.append((size_before, removed, spans, text))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.record_batch([batch.column("row")[a:b], *columns], out.names)

    return joined.mapInArrow(cut, out)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated passages of 400 bytes or more."""
    found = drop_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
