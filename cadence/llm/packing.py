"""Packing token sequences: exact-complement hashing, then best fit.

Documents become pieces of at most ``capacity`` tokens. A sequence is planned
from the histogram of piece lengths alone, which has at most ``capacity``
entries whatever the corpus: for the longest length left, the gap is looked up
among the single lengths, pairs and triples that fill it exactly and are still
available; only if there is none does the longest fitting piece go in. Each
choice is repeated as often as the counts allow, so the plan stays short. The
pieces then find their sequence by their place among all pieces of their length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import numbered, read, settled

#: A tokenizer that starts each token of a spaced word at the space may be fed such words one by one.
WORDS = re.compile(r" (?=\S)")
UNEVEN_SPACE = re.compile(r" (?:\s|\Z)")
#: Encoded words that a worker keeps before it starts anew, and the longest word kept.
KEPT_WORDS, KEPT_LENGTH = 250_000, 48


#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoding(path: str):
    """The vocabulary of a byte-level BPE tokenizer file, for the faster of the two BPE libraries."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # Such files write a byte as its character if that is visible, and else as one from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte.get, t)): i for t, i in tokenizer.get_vocab().items() if t not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """Byte-level BPE of whole texts, remembering the ids of words seen before.

    The split pattern always breaks before a space that a visible character
    follows, so the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        self.encoding = byte_encoding(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        return array("I", self.encoding.encode(word, allowed_special="all")).tobytes()

    def _learn(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encode(" " + word)
        if len(word) <= KEPT_LENGTH:
            self.known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *words = WORDS.split(text) if UNEVEN_SPACE.search(text) else text.split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > KEPT_WORDS:
                self.known, self.older = {}, self.known
            found = [self._learn(w) if ids is None else ids for w, ids in zip(words, found)]
        return self._encode(first) + b"".join(found)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids``: token ids of whole texts, cut only where too long.

    A null text is empty. Every document ends with ``end_id``. One of more than
    ``capacity`` tokens is cut into full pieces, of which the first may be shorter.
    ``ids`` holds little-endian unsigned 32-bit integers. Repeated rows are packed
    as often as they occur. ``tokenizer`` is a file the executors can read.
    """
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                held += n
                if held > 1 << 20:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    slim = documents.select(F.col("doc_id").cast("long"), "text")
    return slim.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def _exact(gap: int, left: np.ndarray) -> list[int]:
    """The single length, pair or triple that fills ``gap`` exactly and is available most often."""
    if left[gap]:
        return [gap]
    a = np.arange(1, gap // 2 + 1)
    b = gap - a
    often = np.minimum(left[a] // (1 + (a == b)), left[b])
    if len(a) and often.max():
        i = int(often.argmax())
        return [int(a[i]), int(b[i])]
    a = np.arange(1, gap // 3 + 1)[:, None]
    b = np.arange(1, gap // 2 + 1)[None, :]
    c = gap - a - b
    valid, c = (a <= b) & (b <= c), np.maximum(c, 0)
    often = np.minimum(
        left[a] // (1 + (a == b) + ((a == b) & (b == c))), np.minimum(left[b] // (1 + (b == c) + (a == b)), left[c])
    )
    often = np.where(valid, often, 0)
    if often.size and often.max():
        i, j = np.unravel_index(int(often.argmax()), often.shape)
        return [int(i) + 1, int(j) + 1, gap - int(i) - int(j) - 2]
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """How to fill sequences with ``counts[length]`` pieces of each length.

    Returns runs ``(length, first, times, sequence, offset)``: the pieces numbered
    ``first .. first + times - 1`` of that length go to the ``times`` sequences
    from ``sequence`` on, each at ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, runs, sequence = np.zeros_like(left), [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, rest = [longest], left.copy()
            rest[longest] -= 1
            gap = capacity - longest
            while gap:
                fill = _exact(gap, rest)
                if not fill:
                    fitting = np.flatnonzero(rest[: gap + 1])
                    if not len(fitting):
                        break
                    fill = [int(fitting[-1])]
                chosen += fill
                gap -= sum(fill)
                np.subtract.at(rest, fill, 1)
            each = np.bincount(chosen, minlength=capacity + 1)
            times = int((left[each > 0] // each[each > 0]).min())
            offset = 0
            for length in chosen:
                runs.append((length, int(used[length]), times, sequence, offset))
                used[length] += times
                offset += length
            left -= each * times
            sequence += times
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence is filled from 0 without gaps.

    Needs a column ``length`` of 1 to ``capacity``; other columns are kept. An
    empty table stays empty.
    """
    rows = settled(pieces.select(F.struct("*").alias("row"), F.col("length").alias("_length")))
    counts = dict(rows.groupBy("_length").count().collect())
    runs = sorted(plan_sequences(counts, capacity))
    shorter, total = {}, 0
    for length in sorted(counts):
        shorter[length], total = total, total + counts[length]
    first = np.array([shorter[r[0]] + r[1] for r in runs], np.int64)
    sequence, offset = (np.array([r[i] for r in runs], np.int64) for i in (3, 4))
    plan = pieces.sparkSession.sparkContext.broadcast((first, sequence, offset))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = plan.value
        for batch in batches:
            at = batch.column("_place").to_numpy()
            run = np.searchsorted(first, at, "right") - 1
            placed = [pa.array(sequence[run] + at - first[run]), pa.array(offset[run])]
            yield pa.record_batch([batch.column("row"), *placed], ["row", "sequence_id", "offset"])

    # Ties go by a row's own number, so that a very common length is dealt out too.
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    placed = numbered(rows, "_place", "_length", "_tie").select("row", "_place")
    schema = placed.select("row").schema.add("sequence_id", "long").add("offset", "long")
    return placed.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    pieces = token_pieces(documents, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed_documents(read(spark, tables_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
