"""Packing token sequences by the histogram of lengths, shortest pack first.

Lengths are placed longest first. All pieces of one length go together to the
packs with the fewest tokens that still have room, so only the counts of packing
patterns change and the plan takes no longer for a larger corpus. Pieces then
find their pattern by their rank among the pieces of their length.

What room is left is filled exactly: the ends of a few documents stay out of the
plan and are cut to the size of the gaps. Which documents those are depends on a
hash of their content, and how many on the room that the plan leaves.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import numbered, read, row_key, settled, stored
from cadence.llm.lowercase_tokens import LowercaseEncoder, encoder

#: Documents are told apart by this many groups when some are chosen to fill gaps.
GROUPS = 256
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _grouped(documents: DataFrame) -> DataFrame:
    group = F.pmod(row_key("doc_id", "text"), F.lit(GROUPS)).cast("int")
    return documents.select(F.col("doc_id").cast("long"), group.alias("group"), "text")


def _encoded(batch: pa.RecordBatch, encode: LowercaseEncoder, end: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    for doc_id, group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
        yield doc_id, group, encode(text.as_py() or "") + end


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of whole texts, each document cut into full pieces and a shorter last one."""
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, group, ids in _encoded(batch, encode, end):
                n = len(ids) // 4
                for at in range(0, n, capacity):
                    part = ids[4 * at : 4 * (at + capacity)]
                    rows.append((doc_id, at, len(part) // 4, zlib.crc32(part), n, group))
            if rows:
                yield _batch(rows, [*PIECE_NAMES, "group"])

    return _grouped(documents).mapInArrow(cut, PIECE + ", group int")


PIECE_NAMES = [c.split()[0] for c in PIECE.split(", ")]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int32() if n == "group" else pa.int64() for n in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def packing_patterns(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns ``(lengths, packs)`` that hold ``counts[length]`` pieces of each length.

    Each length in turn, longest first, joins the packs with the fewest tokens,
    and starts new packs only where none has room.
    """
    packs: dict[int, Counter] = defaultdict(Counter)  # by the number of tokens in a pack
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for tokens in sorted(t for t in packs if t + length <= capacity):
            for pattern, n in list(packs[tokens].items()):
                moved = min(n, left)
                packs[tokens][pattern] -= moved
                packs[tokens + length][(*pattern, length)] += moved
                left -= moved
                if not left:
                    break
            packs[tokens] = +packs[tokens]
            if not left:
                break
        if left:
            packs[length][(length,)] += left
    return [(pattern, n) for tokens in sorted(packs, reverse=True) for pattern, n in packs[tokens].items() if n]


def choose_fillers(counts: dict[tuple[int, int], int], capacity: int) -> tuple[int, list[tuple[tuple[int, ...], int]]]:
    """How many groups of documents give their ends to fill gaps, and the patterns of all other pieces.

    ``counts`` is keyed by group and length. Full pieces always stay in the plan.
    """
    for groups in [0, *(2**i for i in range(GROUPS.bit_length()))]:
        planned, spare = Counter(), 0
        for (group, length), n in counts.items():
            if length < capacity and group < groups:
                spare += length * n
            else:
                planned[length] += n
        patterns = packing_patterns(planned, capacity)
        if spare >= sum((capacity - sum(p)) * n for p, n in patterns):
            break
    return groups, patterns


def _gaps(patterns: list[tuple[tuple[int, ...], int]], spare: int, capacity: int) -> np.ndarray:
    """Runs ``(first token, gap, sequence, offset)`` that take ``spare`` tokens in a row.

    Each run is a number of sequences with equal gaps. After all gaps come new
    sequences, and the last tokens are dealt out to sequences of a power of two.
    """
    runs, token, sequence = [], 0, 0
    for pattern, n in patterns:
        used = sum(pattern)
        if used < capacity:
            runs.append((token, capacity - used, sequence, used))
            token += (capacity - used) * n
        sequence += n
    more = max(0, spare - token)
    if more >= capacity:
        runs.append((token, capacity, sequence, 0))
        token, sequence = token + more // capacity * capacity, sequence + more // capacity
    for bit in reversed(range(capacity.bit_length())):
        if more % capacity >> bit & 1:
            runs.append((token, 1 << bit, sequence, 0))
            token, sequence = token + (1 << bit), sequence + 1
    return np.array(runs, np.int64).reshape(-1, 4)


def _fill(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, groups: int, gaps: np.ndarray) -> DataFrame:
    """The ends of the documents in the first ``groups`` groups, cut to fit ``gaps``."""
    end = np.uint32(end_id).tobytes()
    schema = "doc_id long, start long, doc_tokens long, length long, ids binary"

    def last_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, _, ids in _encoded(batch, encode, end):
                n = len(ids) // 4
                if n % capacity:
                    at = n - n % capacity
                    rows.append({"doc_id": doc_id, "start": at, "doc_tokens": n, "length": n - at, "ids": ids[4 * at :]})
            if rows:
                types = [("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("length", pa.int64())]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([*types, ("ids", pa.binary())]))

    ends = _grouped(documents).where(F.col("group") < groups).mapInArrow(last_pieces, schema)
    # Sorted by length, so the tokens before a piece follow from its rank and the counts of shorter ones.
    ends = numbered(ends.withColumn("tie", F.monotonically_increasing_id()), "rank", "length", "tie")
    ends = settled(ends)
    before, rank, token = {}, 0, 0
    for length, n in sorted(ends.groupBy("length").count().collect()):
        before[length] = token - rank * length
        rank, token = rank + n, token + length * n
    firsts = gaps[:, 0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                token, done = before[r["length"]] + r["rank"] * r["length"], 0
                while done < r["length"]:
                    first, gap, sequence, offset = gaps[np.searchsorted(firsts, token + done, "right") - 1].tolist()
                    nth, inside = divmod(token + done - first, gap)
                    size = min(gap - inside, r["length"] - done)
                    crc = zlib.crc32(r["ids"][4 * done : 4 * (done + size)])
                    rows.append((r["doc_id"], r["start"] + done, size, crc, r["doc_tokens"], sequence + nth, offset + inside))
                    done += size
            if rows:
                yield _batch(rows, [*PIECE_NAMES, "sequence_id", "offset"])

    return ends.drop("tie").mapInArrow(cut, PIECE + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every sequence is filled from 0 without gaps and holds ``capacity`` tokens,
    but for a few last ones, which hold a power of two. A null text is empty and
    leaves only its ``end_id``. Repeated rows are packed as often as they occur;
    an empty table gives no rows. ``tokenizer`` is a file the executors can read.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, tokenizer, capacity, end_id), "token-pieces")
    counts = {(r[0], r[1]): r[2] for r in pieces.groupBy("group", "length").count().collect()}
    groups, patterns = choose_fillers(counts, capacity)
    whole = pieces.where((F.col("group") >= groups) | (F.col("length") == capacity)).drop("group")

    # Each pattern takes the next pieces of its lengths, by their rank.
    runs, taken, sequence = [], Counter(), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            runs.append((length, taken[length], taken[length] + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    shorter, total = {}, 0
    for length in sorted(taken):
        shorter[length], total = total, total + taken[length]
    runs = [(length, first + shorter[length], stop + shorter[length], *rest) for length, first, stop, *rest in runs]
    plan = spark.createDataFrame(runs, "length long, first long, stop long, sequence long, offset long")
    ranked = numbered(whole.withColumn("tie", F.monotonically_increasing_id()), "rank", "length", "tie")
    # The plan has a bounded number of runs, whatever the number of documents.
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first and rank < stop")
    placed = placed.select(*PIECE_NAMES, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
    if not groups:
        return placed
    spare = sum(length * n for (group, length), n in counts.items() if group < groups and length < capacity)
    return placed.union(_fill(documents, tokenizer, capacity, end_id, groups, _gaps(patterns, spare, capacity)))


def document_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens without padding."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer)
