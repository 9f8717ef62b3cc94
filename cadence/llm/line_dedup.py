"""Repeated and nearly repeated lines across documents.

Lines are similar if few words differ, the more the longer the line, and at most
one of these is missing or added. A line within ``k`` changes of a shorter or
equal one shares one of ``k + 1`` segments with it. So each line is filed under
the hashes of its own segments, and looks up those of its substrings that a
segment of such a line could align with, given both lengths. Lines of a few words
are compared by characters in the same way. Lines that meet are paired if their
words or characters could differ so little, and then compared bit-parallel, only
along the diagonals that are allowed.

Most segments are found in one line only. A first pass tells which may be found
again (:mod:`cadence.llm.hash_bits`), and only those are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import chunks, read, row_key, settled, stored
from cadence.llm.hash_bits import HASH_BITS, among, bitmap, often

#: Lines of fewer words are compared by characters.
FEWEST_WORDS = 8
#: Characters hashed at a time, and keys packed at a time.
CHARACTERS, KEYS = 1 << 20, 1 << 21
#: Lines of one segment that a task compares with each other; more are cut into blocks.
BLOCK = 1000
#: Lines of one segment that every other is compared with first.
LEADERS = 16
ODD = 0x9E3779B97F4A7C15
WORD = re.compile(r"[^\x00-\x20]+")


def edits_within(a: str, b: str, most: int) -> int | None:
    """Edit distance of ``a`` and ``b`` if it is at most ``most``, else None."""
    if abs(len(a) - len(b)) > most:
        return None
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    a, b, end = a[start:], b[start:], end - start
    while end and a[-1] == b[-1]:
        a, b, end = a[:-1], b[:-1], end - 1
    # Bit i of reach[d]: with d edits, the text so far matches the first (place - most + i) characters of a.
    band = (1 << (2 * most + 1)) - 1
    reach = [((2 << d) - 1) << most & band for d in range(most + 1)]
    a = "\0" * most + a + "\0" * (2 * most + 1)
    for place, c in enumerate(b):
        same = 0
        for i, x in enumerate(a[place : place + 2 * most + 1]):
            same |= (x == c) << i
        new = [reach[0] & same]
        for d in range(1, most + 1):
            new.append((reach[d] & same | reach[d - 1] | reach[d - 1] >> 1 | new[-1] << 1) & band)
        reach = new
        if not reach[-1]:
            return None
    last = len(a) - 3 * most - 1 - len(b) + most
    return next((d for d in range(most + 1) if reach[d] >> last & 1), None)


def most_changed_words(words: np.ndarray | int) -> np.ndarray | int:
    """How many words may differ between two lines, of which the shorter has so many ``words``."""
    return 2 + words // 20


def changed_words(a: list[str], b: list[str]) -> int | None:
    """How many words differ between ``a`` and ``b``, of which one may have a word more; None if lengths differ by more."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    if len(b) - len(a) > 1:
        return None
    apart = sum((x != y) << i for i, (x, y) in enumerate(zip(a, b)))
    if len(a) == len(b):
        return apart.bit_count()
    shifted = sum((x != y) << i for i, (x, y) in enumerate(zip(a, b[1:])))
    # The added word stands best right before a word that would differ without it.
    least, before = 1 + apart.bit_count(), 0
    while apart:
        at = apart & -apart
        least = min(least, 1 + before + (shifted & -at).bit_count())
        apart, before = apart ^ at, before + 1
    return least


def character_parity(lines: pa.Array) -> pa.Array:
    """64 bits a line: whether it has an odd number of characters of each of 64 kinds. One edit flips at most two."""
    lines = lines.cast(pa.large_string())
    _, ends, text = lines.buffers()
    ends = np.frombuffer(ends, np.int64)[lines.offset : lines.offset + len(lines) + 1]
    text = np.frombuffer(text or b"", np.uint8)[: ends[-1]]
    final = np.append(text[1:] & 0xC0 != 0x80, True)[: len(text)]  # a character counts by its last byte
    odd = np.zeros(len(text) + 1, np.int64)
    np.bitwise_xor.accumulate(np.where(final, np.int64(1) << (text & 63).astype(np.int64), 0), out=odd[1:])
    return pa.array(odd[ends[1:]] ^ odd[ends[:-1]])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread over all bits."""
    values = (values + np.uint64(1)) * np.uint64(ODD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Stretches:
    """Hashes of any stretches of a row of numbers, each at the cost of one subtraction."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(Stretches.powers) <= len(values):
            for name, base in (("powers", ODD), ("inverses", pow(ODD, -1, 1 << 64))):
                steps = np.full(2 * len(values) + 1, base, np.uint64)
                steps[0] = 1
                setattr(Stretches, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(_mixed(values) * Stretches.powers[: len(values)], dtype=np.uint64))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * Stretches.inverses[start]


def _named(hashes: np.ndarray, size: np.ndarray, part: np.ndarray | int, kind: int) -> np.ndarray:
    """Keys of stretches as part ``part`` of a line of ``size`` words or characters."""
    return _mixed(hashes ^ _mixed((size * 4096 + part * 2 + kind).astype(np.uint64)))


def segment_keys(lines: pa.Array, max_edits: int, min_chars: int) -> dict[str, np.ndarray]:
    """The segments that ``lines`` are filed under or look up: ``line, key, filed, parity, most``.

    ``line`` is the place in ``lines``. ``parity`` has 64 bits, of which one
    change flips at most two, and ``most`` is the number of changes allowed. A
    line finds its own segments as filed ones.
    """
    lines = lines.cast(pa.large_string())
    text = "".join(lines.to_pylist())
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    ends = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy())).astype(np.int64)
    size, own, found = np.diff(ends), Stretches(codes.astype(np.uint64)), []

    # Words, and the first one of each line.
    edge = np.zeros(len(codes) + 1, bool)
    edge[ends] = True
    blank = codes <= 32
    start = np.flatnonzero(~blank & (np.append(True, blank)[:-1] | edge[:-1]))
    stop = np.flatnonzero(~blank & (np.append(blank, True)[1:] | edge[1:])) + 1
    words, first = own(start, stop), np.searchsorted(start, ends)
    count, across = np.diff(first), Stretches(words)
    flips = np.append(0, np.bitwise_xor.accumulate(np.int64(1) << (_mixed(words) & np.uint64(63)).astype(np.int64)))
    parity = flips[first[1:]] ^ flips[first[:-1]]
    for less in (0, 1):
        line = np.flatnonzero((size >= min_chars) & (count - less >= FEWEST_WORDS))
        shorter = count[line] - less
        parts = most_changed_words(shorter) + 1
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        line, shorter, parts = (np.repeat(x, parts) for x in (line, shorter, parts))
        begin, end = first[line] + shorter * part // parts, first[line] + shorter * (part + 1) // parts
        for shift in range(less + 1):
            key = _named(across(begin + shift, end + shift), shorter, part, 0)
            found.append((line, key, np.full(len(line), not less), parity[line], parts - 1))

    # Lines of a word or two more may still be a few characters away.
    few = np.flatnonzero((size >= min_chars) & (count < FEWEST_WORDS + max_edits))
    parity = character_parity(lines).to_numpy()
    for less in range(max_edits + 1):
        shorter = size[few] - less
        for part in range(max_edits + 1):
            begin, end = (shorter * (part + i) // (max_edits + 1) for i in (0, 1))
            for shift in range(max(-part, less - (max_edits - part)), min(part, less + max_edits - part) + 1):
                inside = (begin + shift >= 0) & (end + shift <= size[few]) & (shorter >= min_chars)
                line, at = few[inside], ends[few[inside]] + shift
                key = _named(own(at + begin[inside], at + end[inside]), shorter[inside], part, 1)
                found.append((line, key, np.full(len(line), not less and not shift), parity[line], np.full(len(line), max_edits)))
    return dict(zip(("line", "key", "filed", "parity", "most"), map(np.concatenate, zip(*found))))


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: its document's id and key, place, hash and text."""
    rows = documents.select("doc_id", row_key("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return rows.where(F.trim("line") != "").withColumn("id", F.xxhash64("line"))


def _distinct_keys(batches: Iterator[pa.RecordBatch], max_edits: int, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
    """A batch's distinct lines: ids, smallest orders and :func:`segment_keys`, a bounded number of characters at once."""
    for batch in batches:
        ids, order = batch.column("id").to_numpy(), batch.column("order").to_numpy()
        places = np.lexsort((order, ids))
        places = places[np.append(True, np.diff(ids[places]) != 0)[: len(places)]]
        ids, order = ids[places], order[places]
        lines = batch.column("line").take(pa.array(places))
        for start, stop in chunks(pc.utf8_length(lines).to_pylist(), CHARACTERS):
            yield ids[start:stop], order[start:stop], segment_keys(lines[start:stop], max_edits, min_chars)


def shared_segments(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The segments that two or more of ``lines`` (``id, order, line``) have: ``key, id, filed, order, parity, most, size, nth``.

    ``size`` counts the lines of a segment, and ``nth`` numbers them from 1 by ``order``.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, size = [np.zeros(0, np.uint64)], 0
        for _, _, found in _distinct_keys(batches, max_edits, min_chars):
            # A filed segment counts twice, so two of them or one with a lookup reach 3.
            held += [found["key"], found["key"][found["filed"]]]
            size += len(found["key"])
            if size > KEYS:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [np.zeros(0, np.uint64)], 0
        yield np.unique(np.concatenate(held), return_counts=True)

    shared = lines.sparkSession.sparkContext.broadcast(often(lines, hashes, 3))

    def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, order, found in _distinct_keys(batches, max_edits, min_chars):
            some = among(shared.value, found["key"])
            key, line, filed, parity, most = (found[c][some] for c in ("key", "line", "filed", "parity", "most"))
            columns = [key.view(np.int64), ids[line], filed, order[line], parity, most.astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns], ["key", "id", "filed", "order", "parity", "most"])

    rows = lines.mapInArrow(shared_keys, "key long, id long, filed boolean, order long, parity long, most int").repartition("key")
    rows = rows.groupBy("key", "id", "filed").agg(F.min("order").alias("order"), F.first("parity").alias("parity"), F.first("most").alias("most"))
    segment = Window.partitionBy("key")
    rows = rows.withColumn("size", F.count(F.lit(1)).over(segment)).where("size > 1")
    return stored(rows.withColumn("nth", F.row_number().over(segment.orderBy("order", "id"))), "line-segments")


def possible_pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines of one segment, ``a`` not after ``b``, that could be similar by their parities."""
    # Each pair of blocks of a common segment is a group of its own.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, every = F.pmod("id", blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    rows = {side: frame.select("key", "id", "filed", "order", "parity", "most", own.alias("own"), every.alias("other")) for side, frame in (("x", earlier), ("y", later))}
    x = rows["x"].withColumnsRenamed({"own": "i", "other": "j"}).withColumnsRenamed({c: f"x_{c}" for c in ("id", "filed", "order", "parity")}).drop("most")
    y = rows["y"].withColumnsRenamed({"own": "j", "other": "i"})
    near = F.bit_count(F.col("x_parity").bitwiseXOR(F.col("parity"))) <= 2 * F.col("most")
    ordered = (F.col("x_order") <= F.col("order")) & (F.col("x_id") != F.col("id"))
    pairs = x.join(y, ["key", "i", "j"]).where(ordered & near & (F.col("x_filed") | F.col("filed")))
    return settled(pairs.select(F.col("x_id").alias("a"), F.col("id").alias("b")).distinct())


def similar(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Those of ``pairs`` that are similar, with the number of ``edits`` and of changed ``words``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bits = bitmap(wanted.select(F.col("id").bitwiseAND((1 << HASH_BITS) - 1).alias("place")))
    bits = pairs.sparkSession.sparkContext.broadcast(bits)
    lines = lines.select("id", "line")

    def perhaps_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(among(bits.value, batch.column("id").to_numpy().view(np.uint64))))

    texts = lines.mapInArrow(perhaps_wanted, lines.schema).groupBy("id").agg(F.first("line").alias("line"))
    texts = stored(texts, "similar-lines")
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, words = [], []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                edits.append(edits_within(x, y, max_edits))
                x, y = WORD.findall(x), WORD.findall(y)
                least = min(len(x), len(y))
                changed = changed_words(x, y) if least >= FEWEST_WORDS else None
                words.append(changed if changed is not None and changed <= min(most_changed_words(least), least // 8) else None)
            columns = [batch.column("a"), batch.column("b"), pa.array(edits, pa.int32()), pa.array(words, pa.int32())]
            yield pa.record_batch(columns, ["a", "b", "edits", "words"])

    links = both.mapInArrow(compare, "a long, b long, edits int, words int").where("edits is not null or words is not null")
    return settled(links)


def _long_lines(lines: DataFrame, min_chars: int) -> DataFrame:
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return lines.where(F.length("line") >= min_chars).select("id", order.alias("order"), "line")


def line_classes(documents: DataFrame) -> DataFrame:
    """Distinct lines: ``id``, the ``first`` place by document id, and the number of ``copies``."""
    place = F.struct("doc_id", "doc", "at")
    return stored(_lines(documents).groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")), "lines")


def line_links(documents: DataFrame, max_edits: int = 2, min_chars: int = 30) -> DataFrame:
    """All pairs of similar lines: their ids ``a, b``, and ``edits`` and ``words``.

    Lines of at least ``min_chars`` characters are similar if at most
    ``max_edits`` edits turn one into the other (``edits``; null if more are
    needed), and lines of eight words or more also if at most
    :func:`most_changed_words` and an eighth of them differ (``words``).
    """
    lines = _long_lines(_lines(documents), min_chars)
    rows = shared_segments(lines, max_edits, min_chars)
    links = similar(possible_pairs(rows, rows), lines, max_edits)
    # Lines of one document are paired in both directions.
    return links.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")}).distinct()


def late_lines(documents: DataFrame, classes: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The ``id`` of every line that a similar one comes before.

    One earlier line is enough. So each line is first compared with the first few
    lines of its segments, which settles most lines of a large group of near
    copies, and only the others with all that come before them.
    """
    lines = _long_lines(_lines(documents), min_chars)
    rows = shared_segments(lines, max_edits, min_chars)
    first = classes.select("id", "first")

    def late(pairs: DataFrame) -> DataFrame:
        links = similar(pairs, lines, max_edits).select("a", "b")
        placed = links.join(first.toDF("a", "a_first"), "a").join(first.toDF("b", "b_first"), "b")
        return placed.select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("id")).distinct()

    found = settled(late(possible_pairs(rows.where(F.col("nth") <= LEADERS), rows)))
    crowded = rows.where(F.col("size") > LEADERS)
    rest = possible_pairs(crowded, crowded.where(F.col("nth") > LEADERS).join(found, "id", "left_anti"))
    return found.union(late(rest)).distinct()


def drop_repeated_lines(documents: DataFrame, max_edits: int = 2, min_chars: int = 30) -> DataFrame:
    """``documents`` without lines that an earlier document, or the same one further up, has already.

    Adds ``lines`` and ``removed``, the numbers of lines that were not blank and
    of those taken out, in the struct ``found``; the row itself is the struct
    ``row``, with the remaining lines in its ``text``. A line goes if it is not
    the first of its copies, or if a similar one (see :func:`line_links`) comes first.
    Documents are ordered by id, nulls first. Blank lines stay, and so does a
    null text. Rows that repeat both id and text keep the same lines.
    """
    classes = line_classes(documents)
    late = late_lines(documents, classes, max_edits, min_chars).withColumn("late", F.lit(True))
    repeated = classes.join(late, "id", "left").where("copies > 1 or late").select("id", "first", "late")
    gone = _lines(documents).select("id", "doc_id", "doc", "at").join(repeated, "id")
    gone = gone.where((F.struct("doc_id", "doc", "at") != F.col("first")) | F.col("late")).select("doc", "at").distinct()
    gone = gone.groupBy("doc").agg(F.collect_set("at").alias("gone"))

    whole = documents.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("doc"))
    split = F.split("row.text", "\n")
    kept = F.filter(split, lambda line, at: ~F.array_contains(F.col("gone"), at))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    count = F.size(F.filter(F.coalesce(split, F.array()), lambda line: F.trim(line) != ""))
    removed = F.size(F.coalesce("gone", F.array().cast("array<int>")))
    found = F.struct(count.alias("lines"), removed.alias("removed"))
    return whole.join(gone, "doc", "left").select(F.col("row").withField("text", text).alias("row"), found.alias("found"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines taken out: ``doc_id, lines, removed, text``."""
    found = drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "found.lines", "found.removed", "row.text")
