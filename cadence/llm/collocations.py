"""Phrases whose words occur together far more often than apart.

Every word starts one window: itself and the next words of its piece of text,
padded at the end. Only these longest windows are counted. A phrase occurs as
often as the windows that begin with it, so one ROLLUP over the window's columns
sums the counts of all shorter phrases, down to the number of words.

Only phrases with enough occurrences matter, and no part of such a phrase is
rarer. So a first pass counts runs of up to three words by hash, and windows end
before a run that cannot reach the threshold. Hashes that clash only keep more.
A task adds up equal windows over all its texts before it hands them on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import read, settled
from cadence.llm.hash_bits import among, often

#: Words of the longest phrase.
LONGEST = 5
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Lowers A-Z and makes every mark that ends a piece of text a full stop.
MARKS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(bytes(range(65, 91)) + MARKS, bytes(range(97, 123)) + b"." * len(MARKS))
#: Words of the longest run counted by hash first.
RUN = 3
#: Words held before their windows are counted, and distinct words a task numbers before it starts anew.
HELD, NUMBERED = 1 << 21, 1 << 19
#: Bytes of a text split at a time.
PART = 1 << 22
#: Distinct windows a task keeps to add up before it hands them on.
KEPT = 1 << 20


class Vocabulary(dict):
    """Numbers words as they come. 0 marks the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _words(text: str | None) -> Iterator[list[bytes]]:
    """The words of ``text``, lower-cased, with ``.`` between its pieces."""
    data, at = (text or "").encode("utf-8", "replace").translate(FOLDED), 0
    while at < len(data):
        # Cut only at a space, so that no word is parted.
        end = data.find(b" ", at + PART) if len(data) - at > PART else -1
        end = len(data) if end < 0 else end
        yield data[at:end].replace(b".", b" . ").split()
        at = end


def _numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], Vocabulary]]:
    """The numbers of each language's words, some millions at a time."""
    words, held, size = Vocabulary(), defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _words(text.as_py()):
                held[lang].append(np.fromiter(map(words.__getitem__, part), np.int32, len(part)))
                size += len(part)
            held[lang].append(np.zeros(1, np.int32))
            if size > HELD or len(words) > NUMBERED:
                yield {name: np.concatenate(parts) for name, parts in held.items()}, words
                words, held, size = words if len(words) < NUMBERED else Vocabulary(), defaultdict(list), 0
    yield {name: np.concatenate(parts) for name, parts in held.items()}, words


def _word_hashes(lang: str, words: Vocabulary, known: dict) -> np.ndarray:
    """64 bits for each numbered word of ``lang``, the same in every task."""
    import xxhash

    seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "replace"))
    if known.get(None) is not words:
        known.clear()
        known[None] = words
    hashes = known.get(lang, np.zeros(0, np.uint64))
    new = list(words)[len(hashes) :]
    fresh = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in new), np.uint64, len(new))
    known[lang] = hashes = np.concatenate([hashes, fresh])
    return hashes


def _run_hashes(numbers: np.ndarray, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each place, a hash of the two words from there on, then one of the three; 0 where they end before."""
    run = own = hashes[numbers]
    inside = numbers != 0
    for length in range(1, RUN):
        run = (run[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (own[length:] >> np.uint64(1))
        run = (run ^ (run >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        inside = inside[:-1] & (numbers[length:] != 0)
        yield np.append(np.where(inside, run, np.uint64(0)), np.zeros(length, np.uint64))[: len(numbers)]


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap over the hashes of words and short runs of them, set wherever one occurs ``least`` times."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        known: dict = {}
        for texts, words in _numbered_words(batches):
            found = [np.zeros(0, np.uint64)]
            for lang, numbers in texts.items():
                hashes = _word_hashes(lang, words, known)
                found += [hashes[numbers[numbers != 0]], *(run[run > 0] for run in _run_hashes(numbers, hashes))]
            yield np.unique(np.concatenate(found), return_counts=True)

    return often(texts, runs, least)


def _added_up(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """The tables of ``lang, w1 .. w5, times`` with equal windows put together, as far as ``KEPT`` of them allow."""
    kept, rows = [], 0

    def together() -> pa.Table:
        keys = ["lang", *WORDS]
        return pa.concat_tables(kept).group_by(keys).aggregate([("times", "sum")]).rename_columns([*keys, "times"])

    for table in tables:
        kept.append(table)
        rows += len(table)
        if rows > KEPT:
            kept = [together()]
            rows = len(kept[0])
            # Adding up again soon would cost more than it saves.
            if rows > KEPT // 2:
                yield kept[0]
                kept, rows = [], 0
    if kept:
        yield together()


def longest_windows(texts: DataFrame, least: int) -> DataFrame:
    """``lang, w1 .. w5, times``: how often each padded window starts, for ``texts`` of ``lang, text``.

    A window ends early before a run of words that occurs fewer than ``least``
    times, and is all null if its first word does.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent(texts, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        known: dict = {}
        for texts, words in _numbered_words(batches):
            names = pa.array(list(words), pa.binary()).cast(pa.string())
            for lang, numbers in texts.items():
                hashes = _word_hashes(lang, words, known)
                single = among(frequent.value, hashes)
                single[0] = False
                leads, goes_on = [np.where(single[numbers], numbers, 0)], []
                for runs in _run_hashes(numbers, hashes):
                    goes_on.append((runs > 0) & among(frequent.value, runs))
                for i in range(1, LONGEST):
                    # The word i places ahead belongs to the window if its last words, at most RUN, are frequent.
                    ahead, further, skip = np.zeros_like(numbers), np.zeros(len(numbers), bool), max(0, i + 1 - RUN)
                    ahead[:-i], further[: len(numbers) - skip] = numbers[i:], goes_on[min(i, RUN - 1) - 1][skip:]
                    leads.append(np.where((leads[-1] != 0) & further, ahead, 0))
                real = numbers != 0
                found = pa.table([pa.array(w[real]) for w in leads], WORDS).group_by(WORDS).aggregate([([], "count_all")])
                columns = []
                for w in WORDS:
                    place = found[w].combine_chunks().to_numpy()
                    columns.append(names.take(pa.array(place, mask=place == 0)))
                columns = [pa.array([lang] * len(found), pa.string()), *columns, found["count_all"].combine_chunks()]
                yield pa.table(columns, ["lang", *WORDS, "times"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(counted(batches)):
            yield from table.to_batches(max_chunksize=1 << 16)

    strings = ", ".join(f"{w} string" for w in WORDS)
    # Each task hands on most of the frequent windows, so more tasks than cores would only repeat them.
    few = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    found = few.mapInArrow(windows, f"lang string, {strings}, times long")
    return found.groupBy("lang", *WORDS).agg(F.sum("times").alias("times"))


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang, words, times`` of every phrase that occurs ``least`` times, and ``lang, n``, the number of all words."""
    level = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    sums = longest_windows(texts, least).rollup("lang", *WORDS).agg(F.sum("times").alias("times"), level.alias("level"))
    words = F.array_compact(F.array(*WORDS))
    # A row whose prefix ends in padding repeats the one before it.
    sums = settled(
        sums.select("lang", words.alias("words"), "times", "level").where(
            (F.size("words") == F.col("level")) & ((F.col("times") >= least) | (F.col("level") == 0))
        )
    )
    return sums.where("level > 0").drop("level"), sums.where("level = 0").select("lang", F.col("times").alias("n"))


def collocations(documents: DataFrame, least: int = 100, best: int = 2000, covered: int = 100) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to 5 words, lies within a piece of text (``.,;:!?`` and line
    breaks end one) and occurs ``a`` times, at least ``least``. Cut in two, its parts occur
    ``l`` and ``r`` times among ``n`` words; ``score`` is ``1000 * a * n / (l * r)``,
    rounded down, for the cut where that is lowest, the first of equal ones. A
    phrase goes if a longer one that holds it occurs ``covered`` percent as often.
    Null languages count as ``und``, null texts as empty; repeated rows count
    each time. Languages without such a phrase have no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = phrase_counts(texts, least)
    long = counts.where(F.size("words") > 1)

    def part(first: str, size: str) -> Column:
        return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")

    cuts = long.join(totals, "lang").withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("*", part("1", "k").alias("head"), part("k + 1", "size(words) - k").alias("tail"))
    known = counts.select("lang", F.array_join("words", " ").alias("part"), F.col("times").alias("part_times"))
    cuts = cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
    # Products of counts may pass 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("times", "n", "l", "r")}
    cuts = cuts.withColumn("above", exact["times"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"))
    cuts = cuts.withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
    lowest = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    scored = cuts.groupBy("lang", "words", F.col("times").alias("a")).agg(lowest)
    scored = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.n", "cut.score")

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> "
        "transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    holders = long.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "times")
    holders = holders.groupBy("lang", "phrase").agg(F.max("times").alias("holder"))
    open_ones = scored.join(holders, ["lang", "phrase"], "left").where(
        F.col("holder").isNull() | (F.col("holder") * 100 < F.col("a") * covered)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = open_ones.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read(spark, tables_dir, "documents"))
