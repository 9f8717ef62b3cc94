"""Benchmark items inside documents, with a few edits allowed.

A benchmark item that occurs in a text with at most ``k`` edits leaves one of
its ``k + 1`` pieces untouched. So the pieces are searched exactly, all at once,
and only around a hit is the item compared, by bit-parallel edit distance. Short
items must occur unchanged and as whole words, as a few edits could turn them
into ordinary text. The
documents are never shuffled. Benchmarks are small but not bounded, so they are
fetched and handed to the executors in blocks of about a fixed size, one after the
other, with one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read, settled

#: Characters of benchmark text searched in one pass, about.
BLOCK_CHARS = 8_000_000


def fold(text: str | None) -> str:
    """``text`` in lower case, with one space for any white space."""
    return " ".join((text or "").lower().split())


class Pattern:
    """A benchmark item, ready for approximate search with at most ``budget`` edits.

    With ``whole``, it counts only where it neither begins nor ends within a word.
    """

    def __init__(self, item_id: int, text: str, budget: int, whole: bool = False):
        self.item_id, self.text, self.budget, self.whole = item_id, text, budget, whole
        self.masks: dict[str, int] = {}

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget + 1`` pieces with their place in the item."""
        n, count = len(self.text), self.budget + 1
        edges = [i * n // count for i in range(count + 1)]
        yield from ((a, self.text[a:b]) for a, b in zip(edges, edges[1:]))

    def fits(self, text: str, at: int) -> bool:
        """Whether the item may stand at ``at``: always, or only between word boundaries."""
        end = at + len(self.text)
        within = at > 0 and text[at - 1 : at + 1].isalnum() or end < len(text) and text[end - 1 : end + 1].isalnum()
        return not (self.whole and within)

    def edits(self, text: str, at: int) -> int:
        """Fewest edits between the item and a part of ``text`` that begins near ``at``."""
        n = len(self.text)
        if text.startswith(self.text, max(at, 0)):
            return 0
        if not self.masks:
            for i, c in enumerate(self.text):
                self.masks[c] = self.masks.get(c, 0) | 1 << i
        every, last = (1 << n) - 1, 1 << (n - 1)
        up, down, score, best = every, 0, n, n
        for c in text[max(0, at - self.budget) : at + n + self.budget]:
            same = self.masks.get(c, 0)
            vertical = same | down
            across = (((same & up) + up) ^ up) | same
            more, less = down | (every & ~(across | up)), up & across
            if more & last:
                score += 1
            elif less & last:
                score -= 1
                best = min(best, score)
            more, less = more << 1, less << 1
            up, down = (less | ~(vertical | more)) & every, more & vertical & every
        return best


def _passages(documents: DataFrame, items: list[tuple[int, str]], error_rate: float, min_chars: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        if not shared.value:
            return
        pieces: dict[str, list[tuple[Pattern, int]]] = {}
        for item_id, text in shared.value:
            short = len(text) < min_chars
            pattern = Pattern(item_id, text, 0 if short else int(error_rate * len(text)), short)
            for start, piece in pattern.pieces():
                pieces.setdefault(piece, []).append((pattern, start))
        index = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            index.add_word(piece, (len(piece), owners))
        index.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                text, best, seen = fold(text), {}, set()
                for end, (size, owners) in index.iter(text):
                    for pattern, start in owners:
                        at = end + 1 - size - start
                        # Items are told apart by their text, as several may share an id.
                        if best.get(pattern) == 0 or (pattern, at) in seen:
                            continue
                        seen.add((pattern, at))
                        if not pattern.fits(text, at):
                            continue
                        edits = pattern.edits(text, at)
                        if edits <= pattern.budget:
                            best[pattern] = min(edits, best.get(pattern, edits))
                fewest: dict[int | None, int] = {}
                for pattern, edits in best.items():
                    fewest[pattern.item_id] = min(edits, fewest.get(pattern.item_id, edits))
                rows += [(doc_id, key, item, edits) for item, edits in fewest.items()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "item_id", "edits"])

    slim = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return slim.mapInArrow(search, "doc_id long, text_key long, item_id long, edits long")


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40
) -> DataFrame:
    """``doc_id, text_key, item_id, edits`` for every benchmark item found in a document.

    Case and white space do not count. An item may differ by ``error_rate``
    edits per character; ``edits`` is the fewest found. Items of fewer than
    ``min_chars`` characters must occur without edits and as whole words. Null
    and blank items are left out. Items with a repeated or null id count once per id. Repeated
    documents are each reported. ``text_key`` tells texts with one id apart.
    """
    items = settled(benchmark.select(F.col("item_id").cast("long"), "text").distinct())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = chars // BLOCK_CHARS + 1, []
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").collect()
        folded = [(item_id, text) for item_id, text in ((r.item_id, fold(r.text)) for r in rows) if text]
        passages = _passages(documents, folded, error_rate, min_chars)
        # With several blocks, each is searched before the next is fetched.
        found.append(settled(passages) if blocks > 1 else passages)
    return reduce(DataFrame.union, found)


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id, item_id, edits``."""
    found = benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "edits")
