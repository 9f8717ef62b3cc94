"""How probable a text is, over all ways to write it in subwords.

A word may be cut into vocabulary pieces in many ways; a forward recursion in log
space adds up their probabilities. The vocabulary and its first weights come from
an existing tokenizer file; expectation-maximization over all distinct training
words then fits the pieces' probabilities. A training word is also a piece of its
own: its count, less a discount, over all tokens. What the discounts free goes to
the other segmentations, which is what unseen words live on.

Texts stay with their language and subject: after a word's first use it is likelier
to come again. So these probabilities are the start of an urn that gets a copy of
every word drawn, and ``MEMORY`` is how many words of a text weigh as much as the
corpus. The urn's probability depends on the counts of a text's words alone.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import chunks, read, settled
from cadence.llm.language_id import held_out

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Longest piece in bytes; slots of the piece table, as a power of two.
LONGEST, SLOT_BITS = 16, 20
#: Commonest training words that every task knows; counts of the others are joined.
COMMON = 200_000
#: Words of a text that weigh as much as the whole corpus.
MEMORY = 800.0
#: Words whose probability a worker keeps before it starts anew.
KEPT_WORDS = 400_000


def vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece file with their weight: a leading space starts a word.

    A merge-based file scores a piece by its rank, which weighs as one over the
    rank. A-Z is lower-cased. Every single byte is a piece, so any text has a
    probability.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
        special = model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        if not special and len(piece) <= LONGEST and b" " not in piece[1:]:
            weights[piece] = weights.get(piece, 0) + 1 / (2 - min(0, model.get_score(i)))
    return weights


@dataclass
class Lattice:
    """Log probabilities of the pieces."""

    pieces: list[bytes]
    log: np.ndarray

    def __post_init__(self):
        self.keys = np.zeros((1 << SLOT_BITS) + 64, np.uint64)
        self.ids = np.full(len(self.keys), -1, np.int32)
        self.reach = 1
        for i, piece in enumerate(self.pieces):
            key = 0
            for b in piece:
                key = (key * int(BASE) + b + 1) % 2**64
            slot = (key * int(BASE) % 2**64) >> (64 - SLOT_BITS)
            start = slot
            while self.ids[slot] >= 0:
                slot += 1
            self.keys[slot], self.ids[slot] = key, i
            self.reach = max(self.reach, slot - start + 1)

    def _edges(self, words: np.ndarray) -> np.ndarray:
        """For words of one length, as rows of bytes: the piece that ends at [., end, size - 1], or -1."""
        count, n = words.shape
        found = np.full((count, n, min(n, LONGEST)), -1, np.int32)
        key = np.zeros((count, n), np.uint64)
        power = 1
        for size in range(1, found.shape[2] + 1):
            # The key of the last ``size`` bytes: one more byte in front of the shorter one.
            key = key[:, 1:] if size > 1 else key
            key = key + (words[:, : n - size + 1].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
            power = power * int(BASE) % 2**64
            slot = ((key * BASE) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            ids = found[:, size - 1 :, size - 1]
            for step in range(self.reach):
                hit = self.keys[slot + step] == key
                ids[hit] = self.ids[slot + step][hit]
        return found

    def _forward(self, edges: np.ndarray, log: np.ndarray) -> np.ndarray:
        """Log probability of the first 0, 1, ... bytes of each word, over all segmentations."""
        count, n, longest = edges.shape
        total = np.full((count, n + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, n + 1):
            size = min(end, longest)
            ways = log[edges[:, end - 1, :size]] + total[:, end - size : end][:, ::-1]
            top = ways.max(axis=1)
            total[:, end] = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
        return total

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.array([len(w) + 1 for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(same):
                n = int(lengths[same[0]])
                step = max(1, (1 << 18) // n)
                for start in range(0, len(same), step):
                    part = same[start : start + step]
                    joined = b"".join(b" " + words[i] for i in part)
                    yield part, np.frombuffer(joined, np.uint8).reshape(len(part), n)

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, together with the space that starts it."""
        log, out = np.append(self.log, -np.inf), np.zeros(len(words))
        for part, rows in self._by_length(words):
            out[part] = self._forward(self._edges(rows), log)[:, -1]
        return out

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used in the words, on average over their segmentations."""
        log, out = np.append(self.log, -np.inf), np.zeros(len(self.log) + 1)
        for part, rows in self._by_length(words):
            edges = self._edges(rows)
            count, n, longest = edges.shape
            before = self._forward(edges, log)
            after = np.full((count, n + 1), -np.inf)
            after[:, n] = -before[:, n]
            for end in range(n, 0, -1):
                size = min(end, longest)
                ids = edges[:, end - 1, :size]
                ways = log[ids] + after[:, end, None]
                used = np.exp(ways + before[:, end - size : end][:, ::-1])
                out += np.bincount(ids.ravel() % len(out), used.ravel(), minlength=len(out))
                ahead = after[:, end - size : end]
                np.logaddexp(ahead, ways[:, ::-1], out=ahead)
        return out[:-1]


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n`` over the whole texts of ``documents``."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
                if len(counts) > KEPT_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = documents.select("text").mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame, pieces: dict[bytes, float], rounds: int = 2) -> Lattice:
    """Fit the pieces' probabilities to the distinct words of ``counts``."""
    names, weights = list(pieces), np.array(list(pieces.values()))
    context = counts.sparkSession.sparkContext
    model = Lattice(names, np.log(weights / weights.sum()))
    for _ in range(rounds):
        shared = context.broadcast(model)

        def expect(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(shared.value.log))
            for batch in batches:
                used += shared.value.expected(batch.column("word").to_pylist())
            ids = np.flatnonzero(used)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(used[ids])], ["piece", "used"])

        summed = counts.select("word").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toArrow()
        used = np.full(len(names), 0.01)
        used[summed["piece"].to_numpy()] += summed["used"].to_numpy()
        model = Lattice(names, np.log(used / used.sum()))
    return model


def _least_common(counts: DataFrame) -> int:
    """The smallest count that at most :data:`COMMON` words reach, found without ranking the words."""
    least, words = 1, 0
    for n, times in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        least, words = n, words + times
        if words > COMMON:
            return n + 1
    return least


def score_texts(documents: DataFrame, training: DataFrame, pieces: dict[bytes, float]) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents``.

    Tokens are the words of a text and one end. ``score`` is the log10
    probability of the text under the subword model, ``base_score`` under a word
    model with add-one smoothing, both fitted to the texts of ``training``. A
    null text is empty; repeated rows are each scored.
    """
    counts = settled(word_counts(training))
    texts = training.count()
    distinct, total, once, twice = counts.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    # The usual absolute discount, and the shares of the other segmentations and of the end of a text.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    mass = total + texts + 2
    open_share, end_share = (discount * distinct + 1) / mass, (texts + 1) / mass
    model = fit(counts, pieces)
    common = counts.where(F.col("n") >= _least_common(counts)).toArrow()
    common = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    shared = documents.sparkSession.sparkContext.broadcast((model, common))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common = shared.value
        words = list(common)
        n = np.array(list(common.values()), float)
        weight = MEMORY * ((n - discount) / mass + open_share * np.exp(model.score(words)))
        known = dict(zip(words, zip(np.log10(n + 1).tolist(), weight.tolist(), np.log(weight).tolist())))
        open_: dict[bytes, float] = {}
        for batch in batches:
            doc_ids, column = batch.column("doc_id").to_pylist(), batch.column("text")
            for a, b in chunks((len(t.as_py() or "") for t in column), 1 << 21):
                texts = [Counter(words_of(t.as_py())) for t in column[a:b]]
                if len(open_) > KEPT_WORDS:
                    open_ = {}
                new = list({w for text in texts for w in text if w not in known and w not in open_})
                open_.update(zip(new, model.score(new).tolist()))
                rows = []
                for doc_id, text in zip(doc_ids[a:b], texts):
                    size, found, base, full, rare = text.total(), 0, 0.0, 0.0, []
                    for word, times in text.items():
                        if word in known:
                            log, weight, first = known[word]
                            found += times
                            base += times * log
                            full += first
                            if times > 1:
                                full += math.lgamma(weight + times) - math.lgamma(weight + 1)
                        else:
                            rare.append({"word": word, "open": open_[word], "times": times})
                    full -= math.lgamma(MEMORY + size + 1) - math.lgamma(MEMORY)
                    rows.append((doc_id, size + 1, found, base, full, rare))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    item = pa.struct([("word", pa.binary()), ("open", pa.float64()), ("times", pa.int64())])
    types = [*[pa.int64()] * 3, *[pa.float64()] * 2, pa.list_(item)]
    names = ["doc_id", "n_tokens", "known", "base", "full", "rare"]
    schema = (
        "doc_id long, n_tokens long, known long, base double, full double, "
        "rare array<struct<word: binary, open: double, times: long>>"
    )
    scored = settled(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    weight = F.coalesce((F.col("n") - discount) / mass, F.lit(0.0)) + open_share * F.exp("open")
    first = F.when(F.col("n").isNull(), F.col("open") + math.log(open_share * MEMORY)).otherwise(F.log(weight * MEMORY))
    again = F.when(
        F.col("times") > 1,
        F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0), lambda x, i: x + F.log(i + weight * MEMORY)),
    ).otherwise(0.0)
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more"),
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"),
        F.sum(first + again).alias("more_full"),
    )
    zero = F.lit(0)
    base = F.col("base") + F.coalesce("more_base", zero) + math.log10(texts + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", zero) + int(texts > 0)).alias("n_known"),
        F.lit(total + texts).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * math.log10(total + texts + distinct + (texts > 0) + 1)).alias("base_score"),
        ((F.col("full") + F.coalesce("more_full", zero) + math.log(end_share * MEMORY)) / math.log(10)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document; a seventh of them, by id, is held out from training."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = score_texts(documents, documents.where(~held_out("doc_id", 7)), pieces)
    return found.withColumn("held_out", held_out("doc_id", 7))
