"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of labelled texts per language on the executors; only
the summed counts, at most ``2 ** bits`` per language, reach the driver. The
log-probability matrix is broadcast, and texts are scored in numpy, a few
million characters at a time, whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import chunks, read

#: Language of a text without any letter.
UNDETERMINED = "und"
#: N-gram lengths, in characters.
ORDERS = (1, 2, 3)
#: Characters scored at a time.
CHUNK = 1 << 18


@dataclass
class LanguageModel:
    """``weights``: log probability of each n-gram bucket (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 if it is not a letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def _grams(texts: list[str], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of characters and order: buckets of the n-grams, their text's index, and the texts that have letters.

    Letters are lower-cased, and whatever stands between them counts as one space.
    N-grams do not cross from one text to the next.
    """
    table, reach = _letters(), max(ORDERS) - 1
    for a, b in chunks(map(len, texts), CHUNK):
        joined = "\n" + "\n".join(texts[a:b]) + "\n"
        codes = table[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
        owner = np.repeat(np.arange(a, b), [len(t) + 1 for t in texts[a:b]])
        owner = np.append(owner, b - 1)
        kept = (codes != 0) | (np.append(1, codes[:-1]) != 0) | (np.append(-1, owner[:-1]) != owner)
        codes, owner = codes[kept], owner[kept]
        lettered = np.unique(owner[codes != 0])
        for start in range(0, len(codes), CHUNK):
            part, whose = codes[start : start + CHUNK + reach], owner[start : start + CHUNK + reach]
            here, mixed = min(CHUNK, len(codes) - start), np.zeros(len(part), np.uint32)
            for n in ORDERS:
                count = min(here, len(part) - n + 1)
                if count <= 0:
                    break
                mixed = (mixed[:count] * np.uint32(0x9E3779B1)) ^ part[n - 1 : n - 1 + count]
                spread = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits)
                same = whose[:count] == whose[n - 1 : n - 1 + count]
                yield spread[same], whose[:count][same], lettered


def train(labelled: DataFrame, rows_per_language: int = 4000, bits: int = 16) -> LanguageModel:
    """Fit the model on columns ``text`` and ``lang``; rows without either are left out.

    ``rows_per_language`` bounds the training sample: of a language with more
    rows, that many are expected to be taken, chosen by a hash of the text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, buckets = sorted(sizes), 1 << bits
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / sizes[k])])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    at = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(at), buckets), np.int64)
        for batch in batches:
            which = np.array([at[x] for x in batch.column("lang").to_pylist()])
            for grams, texts, _ in _grams(batch.column("text").to_pylist(), bits):
                total += np.bincount(which[texts] * buckets + grams, minlength=total.size).reshape(total.shape)
        language, bucket = np.nonzero(total)
        yield pa.record_batch([language, bucket, total[language, bucket]], ["language", "bucket", "n"])

    counted = sample.mapInArrow(count, "language long, bucket long, n long")
    summed = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((buckets, len(languages)), 0.5)
    counts[summed["bucket"].to_numpy(), summed["language"].to_numpy()] += summed["n"].to_numpy()
    priors = np.log([sizes[k] for k in languages]) - np.log(sum(sizes.values()))
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), priors)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``documents`` in the struct ``row``, with ``lang_pred`` and ``score``.

    ``score`` is the posterior probability of the predicted language, counting
    each character's evidence once. A null text, or one without a letter, gets
    ``und`` and score 0; so does every text if the model knows no language.
    Equal scores go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(F.struct("*").alias("row")).schema
    out = schema.add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            total, lettered = np.zeros((len(texts), len(known.languages))), np.zeros(len(texts), bool)
            for grams, whose, with_letter in _grams(texts, len(known.weights).bit_length() - 1):
                lettered[with_letter] = True
                if len(grams) and known.languages:
                    first = np.flatnonzero(np.append(True, whose[1:] != whose[:-1]))
                    total[whose[first]] += np.add.reduceat(known.weights[grams], first, axis=0, dtype=np.float64)
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known.languages:
                total = total / len(ORDERS) + known.priors
                best = total.argmax(axis=1)
                top = total.max(axis=1, keepdims=True)
                scores = np.where(lettered, 1 / np.exp(total - top).sum(axis=1), 0.0)
                names = [known.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
            yield pa.record_batch([batch.column("row"), pa.array(names, pa.string()), pa.array(scores)], ["row", "lang_pred", "score"])

    return documents.select(F.struct("*").alias("row"), F.col(text).alias("_text")).mapInArrow(score, out)


def held_out(column: str, parts: int, part: int = 2):
    """Whether a document belongs to the held-out part: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    A quarter of the documents, by id, is held out from training.
    """
    documents = read(spark, tables_dir, "documents").withColumn("_out", held_out("doc_id", 4))
    model = train(documents.where(~F.col("_out")))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select(
        "row.doc_id", held_out("row.doc_id", 4).alias("held_out"), "lang_pred", "score"
    )
