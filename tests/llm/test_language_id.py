"""Language identification: accuracy on held-out texts, and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadence.llm import language_id
from tests.llm.rows import documents


def test_held_out_accuracy(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    texts = [("the cat sat on the mat", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("les chats", None)]
    model = language_id.train(spark.createDataFrame(texts * 5, "text string, lang string"))
    assert model.languages == ["de", "en"]
    rows = [(1, "The Mat"), (2, None), (3, ""), (4, "12 + 3!"), (5, "und der " * 200_000), (None, "die Katze"), (1, "The Mat")]
    got = language_id.identify(documents(spark, rows), model).select("row.*", "lang_pred", "score").collect()
    assert [r.lang_pred for r in got] == ["en", "und", "und", "und", "de", "de", "en"]
    assert [r.key for r in got] == ["x"] * 7 and got[1].score == 0


def test_nothing_to_learn_from(spark):
    model = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(documents(spark), model).where(F.col("lang_pred") != "und").count() == 0
    assert language_id.identify(documents(spark, []), model).collect() == []


def test_long_texts_score_as_in_one_go(spark, monkeypatch):
    model = language_id.train(spark.createDataFrame([("abc abd", "x"), ("bcd bce", "y")], "text string, lang string"))
    df = documents(spark, [(1, "ab cd e " * 40), (2, "b"), (3, "abd bce")])
    whole = [r.score for r in language_id.identify(df, model).collect()]
    counts = []
    for chunk in (7, 1 << 18):
        monkeypatch.setattr(language_id, "CHUNK", chunk)
        grams = list(language_id._grams(["ab cd e " * 40, "b", "abd bce"], 16))
        counts.append(sorted((int(t), int(g)) for found, whose, _ in grams for g, t in zip(found, whose)))
    assert counts[0] == counts[1] and len(whole) == 3
