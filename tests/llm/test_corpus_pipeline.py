"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.rows import words


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "\u8bed", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def tables(spark, folder: str, docs: list[tuple], items: list[tuple]) -> str:
    columns = "doc_id long, text string, lang string, source string, n_chars long, key string"
    spark.createDataFrame(docs, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", None, len(text or ""), "x"


@pytest.fixture()
def corpus(spark, scratch):
    """Made-up documents: five clean ones, and one or more for each stage to take out."""
    rng = random.Random(4)
    clean = [words(rng, 150) for _ in range(5)]
    item = words(rng, 20)
    docs = [document(i, text) for i, text in enumerate(clean)]
    docs += [document(10, None), document(11, "12 + 3"), document(12, " \n ")]  # no letters
    docs += [document(20, clean[0]), document(21, f"{clean[1]}\n{clean[2]}"), docs[3]]  # nothing but lines seen before
    docs += [document(None, words(rng, 60)), document(40, words(rng, 60) + f" {item} " + words(rng, 60))]
    return tables(spark, scratch, docs, [(1, item), (2, None), (None, "")])


def test_each_stage_takes_out_its_own(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r.n_chars == len(r.text) and r.key == "x" for r in rows)
        left.append(sorted(-1 if r.doc_id is None else r.doc_id for r in rows))
        docs = spark.createDataFrame(rows, docs.schema) if rows else docs
    clean = [-1, 0, 1, 2, 3, 4]
    assert left == [[-1, 0, 1, 2, 3, 3, 4, 20, 21, 40], [-1, 0, 1, 2, 3, 3, 4, 40], [*clean, 40], clean]


def test_whole_run(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in pieces} == {None, 0, 1, 2, 3, 4}
    assert sum(r.length for r in pieces if r.sequence_id == 0) <= 1024


def test_near_copies_leave_one_document(spark):
    text = words(random.Random(6), 400)
    docs = spark.createDataFrame([document(i, text.replace(" ", "  ", i)) for i in (7, 5, 6)] + [document(8, "else")], "doc_id long, text string, lang string, source string, n_chars long, key string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [5, 8]


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [], [])).collect() == []
