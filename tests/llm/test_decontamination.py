"""Benchmark items in made-up documents: exact, changed, and absent."""

from __future__ import annotations

import random

from cadence.llm import decontamination
from cadence.llm.decontamination import Pattern, benchmark_passages
from tests.llm.rows import documents, odd_documents, words


def test_finds_items_with_few_edits(spark):
    rng = random.Random(4)
    items = [(i, words(rng, 12)) for i in range(20)] + [(50, None), (51, "short"), (None, words(rng, 12))]
    near = items[3][1][:20] + "##" + items[3][1][21:]
    far = "".join(c if i % 6 else "#" for i, c in enumerate(items[4][1]))
    rows = odd_documents() + [
        (900, "ab " + items[1][1].upper().replace(" ", "\n ") + " cd"),
        (901, near),
        (902, far),
        (903, items[5][1] * 2 + items[6][1]),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_passages(documents(spark, rows), bench).collect()}
    assert got == {(900, 1): 0, (901, 3): 2, (903, 5): 0, (903, 6): 0}
    assert benchmark_passages(documents(spark, []), bench).collect() == []
    assert benchmark_passages(documents(spark), bench.where("false")).collect() == []


def test_short_items_count_unchanged_and_as_whole_words(spark):
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "two cats"), (3, " ")], "item_id long, text string")
    rows = [(1, "Q: who  wrote Hamlet? A"), (2, "who wrote Hamlex?"), (3, "two catsuits, two cats"), (4, "two catsuits"), (5, "atwo cats")]
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(documents(spark, rows), bench).collect()}
    assert got == {(1, 1, 0), (3, 2, 0)}


def test_items_that_share_an_id_are_all_found(spark):
    """The items begin alike, so their pieces meet at the same place."""
    start = "the quick brown fox jumps over the lazy dog and then "
    ends = ["sleeps until the sun is up again", "runs back home through the dark wood", "eats all the cheese in the old barn", "sings"]
    bench = [(1, start + ends[0]), (1, start + ends[1]), (None, start + ends[2]), (None, start + ends[3] * 9)]
    rows = [(i, f"before {text} after") for i, (_, text) in enumerate(bench)] + [(9, start)]
    found = benchmark_passages(documents(spark, rows), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.edits) for r in found) == [(0, 1, 0), (1, 1, 0), (2, 0, 0), (3, 0, 0)]


def test_blocks_are_fetched_and_searched_one_by_one(spark, monkeypatch):
    rng, steps = random.Random(8), []
    items = [(i, words(rng, 12)) for i in range(60)]
    search, settle = decontamination._passages, decontamination.settled
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", sum(len(t) for _, t in items) // 3)
    monkeypatch.setattr(decontamination, "_passages", lambda docs, block, *a: steps.append(len(block)) or search(docs, block, *a))
    monkeypatch.setattr(decontamination, "settled", lambda frame: steps.append("kept") or settle(frame))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_passages(documents(spark, items), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(i, i, 0) for i in range(60)]
    sizes = steps[1::2]
    assert steps[::2] == ["kept"] * (len(sizes) + 1) and sum(sizes) == 60 and max(sizes) < 40


def test_edits_match_brute_force():
    rng = random.Random(6)

    def plain(pattern, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row)

    for _ in range(2000):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        assert Pattern(1, pattern, 20).edits(text, 0) == plain(pattern, text)
