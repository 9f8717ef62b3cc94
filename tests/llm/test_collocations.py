"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from cadence.llm import collocations
from tests.llm.rows import documents


def plain(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        kept = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = defaultdict(int)
        for p in kept:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], f[p])
        rows = []
        for p in kept:
            cuts = [(1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if inside[p] < f[p]:
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


def text_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    parts = ["New", "york", "city", "the", "of", "é", "Ünï", " ", "x", "\x1c", "big", "apple", "tree"]
    joints = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?! "]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(parts) + rng.choice(joints) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "de", None, "und"]), text))
    rows += [("en", None), (None, None), ("en", ""), ("fr", "never often"), rows[0], rows[0]]
    rows.append(("en", "the big apple tree " * 5000))
    return rows


def test_matches_plain_counts(spark, monkeypatch):
    rows = text_rows(1)
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, times int").repartition(5)
    got = [tuple(r) for r in collocations.collocations(table, 20, 200).collect()]
    assert sorted(got) == sorted(plain(rows, 20, 200))
    # Tasks that count few words at a time, number few of them and cut texts into small parts.
    monkeypatch.setattr(collocations, "PART", 50)
    words = [w for t in ("a b. c" * 99, "", None, "x" * 500) for part in collocations._words(t) for w in part]
    monkeypatch.setattr(collocations, "PART", 1 << 22)
    assert words == [w for t in ("a b. c" * 99, "", None, "x" * 500) for part in collocations._words(t) for w in part]


def test_tasks_hand_on_equal_windows_once(monkeypatch):
    names = ["lang", *collocations.WORDS, "times"]
    windows = [("en", "a", "b", None, None, None), ("en", "a", None, None, None, None), ("de", "a", "b", None, None, None)]
    tables = [pa.table([pa.array(c) for c in zip(*((*w, i) for w in windows))], names) for i in range(50)]
    tables = [t.cast(pa.schema([(n, pa.string()) for n in names[:-1]] + [("times", pa.int64())])) for t in tables]

    def handed_on():
        return [tuple(r.values()) for t in collocations._added_up(tables) for r in t.select(names).to_pylist()]

    once = {(*w, sum(range(50))) for w in windows}
    assert len(handed_on()) == 3 and set(handed_on()) == once
    # Few windows kept at a time: they come in parts, and none is lost.
    monkeypatch.setattr(collocations, "KEPT", 5)
    total = Counter()
    for *window, times in handed_on():
        total[tuple(window)] += times
    assert {(*w, n) for w, n in total.items()} == once


def test_counts_that_pass_64_bits(spark, monkeypatch):
    big = 10**13
    windows = [("en", "a", "b", None, None, None, big), ("en", "a", None, None, None, None, big), ("en", "b", None, None, None, None, big)]
    columns = "lang string, w1 string, w2 string, w3 string, w4 string, w5 string, times long"
    monkeypatch.setattr(collocations, "longest_windows", lambda texts, least: spark.createDataFrame(windows, columns))
    (row,) = collocations.collocations(documents(spark, []).withColumnRenamed("key", "lang")).collect()
    assert (row.a, row.l, row.r, row.n, row.score) == (big, 2 * big, big, 3 * big, 1500)


def test_no_frequent_phrase(spark):
    table = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations.collocations(table).collect() == []
    assert collocations.collocations(table.limit(0)).collect() == []
