"""Repeated passages against a brute-force version, byte by byte."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cadence.llm.repeats import drop_repeats
from tests.llm.rows import documents, odd_documents


def plain(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(t)))
        out.append((doc_id or -1, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("size", [25, 60, 400])
def test_matches_brute_force(spark, size):
    rng = random.Random(5)

    def letters(low, high):
        return "".join(rng.choices("abcdefgh ", k=rng.randint(low, high)))

    shared = [letters(60, 150) for _ in range(6)]
    rows = [(d, t and t[:4000]) for d, t in odd_documents()]
    rows += [(1000 + i, letters(0, 80) + rng.choice(shared)[rng.randint(0, 20) :] + letters(0, 80)) for i in range(150)]
    rows += [(2000 + i, "ab" * rng.randint(10, 300) + rng.choice("xyz") + "é" * rng.randint(3, 300)) for i in range(20)]
    got = drop_repeats(documents(spark, rows), size).select("row.*", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(rows, size)


def test_empty_table(spark):
    assert drop_repeats(documents(spark, [])).collect() == []
