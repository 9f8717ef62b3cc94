"""Subword likelihood: every segmentation counted, and word statistics as in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from cadence.llm import likelihood
from tests.llm.rows import documents, odd_documents


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab"]
    p = dict(zip(pieces, np.array([2, 3, 4, 1, 2, 1, 3]) / 16))
    model = likelihood.Lattice(pieces, np.log(list(p.values())))

    def ways(text):
        return [[]] if not text else [[x, *rest] for x in pieces if text.startswith(x) for rest in ways(text[len(x) :])]

    for word in (b"a", b"ab", b"abba", b"babab"):
        probability = {tuple(w): math.prod(p[x] for x in w) for w in ways(b" " + word)}
        total = sum(probability.values())
        assert abs(model.score([word])[0] - math.log(total)) < 1e-9
        used = [sum(q * w.count(x) for w, q in probability.items()) / total for x in pieces]
        assert np.allclose(model.expected([word]), used)


def test_statistics_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON", 50)
    rows, pieces = odd_documents(), {bytes([b]): 1.0 for b in range(256)} | {b"ko": 5.0, b" ba": 5.0}
    training = [r for r in rows if r[0] is not None and r[0] % 2]
    got = likelihood.score_texts(documents(spark, rows), documents(spark, training), pieces).collect()
    counts = Counter(w for _, t in training for w in likelihood.words_of(t))
    total, distinct = counts.total() + len(training), len(counts) + 1
    want = []
    for doc_id, text in rows:
        c = [counts[w] for w in likelihood.words_of(text)] + [len(training)]
        want.append((doc_id or -1, len(c), sum(x > 0 for x in c), total, round(sum(math.log10((x + 1) / (total + distinct + 1)) for x in c), 5)))
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == sorted(want)
    assert all(-math.inf < r.score < 0 for r in got)
    assert likelihood.score_texts(documents(spark, []), documents(spark, []), pieces).collect() == []
