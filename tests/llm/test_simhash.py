"""SimHash fingerprints and groups against a brute-force version."""

from __future__ import annotations

import itertools
import random

import xxhash

from cadence.llm import simhash
from tests.llm.rows import documents, odd_documents


def plain_fingerprint(text: str | None, width: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: set[int], radius: int) -> dict[int, int]:
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(values), 2):
        if ((a ^ b) % 2**64).bit_count() <= radius:
            parent[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_groups_match_brute_force(spark):
    rows = odd_documents()
    got = simhash.near_duplicates(documents(spark), width=4, radius=4).collect()
    prints = [(d, plain_fingerprint(t, 4)) for d, t in rows]
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64) for r in got) == sorted((d or -1, f) for d, f in prints)
    group = components({f for _, f in prints}, 4)
    first = {}
    for d, f in prints:
        first[group[f]] = min(first.get(group[f], 10**9), 10**9 if d is None else d)
    for r in got:
        want = first[group[r.fingerprint % 2**64]]
        assert r.component_id == (None if want == 10**9 else want)


def test_masks_cover_every_pair_in_the_radius():
    masks = [m % 2**64 for m in simhash.covering_masks(2)]
    for r in (1, 2):
        for bits in itertools.combinations(range(64), r):
            apart = sum(1 << b for b in bits)
            assert any(not m & apart for m in masks)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SMALL", 4)
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(3)]
    values = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(150)}
    values = {v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_pairs(df, 4).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    assert len(links) < len(values) ** 2 / 6
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    assert {v: find(v) for v in values} == components(values, 4)


def test_top_bit_counts_as_one_bit(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SMALL", 1)
    df = spark.createDataFrame([(6,), (7 - (1 << 63),)], "fingerprint long")
    assert len(simhash.near_pairs(df, 4).collect()) == 1


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
