"""Overlaps, last marks and percentiles against brute force, with crowded moments and busy owners."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from cadence.operators import intervals
from cadence.operators.intervals import last_before, overlapping_pairs
from cadence.operators.selection import exact_percentiles


@pytest.mark.parametrize("slot,chunk", [(1, 1000), (50, 3), (50, 1000), (100_000, 10)])
def test_overlaps(spark, slot, chunk):
    rng, rows = random.Random(slot), []
    for who in "abcdefg":
        start = -300
        for _ in range(rng.randint(0, 25)):
            start += rng.randint(1, 60)
            stop = start + rng.choice([0, 0, 5, 40, 400])
            rows.append((who, start, stop))
            start = stop + 1
    rows += [(who, 10_000, 10_000) for who in "hijklmnop"] + [("q", 9_000, 12_000)]
    got = overlapping_pairs(spark.createDataFrame(rows, "who string, start long, stop long"), slot, chunk).collect()
    want = Counter(
        (a[0], b[0], max(a[1], b[1]), min(a[2], b[2])) for a in rows for b in rows if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]
    )
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("bucket", [1, 30, 1_000_000])
def test_last_mark_before_each_event(spark, bucket):
    rng = random.Random(bucket)
    who = ["busy"] * 8 + ["b", "c", "only events"]
    events = [(rng.choice(who), rng.randint(-500, 500), i) for i in range(600)]
    events += [(None, 5, 600), ("b", None, 601), events[0]]
    marks = {(rng.choice([*who[:-1], "only marks"]), rng.randint(-400, 450)) for _ in range(150)}
    got = last_before(
        spark.createDataFrame(events, "who string, at long, id int"),
        spark.createDataFrame([(w, at, f"{w}{at}") for w, at in marks], "who string, at long, mark string"),
        bucket,
    ).collect()
    want = Counter()
    for w, at, i in events:
        before = [m for o, m in marks if o == w and at is not None and m < at]
        want[w, at, i, f"{w}{max(before)}" if before else None] += 1
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("values", [[7], [0, 0, 0, 1], [3, 1, 2] * 40, [2**40, 5, -9, 2**62, 5, 0, 1023, 1024]])
def test_percentiles_of_a_sorted_list(spark, values):
    values = values + random.Random(len(values)).choices(range(5000), k=len(values) * 20) if len(values) > 4 else values
    counts = spark.createDataFrame(list(Counter(values).items()), "value long, times long")
    ordered = sorted(values)
    want = {p: ordered[-(-len(ordered) * p // 100) - 1] for p in range(1, 101)}
    assert exact_percentiles(counts, range(1, 101)) == want
    assert exact_percentiles(counts.limit(0), [50]) == {}


@pytest.mark.parametrize("blocks", [None, 1, 3])
def test_totals_of_two_owners(spark, blocks):
    rng, rows = random.Random(blocks), [("q", -9_000, 12_000), ("z", 20_000, 20_000)]
    for who in "abcdefghij":
        start = -300
        for _ in range(rng.randint(1, 40)):
            start += rng.randint(1, 60)
            stop = start + rng.choice([0, 0, 5, 40, 400])
            rows.append((who, start, stop))
            start = stop + 1
    frame = spark.createDataFrame(rows, "who string, start long, stop long")
    got = intervals._overlap_totals(frame, blocks) if blocks else overlapping_pairs(frame, 30, totals=True)
    assert sorted(map(tuple, got.collect())) == _totals(rows)


def test_totals_are_cut_between_owners(monkeypatch):
    monkeypatch.setattr(intervals, "OVERLAPS_HELD", 5)
    rows = [(who, start, start + 3) for who in "abcde" for start in range(ord(who) % 3, 60, 5)]
    part = pa.table(dict(zip(("who", "start", "stop"), zip(*rows))))
    batches = list(intervals._shared_by_owners(part, part))
    assert len(batches) > 1
    assert sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist()) == _totals(rows)


def _totals(rows):
    shared = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]:
                shared.setdefault((a[0], b[0]), []).append((max(a[1], b[1]), min(a[2], b[2])))
    return sorted((*who, len(x), sum(stop - start for start, stop in x), min(x)[0]) for who, x in shared.items())
