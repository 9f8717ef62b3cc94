"""Similar lines against a brute-force join."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from cadence.llm import line_dedup
from cadence.llm.line_dedup import character_parity, drop_repeated_lines, edits_within, line_links
from tests.llm.rows import documents, words


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(5000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(2))
        most = rng.randint(0, 4)
        assert edits_within(a, b, most) == (distance(a, b) if distance(a, b) <= most else None)


def test_one_edit_flips_at_most_two_parities():
    rng, pairs = random.Random(3), [("", ""), ("", "é"), ("a", "")]
    for _ in range(300):
        a = "".join(rng.choices("ab é語😀", k=rng.randint(1, 30)))
        at = rng.randrange(len(a))
        pairs.append((a, a[:at] + rng.choice(["", "x", "ß", "語"]) + a[at + rng.randint(0, 1) :]))
    before, after = (character_parity(pa.array(["skipped", *texts])[1:]).to_pylist() for texts in zip(*pairs))
    for (a, b), x, y in zip(pairs, before, after):
        assert [x >> (ord(c) & 63) & 1 for c in "ab "] == [a.count(c) % 2 for c in "ab "] or not a.isascii()
        assert ((x ^ y) & (1 << 64) - 1).bit_count() <= (0 if a == b else 2)


def test_links_match_brute_force(spark):
    rng, lines = random.Random(2), []
    for _ in range(12):
        line = words(rng, 6)
        for _ in range(8):
            chars = list(line)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(chars))
                chars[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            lines.append("".join(chars))
    lines = sorted({x for x in lines if len(x) >= 10 and x.strip()})
    links = line_links(documents(spark, list(enumerate(lines))), 2, 10)
    ids = {r.id: r.line for r in spark.createDataFrame([(x,) for x in lines], "line string").select("line", F.xxhash64("line").alias("id")).collect()}
    got = {(*sorted((ids[r.a], ids[r.b])), r.edits) for r in links.where("edits is not null").collect()}
    assert got == {(*p, distance(*p)) for p in itertools.combinations(lines, 2) if distance(*p) <= 2}


def test_first_line_stays(spark):
    line = "a line that is long enough to be compared"
    rows = [(2, f"{line}\nnew\n\nnew"), (1, line + "!"), (3, line), (4, None), (5, ""), (1, line + "!"), (6, "x" * 5000)]
    got = drop_repeated_lines(documents(spark, rows)).select("row.doc_id", "row.text", "found.lines", "found.removed", "row.key").collect()
    assert sorted(tuple(r)[:4] for r in got if r.doc_id not in (1, 6)) == [(2, "new\n", 3, 2), (3, "", 1, 1), (4, None, 0, 0), (5, "", 0, 0)]
    assert {r.text for r in got if r.doc_id == 1} == {line + "!"} and all(r.key == "x" for r in got)
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_lines_with_changed_words_match_brute_force(spark):
    rng, lines = random.Random(5), set()
    for size in (8, 9, 10, 25, 60, 130):
        for _ in range(3):
            line = words(rng, size).split()
            for _ in range(12):
                changed = list(line)
                for _ in range(rng.randint(0, 2 + size // 15)):
                    changed[rng.randrange(len(changed))] = words(rng, 1)
                at = rng.randrange(len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choice([[], [words(rng, 1)]])
                lines.add("  ".join(changed))
    lines = sorted(x for x in lines if len(x) >= 10)
    links = line_links(documents(spark, list(enumerate(lines))), 2, 10)
    ids = {r.id: r.line for r in spark.createDataFrame([(x,) for x in lines], "line string").select("line", F.xxhash64("line").alias("id")).collect()}
    got = {tuple(sorted((ids[r.a], ids[r.b]))): r.words for r in links.where("words is not null").collect()}
    want = {}
    for a, b in itertools.combinations(lines, 2):
        x, y = sorted((a.split(), b.split()), key=len)
        if len(y) - len(x) > 1 or len(x) < 8:
            continue
        gaps = [y] if len(x) == len(y) else [y[:i] + y[i + 1 :] for i in range(len(y))]
        apart = min(sum(p != q for p, q in zip(x, g)) for g in gaps) + len(y) - len(x)
        if apart <= min(2 + len(x) // 20, len(x) // 8):
            want[a, b] = apart
    assert len(want) > 100 and got == want


def test_common_segment_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    start = "one two three four five six seven eight nine ten eleven twelve "
    rows = [(i, start + f"{i} {i} {i % 2} end") for i in range(60)]
    links = line_links(documents(spark, rows))
    assert links.where("words is not null").count() == 2 * 30 * 29 // 2


def test_lines_go_if_any_similar_one_comes_first(spark, monkeypatch):
    """Near copies whose first line may be too far from later ones, so a few leaders do not settle all."""
    monkeypatch.setattr(line_dedup, "LEADERS", 2)
    monkeypatch.setattr(line_dedup, "BLOCK", 9)
    rng, rows = random.Random(9), []
    for group in range(4):
        line = words(rng, 16).split()
        for _ in range(25):
            line = list(line)
            line[rng.randrange(7, 16)] = words(rng, 1)
            rows.append((len(rows) if group else rng.choice([None, 500, 501]), " ".join(line)))
    order = list(range(len(rows)))
    rng.shuffle(order)
    rows = [(doc_id if doc_id is None or doc_id >= 500 else order[doc_id], text) for doc_id, text in rows]
    table = documents(spark, rows)
    got = {(r.doc_id, r.text) for r in drop_repeated_lines(table).where("found.removed = 0").select("row.doc_id", "row.text").collect()}
    key = {r.text: r.doc for r in table.select("text", line_dedup.row_key("doc_id", "text").alias("doc")).collect()}
    placed = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, key[r[1]]))
    want = set()
    for i, (doc_id, text) in enumerate(placed):
        x = text.split()
        if not any(sum(p != q for p, q in zip(x, other.split())) <= 2 for _, other in placed[:i]):
            want.add((doc_id, text))
    assert got == want and len(want) < 60
