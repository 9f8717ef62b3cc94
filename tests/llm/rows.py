"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ba ko ri tu len mo sa vi dor pe na shi gu".split()


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def odd_documents(seed: int = 1) -> list[tuple]:
    """``doc_id, text`` with nulls, blanks, repeats, near copies, odd spaces and a very long text."""
    rng = random.Random(seed)
    rows = [(i, words(rng, rng.randint(1, 120))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(10)]
    rows += [(200 + i, rows[i][1] + " end") for i in range(10)]
    rows += [(300, None), (301, ""), (302, " \t\n "), (303, "Ünï  çödé\n\n  x y   z "), (304, "a" * 3000)]
    rows += [(305, words(rng, 20_000)), (None, "no id here"), (None, None), rows[0], rows[0], (5, "another text")]
    return rows


def documents(spark, rows: list[tuple] | None = None):
    """A documents table with columns whose names the operators use themselves."""
    rows = odd_documents() if rows is None else rows
    wide = [(*r, "x", 1) for r in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, key string, row int")
