"""The manifest against a plain Merkle tree, and proofs against changed rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadence.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of ``nodes`` and, for each of them, its siblings from left to right and upwards."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for o in owners[i]:
                    proofs[o] += [nodes[j] for j in run if j != i]
        owners = [[o for i in run for o in owners[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain(rows: list[tuple]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof`` of every row."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf(r), r[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    root, upper = climb([tops[g][0] for g in names])
    found = []
    for g, above in zip(names, upper):
        for x, proof in zip(sorted(groups[g], key=lambda x: x[:3]), tops[g][1]):
            found.append((x[3], x[2], tops[g][0], root, sha("".join(proof + above))))
    return found


def rows_of(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i * 7, f"site{i % 3}", "en", 5, f"Text {i}") for i in range(700)]
    rows += [(i, f"s{i}", None, i, "One") for i in range(900, 930)]
    rows += [(rng.randint(-(2**63), 2**63 - 1), "spread", "é", None, "x" * i) for i in range(300)]
    rows += [(5, None, "en", 1, None), (6, None, None, None, "ABC"), (-1, "", "en", 1, ""), (2**63 - 1, "", "en", 1, "É" * 9)]
    # Repeated ids, repeated rows and rows without an id.
    rows += [(14, "site1", "en", 5, "other"), rows[3], rows[3], (None, "site1", "en", 5, "b"), (None, "site1", "en", 5, "a")]
    rng.shuffle(rows)
    return rows


def write(spark, folder: str, rows: list[tuple]) -> str:
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, hash int")
    table.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_matches_a_plain_tree(spark, scratch):
    rows = rows_of(1)
    got = manifest.document_manifest(spark, write(spark, scratch, rows)).collect()
    found = Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got)
    assert found == Counter(plain(rows))
    upper = {r[0]: r[4] not in (None, (r[4] or "").lower()) for r in rows if r[0] not in (None, 14)}
    for r in got:
        if r.doc_id in upper:
            altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and upper[r.doc_id]
            assert r.verified == (r.folded_root == r.root) == (not altered or r.doc_id == 2**63 - 1)


def test_small_tables(spark, scratch):
    one = manifest.document_manifest(spark, write(spark, f"{scratch}/one", [(3, "a", "en", 1, "t")])).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256) for r in one] == [(leaf((3, "a", "en", 1, "t")),) * 3 + (sha(""),)]
    assert manifest.document_manifest(spark, write(spark, f"{scratch}/none", [])).collect() == []


def test_places_without_a_sort(spark):
    rng = random.Random(4)
    ids = sorted({rng.randint(-(2 ** rng.randint(3, 63)), 2 ** rng.randint(3, 63) - 1) for _ in range(3000)})
    rows = spark.createDataFrame([("g", i, str(i)) for i in ids], "group string, id long, hash string")
    placed, largest = manifest.leaf_places(rows.orderBy(F.rand(1)))
    assert largest == len(ids)
    assert sorted((r.id, r.place, r.size) for r in placed.collect()) == [(i, n, len(ids)) for n, i in enumerate(ids)]
