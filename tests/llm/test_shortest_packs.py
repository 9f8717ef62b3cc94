"""Shortest pack first: an exact round trip of all ids, and no padding."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from cadence.llm import shortest_packs
from cadence.llm.lowercase_tokens import LowercaseEncoder
from tests.llm.rows import documents, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(got: list, rows: list[tuple], capacity: int) -> dict[int, int]:
    """Every id of every row lies in exactly one piece, and sequences have no gaps. Returns their sizes."""
    plain = Tokenizer.from_file(PATH)
    texts = defaultdict(list)
    for doc_id, text in rows:
        texts[doc_id].append(array("I", plain.encode(text or "", add_special_tokens=False).ids + [1]))
    pieces, sequences = defaultdict(Counter), defaultdict(list)
    for r in got:
        pieces[r.doc_id][r.doc_tokens, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, all_ids in texts.items():
        covered = sum(n * length for (_, _, length, _), n in pieces[doc_id].items())
        assert covered == sum(map(len, all_ids))
        for tokens, start, length, crc in pieces[doc_id]:
            ends = [ids for ids in all_ids if len(ids) == tokens]
            assert crc in [zlib.crc32(ids[start : start + length].tobytes()) for ids in ends]
        if len(all_ids) == 1:
            at = 0
            for _, start, length, _ in sorted(pieces[doc_id]):
                assert start == at
                at += length
    sizes = {}
    for key, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        sizes[key] = at
    assert max(sizes.values()) <= capacity
    return sizes


def test_round_trip_without_padding(spark):
    rows = odd_documents()
    for capacity in (256, 2048):
        got = shortest_packs.pack_documents(documents(spark), PATH, capacity).collect()
        sizes = check(got, rows, capacity)
        short = [n for n in sizes.values() if n < capacity]
        assert all(n & (n - 1) == 0 for n in short) and len(short) < capacity.bit_length()


def test_few_documents_are_cut(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["sun", "tree", "river"], k=rng.randint(1, 300)))) for i in range(3000)]
    got = shortest_packs.pack_documents(documents(spark, rows), PATH, 512).collect()
    sizes = check(got, rows, 512)
    assert sum(n < 512 for n in sizes.values()) <= 9
    assert len(got) <= len(rows) + len(sizes)


def test_equal_lengths_that_never_fit_together(spark):
    rows = [(i, "tree " * 300) for i in range(200)]
    sizes = check(shortest_packs.pack_documents(documents(spark, rows), PATH, 512).collect(), rows, 512)
    assert sum(n < 512 for n in sizes.values()) <= 9


def test_patterns_hold_every_piece():
    rng = random.Random(2)
    for low, high in ((1, 64), (1, 20), (20, 40), (33, 64), (5, 5)):
        counts = Counter(rng.randint(low, high) for _ in range(3000))
        patterns = shortest_packs.packing_patterns(counts, 64)
        placed = Counter()
        for pattern, n in patterns:
            assert sum(pattern) <= 64 and list(pattern) == sorted(pattern, reverse=True)
            for length in pattern:
                placed[length] += n
        assert placed == counts


def test_words_give_the_ids_of_the_whole_text():
    encode, plain, rng = LowercaseEncoder(PATH), Tokenizer.from_file(PATH), random.Random(5)
    parts = ["a", "The", "é", "À", "ÿ", "Σ", "İ", "7", "'s", "'", ".", ",", "-", " ", " ", " ", "\n", "\x1c", "\x85", "́"]
    parts += ["</w>", "<", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "中", "ß", "​", " "]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=12))
        assert list(array("I", encode(text))) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_empty_table(spark):
    assert shortest_packs.pack_documents(documents(spark, []), PATH).collect() == []
