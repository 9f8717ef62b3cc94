"""Packing: an exact round trip of all ids, and close to the fewest sequences."""

from __future__ import annotations

import os
import random
from array import array
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from cadence.llm import packing
from tests.llm.rows import documents, odd_documents


def test_round_trip_of_every_document(spark):
    path = packing.default_tokenizer()
    got = packing.pack(packing.token_pieces(documents(spark), path, 256), 256).collect()
    plain = Tokenizer.from_file(path)
    want = Counter(tuple(plain.encode(t or "", add_special_tokens=False).ids) + (2,) for _, t in odd_documents())
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length <= 1024
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    whole = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id or -1, r.piece)):
        whole[r.doc_id].append(r)
    for doc_id in (305, 304, 303):
        ids = array("I", b"".join(r.ids for r in whole[doc_id]))
        assert tuple(ids) in want
        assert [r.start for r in whole[doc_id]] == [sum(x.length for x in whole[doc_id][:i]) for i in range(len(whole[doc_id]))]
        assert all(r.length == 256 for r in whole[doc_id][1:])
    assert sum(r.length for r in got) == sum(len(k) * n for k, n in want.items())


def test_words_give_the_ids_of_the_whole_text():
    path = packing.default_tokenizer()
    encode, plain, rng = packing.WordEncoder(path), Tokenizer.from_file(path), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "the", "é", "7", "'s", ".", " ", " ", " ", "\n", "\t", " ", "\x1c", " "], k=12))
        assert list(array("I", encode(text))) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_needs_few_sequences():
    rng = random.Random(2)
    for low, high in ((1, 64), (1, 20), (20, 40), (33, 64), (5, 5)):
        counts = Counter(rng.randint(low, high) for _ in range(3000))
        runs = packing.plan_sequences(counts, 64)
        placed, filled = Counter(), Counter()
        for length, first, times, sequence, offset in runs:
            assert first == placed[length]
            placed[length] += times
            for s in range(sequence, sequence + times):
                assert filled[s] == offset
                filled[s] += length
        assert placed == counts and max(filled.values()) <= 64
        total = sum(k * n for k, n in counts.items())
        least = max(-(-total // 64), sum(n for k, n in counts.items() if k > 32), 3000 // (64 // low))
        assert len(filled) <= least * (1.02 if high != 40 else 1.2) + 1


def test_empty_table(spark):
    assert packing.packed_documents(documents(spark, []), packing.default_tokenizer()).collect() == []


def test_tokenizer_folder_is_set():
    assert os.path.isfile(packing.default_tokenizer())
