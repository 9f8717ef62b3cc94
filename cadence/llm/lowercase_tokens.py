"""Token ids of whole texts by a lower-casing BPE tokenizer with word ends.

White space separates words in such a tokenizer and leaves no ids, so the ids of
a text are those of its words in a row. Each worker keeps the ids of words it has
seen. A new word of plain letters is merged by the faster of the two BPE
libraries; everything else goes to the tokenizer itself.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

#: Words of Latin letters, the accented ones of two bytes included, and the punctuation that may
#: follow them; the tokenizer parts the two.
PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")
#: Stands for the end of a word. No UTF-8 text holds this byte.
WORD_END = b"\xff"
#: Words that a worker keeps before it starts anew, and the longest word kept.
KEPT_WORDS, KEPT_LENGTH = 500_000, 48


def merge_table(tokenizer) -> dict[bytes, int]:
    """The vocabulary of ``tokenizer`` as bytes, with word ends as :data:`WORD_END`."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    # Such files write a byte as its character if that is visible, and else as one from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    table = {}
    for token, i in tokenizer.get_vocab().items():
        if token not in special:
            word = token.removesuffix("</w>")
            table[bytes(map(byte.get, word)) + WORD_END * (word != token)] = i
    return table


class LowercaseEncoder:
    """Encodes whole texts with the tokenizer file ``path``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = tiktoken.Encoding("file", pat_str=r".+", mergeable_ranks=merge_table(self.tokenizer), special_tokens={})
        self.known: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, word: bytes) -> bytes:
        plain = PLAIN.fullmatch(word)
        if not plain:
            ids = self._whole(word.decode())
        elif plain[2]:
            ids = b"".join(self.known.get(part) or self._learn(part) for part in plain.groups())
        else:
            lower = word if word.isascii() else word.decode().lower().encode()
            ids = array("I", self.merges._encode_single_piece(lower + WORD_END)).tobytes()
        if len(word) <= KEPT_LENGTH:
            self.known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if "<|" in text:  # may be a special token, which is found before letters are lowered
            return self._whole(text)
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        words = text.encode("utf-8", "replace").lower().split()
        found = list(map(self.known.get, words))
        if None in found:
            found = [self.known.get(w) or self._learn(w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


@cache
def encoder(path: str) -> LowercaseEncoder:
    """One encoder for all tasks of a worker, so that known words stay known."""
    return LowercaseEncoder(path)
