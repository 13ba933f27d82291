"""Token ids of whole texts from a tokenizer file, with ids of repeated words remembered.

A tokenizer that splits at white space gives a text the ids of its words, one
after another. Where white space stands alone (no two in a row), each space
belongs to the word after it and each line end is a piece of its own, so the
pieces can be encoded separately. Other texts are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np

_ADJACENT = re.compile(r"\s\s")
#: Words remembered in each of two generations; about 250 MB for both.
REMEMBERED = 450_000


class _Words(dict):
    """Ids of words as bytes; the older half goes when it is full."""

    def __init__(self, encode, lead: str):
        super().__init__()
        self.encode, self.lead, self.older = encode, lead, {}
        self.signs = lru_cache(maxsize=10_000)(encode)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            base = word.rstrip(string.punctuation)
            if base != word and base[-1:].isalpha():  # signs after a letter are pieces of their own
                ids = self[base] + self.signs(word[len(base):])
            else:
                ids = self.encode(self.lead + word)
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    A special token's string, such as an end-of-text mark, gets that token's
    id. With ``plain_text`` it is text like any other, so that no document can
    bring control tokens into a training sequence.
    """

    def __init__(self, path: str, plain_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [] if plain_text else [t.content for t in added if t.special]
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.first, self.later = _Words(self.whole, ""), _Words(self.whole, " ")
        self.line_end = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _ADJACENT.search(text) or any(mark in text for mark in self.special):
            return self.whole(text)
        lines = []
        for line in text.split("\n"):
            head, *rest = line.split(" ")
            lines.append(self.first[head] + b"".join(map(self.later.__getitem__, rest)))
        return self.line_end.join(lines)


@lru_cache(maxsize=2)
def encoder(path: str, plain_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same worker."""
    return TextEncoder(path, plain_text)
