"""Byte-pair tokenizers read from a tokenizer file, with the ids of repeated words remembered."""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words remembered by one Python worker, about 200 bytes each.
MAX_WORDS = 1_000_000


def vocabulary(path: str) -> str:
    """The content of a tokenizer file, to send to the workers, which need not see the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(content)


#: Latin letters, then other printable ASCII characters but digits and the apostrophe.
_LETTERS_AND_TAIL = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class Words:
    """Token ids of words, as little-endian 32-bit numbers. Each is computed once, and all are dropped when they are too many.

    The tokenizer must lower-case, drop white space, never join across it, and keep runs of
    letters apart from other characters. Most words are letters with a tail such as a full
    stop. These go to the byte-level model itself, lower-cased and without the tail, which spares
    the tokenizer's own normalisation and splitting and lets `Word`, `word` and `word.` share an entry.
    """

    def __init__(self, content: str):
        self.encode = tokenizer(content).encode_batch_fast
        model = Tokenizer(tokenizer(content).model)
        model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.encode_letters = model.encode_batch_fast
        self.known: dict[str, bytes] = {}

    def ids_of(self, text: str) -> bytes:
        """Token ids of a text."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        parts = {w: (m[1].lower(), m[2]) for w in words if (m := _LETTERS_AND_TAIL.fullmatch(w))}
        self._encode(self.encode_letters, {letters for letters, _ in parts.values()})
        self._encode(self.encode, words.difference(parts).union(tail for _, tail in parts.values()))
        for word, (letters, tail) in parts.items():
            self.known[word] = self.known[letters] + self.known[tail]

    def _encode(self, encode: Callable[..., list[Encoding]], words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        found = [e.ids for e in encode(new, add_special_tokens=False)]
        ids, at = np.array(list(itertools.chain.from_iterable(found)), "<u4").tobytes(), 0
        for word, own in zip(new, found):
            self.known[word] = ids[at : at + 4 * len(own)]
            at += 4 * len(own)


@functools.lru_cache(maxsize=2)
def words_of(content: str) -> Words:
    """The words that this Python worker remembers of a tokenizer."""
    return Words(content)


_UNIT = re.compile(r"(?<=\S)(?= \S)")


def units(text: str) -> list[str]:
    """A text cut where a single space follows and precedes other characters; joined, the parts give the text.

    Byte-level tokenizers cut a text before such a space whatever surrounds it, so
    the parts have the same tokens alone as in the text.
    """
    words = text.split()
    if sum(map(len, words)) + len(words) - 1 != len(text) or not words:
        return _UNIT.split(text) if text else []
    # Every run of white space is a single character here, so each space starts a part.
    parts = text.split(" ")
    return [parts[0], *[" " + p for p in parts[1:]]]
