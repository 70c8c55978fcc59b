"""Subword ids of whole texts, encoding each distinct word once.

Works with tokenizers whose ids for a text are those of its words between
white space, one after the other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from watchlens.llm.words import Words, find_words, hash_words

# Distinct words remembered by a worker process; beyond it, it starts afresh.
MAX_WORDS = 1_000_000


def _strings(words: Words, chosen: np.ndarray) -> list[str]:
    """The chosen words as strings, decoded all at once."""
    start, sizes = words.start[chosen], words.end[chosen] - words.start[chosen] + 1
    ends = np.cumsum(sizes)
    at = np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1])
    joined = np.append(words.data, np.uint8(32))[np.minimum(at, len(words.data))]
    joined[ends - 1] = 32
    return joined[:-1].tobytes().decode().split(" ")


def flatten(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and the size of each list."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


class WordEncoder:
    """Remembers the ids of words by their hashes.

    ``encode`` takes words and returns all their ids in one array, and how many each word has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # in order
        self.slots = np.zeros(0, dtype=np.int32)  # the place of each hash's word in ``ends``
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.encode(words)
        ends = self.ends[-1] + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.ends[-1]:ends[-1]] = ids
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.slots = np.insert(self.slots, at, len(self.slots) + order)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.ends = np.concatenate([self.ends, ends])

    def spell(self, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the chosen words in one array, and the edges of each word in it."""
        codes, distinct = pd.factorize(hash_words(words._replace(start=words.start[chosen], end=words.end[chosen]), fold=False))
        if len(self.slots) + len(distinct) > MAX_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            where = np.empty(len(distinct), dtype=np.int64)
            where[codes[::-1]] = chosen[::-1]  # a place where each distinct word occurs
            self._learn(distinct[new], _strings(words, where[new]))
            at = np.searchsorted(self.hashes, distinct)
        slots = self.slots[at][codes]
        starts, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the edges of each text in it."""
        words = find_words(texts)
        ids, ends = self.spell(words, np.arange(len(words.start)))
        return ids, ends[words.first]


# What the tokenizer's words are split into before subwords are found.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
JOINED = 500


def count_parts(words: list[str]) -> list[int]:
    """How many parts each word has; one of the letters A-Z alone needs no search."""
    return [1 if w.isascii() and w.isalpha() else len(PARTS.findall(normalize("NFC", w).lower())) for w in words]


@lru_cache(maxsize=2)
def file_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file that marks word ends, one for each worker process.

    Words are encoded many at a time.  Their ids are told apart by the marks:
    each part of a word has one.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    for token, i in tokenizer.get_vocab().items():
        last[i] = token.endswith("</w>")

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        joined = [" ".join(g) for g in groups]
        for group, text, found in zip(groups, joined, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            own = np.array(found.ids, dtype=np.uint32)
            ends = np.flatnonzero(last[own]) + 1
            parts = np.cumsum(count_parts(group))
            if len(ends) == parts[-1] and parts[0] and (np.diff(parts) > 0).all() and "<|" not in text:
                edges = ends[parts - 1]
                own, lengths = own[:edges[-1]], np.diff(edges, prepend=0)
            else:  # a special token, or white space within a word
                own, lengths = flatten([e.ids for e in tokenizer.encode_batch_fast(group, add_special_tokens=False)])
            ids.append(own)
            sizes.append(lengths)
        return np.concatenate(ids), np.concatenate(sizes)

    return WordEncoder(encode)
