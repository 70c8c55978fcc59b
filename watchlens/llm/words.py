"""Words of many texts at once, as arrays of positions and hashes.

Words are runs of bytes other than ASCII white space, which UTF-8 never uses
inside a character.  Everything works on a whole Arrow column's bytes, so
there is no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Hashes are polynomials modulo 2^64 over a random number for each byte.
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SALT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _SALT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _SALT[ord("a"):ord("z") + 1]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Bytes hashed in one step; bounds the memory of the arrays of 64-bit numbers.
_STEP = 1 << 19
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_BASE, _STEP + 1), _powers(_INVERSE, _STEP + 1)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's bits over all 64."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class Words(NamedTuple):
    """``first[i]`` to ``first[i + 1]`` are the words of text i; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column's bytes and the offsets of its texts in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold at most ``max_bytes`` together, or one text alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    i = 0
    while i < len(batch):
        j = max(int(np.searchsorted(ends, (ends[i - 1] if i else 0) + max_bytes, "right")), i + 1)
        yield batch.slice(i, j - i)
        i = j


def find_words(texts: pa.Array) -> Words:
    """The words of every text in a column."""
    data, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # at i: bytes i-1 and i belong to different texts or one is a space
    edge[1:-1] = ~inside[:-1] | ~inside[1:]
    edge[offsets] = True
    start = np.flatnonzero(inside & edge[:-1])
    end = np.flatnonzero(inside & edge[1:]) + 1
    return Words(data, offsets, np.searchsorted(start, offsets), start, end)


def lower_words(words: Words) -> Words:
    """The same words with A-Z as a-z."""
    return words._replace(data=_LOWER[words.data])


def hash_words(words: Words, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold``, A-Z count as a-z."""
    salt = _FOLDED if fold else _SALT
    out = np.empty(len(words.start), dtype=np.uint64)
    i = 0
    while i < len(out):
        at = words.start[i]
        j = max(int(np.searchsorted(words.end, at + _STEP, "right")), i + 1)
        n = int(words.end[j - 1] - at)
        powers, inverses = _POWERS if n <= _STEP else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(salt[words.data[at:at + n]] * powers[:n], out=total[1:])
        first, last = words.start[i:j] - at, words.end[i:j] - at
        out[i:j] = mix((total[last] - total[first]) * inverses[first] + (last - first).astype(np.uint64))
        i = j
    return out


def hash_shingles(words: Words, hashes: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the owners of them.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.  Owners are in order; repeats within a text stay.
    """
    counts = words.counts()
    n = len(hashes)
    short = np.flatnonzero((counts > 0) & (counts < size))
    last = np.minimum(np.arange(n) + size, np.repeat(words.first[1:], counts))
    whole = last - np.arange(n) == size
    whole[words.first[short]] = True
    at = np.flatnonzero(whole)
    length = last[at] - at
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        more = length > k
        out[more] = mix(out[more] * _BASE + hashes[at[more] + k])
    return out, words.owner()[at]
