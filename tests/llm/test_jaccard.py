"""Near-duplicate components against all pairs compared in plain Python."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from watchlens.llm import jaccard

WORD = re.compile("[^\x20\x09-\x0d]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def _found(docs) -> dict[int, tuple[int, int]]:
    return {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()}


@pytest.fixture(scope="module")
def chained(spark):
    """Chains of small changes, whose ends are not alike, and many near copies."""
    random = np.random.default_rng(5)
    rows = []
    for chain in range(6):
        words = [f"w{x}" for x in random.integers(0, 5000, 120)]
        for _ in range(25):
            words[random.integers(120)] = f"w{random.integers(5000)}"
            words[random.integers(120)] = f"w{random.integers(5000)}"
            rows.append((len(rows), " ".join(words)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_cells_cut_into_blocks_lose_no_link(chained, monkeypatch):
    expected = _expected({r[0]: r[1] for r in chained.collect()})
    assert _found(chained) == expected
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(jaccard, "PIVOTS", 2)
    assert _found(chained) == expected


def test_rows_without_an_id_stay(spark):
    rows = [(1, "one two three four five six"), (None, "one two three four five six"), (None, None)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1), (None, 0, None), (None, 2, None)]


def test_hashing_a_large_batch_takes_little_memory(spark):
    class Batches:
        """Stands for a table of one batch and runs a function on it at once."""

        def select(self, *columns):
            return self

        def mapInArrow(self, build, schema):
            text = " ".join(f"word{i}" for i in range(1_000))
            batch = pa.record_batch({"doc_id": pa.array(range(1_000)), "text": [text] * 1_000})
            tracemalloc.start()
            rows = sum(len(part) for part in build(iter([batch])))
            peak = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            return rows, peak

    rows, peak = jaccard.shingle_sets(Batches(), below=0.3)
    assert rows == 1_000 and peak < 30_000_000


def test_many_candidates_without_a_link_are_not_looked_up_one_by_one(monkeypatch):
    random = np.random.default_rng(3)
    draw = lambda n: random.integers(-2**62, 2**62, n)
    shared = draw(300)
    # Any two overlap by about 75 % of their union; the last two by more than 80 %.
    sets = [np.unique(np.concatenate([shared[random.random(300) > 0.08], draw(20)])) for _ in range(200)]
    sets.append(np.unique(np.append(sets[-1][10:], draw(5))))
    calls, find = [], jaccard._Groups.find
    monkeypatch.setattr(jaccard._Groups, "find", lambda groups, i: calls.append(i) or find(groups, i))
    found = jaccard.search_links(sets, np.arange(201), np.ones(201, dtype=bool))
    group = list(range(201))
    for i in range(201):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                group = [group[j] if g == group[i] else g for g in group]
    assert [found.tolist().index(g) for g in found.tolist()] == [group.index(g) for g in group]
    assert len(calls) < 10 * len(sets)
