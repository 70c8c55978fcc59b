"""Packing keeps every token once; mixing takes near its targets; both repeat exactly."""

from __future__ import annotations

import os

import numpy as np
import pytest

from watchlens.llm import mixing, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_many_tasks_pack_as_well_as_one(spark, monkeypatch):
    random = np.random.default_rng(1)
    lengths = [*random.integers(1, 4097, 400).tolist(), *[700] * 500, *[3] * 300]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    best = packing.pack(pieces).select("sequence_id").distinct().count()
    monkeypatch.setattr(packing, "ROWS_EACH_TASK", 300)
    rows = packing.pack(pieces).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    taken = {}
    for r in rows:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for spans in taken.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 4096
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(taken) <= 1.05 * best


def test_repeated_rows_are_taken_each_within_its_own_limit(spark):
    rows = [(i // 3, " ".join(f"w{i // 3}" for _ in range(100 + i // 3)), "a") for i in range(90)]
    rows += [(None, "no id " * 50, "a"), (None, "nor has this " * 50, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, mixed = mixing.mix(docs)
    taken = mixing.taken_words(sizes, mixed).collect()
    assert len(taken) == len(rows) and all(r.taken <= 2 * r.size for r in taken)
    total = mixed.agg({"n_words": "sum"}).first()[0]
    assert sum(r.taken for r in taken) == total
    assert sum(len(r.text.split()) for r in mixing.mixed_documents(docs, mixed).collect()) == total


def test_targets_reshare_what_small_sources_cannot_give():
    assert mixing.targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.targets([]) == [] and mixing.targets([0, 10]) == pytest.approx([0, 15])


def test_permutations_visit_every_block_once():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permute(np.arange(n), n, 7).tolist()) == list(range(n))
