"""Fingerprints and their components against plain Python over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from watchlens.llm import simhash

WORD = re.compile("[^\x20\x09-\x0d]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _print(text: str | None) -> int:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: list[int]) -> list[int]:
    """For each value the position of the first one reachable, by search over all pairs."""
    out = list(range(len(values)))
    for start in range(len(values)):
        if out[start] == start:
            stack = [start]
            while stack:
                i = stack.pop()
                for j in range(start + 1, len(values)):
                    if out[j] == j and (values[i] ^ values[j]).bit_count() <= 4:
                        out[j] = start
                        stack.append(j)
    return out


def test_rows_with_missing_and_repeated_ids_stay(spark):
    rows = [(None, "one two three four five"), (None, "quite another text stands here"), (4, "One two three four five"), (4, "lone"), (4, "lone")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4), (4, 4)]


@pytest.fixture(scope="module")
def drifting():
    """Distinct values in chains of small steps, a crowd around one value, and others at random."""
    random = np.random.default_rng(3)
    flip = lambda v, n: v ^ sum(1 << int(b) for b in random.choice(64, n, replace=False))
    values = [int(x) for x in random.integers(0, 1 << 63, 300)]
    for start in values[:5]:
        for _ in range(30):
            values.append(flip(values[-1] if _ else start, 4))
    values += [flip(values[7], int(random.integers(1, 5))) for _ in range(400)]
    return sorted(set(values), key=lambda v: v - (1 << 64) if v >> 63 else v)


def test_one_bucket_links_like_all_pairs(drifting):
    found = simhash.link_buckets(np.array(drifting, np.uint64), np.full(len(drifting), len(drifting)))
    assert found.tolist() == _components(drifting)


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 120])
def test_buckets_cut_again_lose_no_link(spark, drifting, bucket):
    signed = [simhash._signed(v) for v in drifting]
    groups = _components(drifting)
    sizes = np.bincount(groups)
    want = {v: signed[g] for v, g in zip(signed, groups) if sizes[g] > 1}
    values = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    assert {r["fingerprint"]: r["component"] for r in simhash.link_fingerprints(values, bucket).collect()} == want
