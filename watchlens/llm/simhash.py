"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Documents link when their fingerprints differ in at most four bits.  Of
fingerprints that close, one of five bands of bits is always equal, so each
goes to five buckets.  A bucket with too many fingerprints is cut again by
five bands of its free bits, until all buckets are small.

Buckets are compared bit by bit: 64 fingerprints stand side by side in the
planes of their bits, and one word operation compares a bit of all of them.
Differences are added up in carry-save counters, and blocks in which all
differ in more than four bits are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from watchlens.llm.components import connect
from watchlens.llm.words import Words, find_words, lower_words, slices
from watchlens.session import store

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
# The most fingerprints in a bucket.  Buckets with 14 free bits can't have more.
BUCKET = 1 << 14
# Shingles counted, fingerprints held and blocks compared in one step.
STEP = 1 << 16
_LANES = np.arange(64)


def _shingles(words: Words, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and hashes of all runs of ``size`` words, in order.

    Words are joined by one space; a text with fewer words has one run.
    """
    counts = words.counts()
    last = np.repeat(words.first[1:], counts)
    owner = words.owner()
    runs = np.flatnonzero((np.arange(len(last)) + size <= last) | ((np.repeat(counts, counts) < size) & (np.arange(len(last)) == words.first[owner])))
    for k in range(0, len(runs), STEP):
        own = runs[k:k + STEP]
        until = np.minimum(own + size, last[own])
        a, b = own[0], until[-1]
        length = words.end[a:b] - words.start[a:b] + 1
        at = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(words.start[a:b] - at[:-1], length) + np.arange(at[-1])
        joined = words.data[np.minimum(source, len(words.data) - 1)]
        joined[at[1:] - 1] = ord(" ")
        text = joined.tobytes()
        spans = zip(at[own - a].tolist(), (at[until - a] - 1).tolist())
        yield owner[own], np.fromiter((xxh64_intdigest(text[i:j], SEED) for i, j in spans), np.uint64, len(own))


def _majorities(words: Words, size: int) -> np.ndarray:
    """For each text, the bits set in over half of its shingles' hashes; zero without words."""
    n = len(words.first) - 1
    ones, total = np.zeros((n, 64), np.int64), np.zeros(n, np.int64)
    for owner, hashes in _shingles(words, size):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        ones[owner[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        total[owner[starts]] += np.diff(np.append(starts, len(owner)))
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8").reshape(-1)


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every document, A-Z taken as a-z.

    A bit is 1 if it is in over half of the hashes of the text's shingles,
    repeats included.  Null, empty and blank texts have the fingerprint 0.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _majorities(lower_words(find_words(part.column(1))), size)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(build, "doc_id bigint, fingerprint bigint")


def _far(values: np.ndarray, planes: np.ndarray, asks: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints ``values[asks]`` with blocks of 64 others.

    Returns which comparisons are left, and for them a word with a 1 for each
    fingerprint of the block that differs in more than ``RADIUS`` (4) bits.
    """
    left = np.arange(len(asks))
    own = values[asks]
    ones, twos, fours, over = (np.zeros(len(asks), np.uint64) for _ in range(4))
    for bit in range(0, 64, 2):
        x, y = (planes[b][block] ^ (np.uint64(0) - ((own >> np.uint64(b)) & np.uint64(1))) for b in (bit, bit + 1))
        # Three ones of weight 1 become one of weight 1 and a carry of weight 2, and so on.
        half = ones ^ x
        carry = (ones & x) | (half & y)
        ones = half ^ y
        twos, carry = twos ^ carry, twos & carry
        fours, carry = fours ^ carry, fours & carry
        over |= carry
        if bit % 8 == 6:
            far = over | (fours & (ones | twos))
            near = np.flatnonzero(~far)
            if len(near) < len(left):
                left, own, block = left[near], own[near], block[near]
                ones, twos, fours, over = ones[near], twos[near], fours[near], over[near]
    return left, over | (fours & (ones | twos))


def _join(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give both ends of every link (i, j) the smaller label, through all links."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j = i[apart], j[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels != (further := labels[labels])).any():
            labels = further
    return labels


def link_buckets(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Connect fingerprints (uint64) within buckets that lie one after the other.

    ``ends[i]`` is where the bucket of ``values[i]`` ends.  Returns for each
    the position of the first one that it is connected with.
    """
    n = len(values)
    blocks = -(-n // 64)
    padded = np.append(values, np.zeros(blocks * 64 - n, np.uint64))
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    labels = np.arange(blocks * 64)
    # Each looks at its own block and those after it in its bucket.
    first = np.arange(n) // 64
    todo = np.cumsum((ends - 1) // 64 - first + 1)
    at = 0
    while at < n:
        done = todo[at - 1] if at else 0
        until = max(int(np.searchsorted(todo, done + STEP, "right")), at + 1)
        count = np.diff(todo[at:until], prepend=done)
        asks = np.repeat(np.arange(at, until), count)
        block = first[asks] + np.arange(len(asks)) - np.repeat(todo[at:until] - count - done, count)
        by_block = labels.reshape(-1, 64)
        known = (by_block.min(axis=1)[block] == labels[asks]) & (by_block.max(axis=1)[block] == labels[asks])
        asks, block = asks[~known], block[~known]
        left, far = _far(values, planes, asks, block)
        # Links of some comparisons at a time, as a group of copies links everywhere.
        for k in range(0, len(left), STEP // 64):
            lanes = np.unpackbits((~far[k:k + STEP // 64]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(lanes)
            i, j = asks[left[k + row]], block[left[k + row]] * 64 + lane
            # A block can reach past the bucket, where the same fingerprint may come again.
            real = values[i] != padded[j]
            real &= j < n
            labels = _join(labels, i[real], j[real])
        at = until
    return labels[:n]


def _bands(mask: int) -> list[int]:
    """Cut the free bits of a mask into five bands; the masks with one band added each."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in band) for band in np.array_split(free, RADIUS + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _compare(rows: DataFrame) -> DataFrame:
    """``node`` and ``group`` of fingerprints linked within buckets (``mask``, ``key``)."""

    def found(mask: np.ndarray, key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))
        ends = np.append(starts[1:], len(key))
        labels = link_buckets(values.view(np.uint64), np.repeat(ends, ends - starts))
        linked = np.bincount(labels, minlength=len(labels))[labels] > 1
        return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[labels[linked]])], ["node", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.append(a, c.to_numpy()) for a, c in zip(held, batch.columns)]
            if len(held[0]) >= STEP:
                # The last bucket may go on in the next batch.
                last = int(np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])).max(initial=-1)) + 1
                if last:
                    yield found(*(a[:last] for a in held))
                held = [a[last:] for a in held]
        if len(held[0]):
            yield found(*held)

    sorted_rows = rows.select("mask", "key", "fingerprint").repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
    return sorted_rows.mapInArrow(search, "node bigint, group bigint")


def link_fingerprints(values: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``fingerprint`` and ``component`` of distinct fingerprints that link with another.

    ``component`` is the least fingerprint reachable by links.  ``bucket`` is
    the most fingerprints that one bucket may hold.
    """
    spark = values.sparkSession
    masks, links, todo = [0], None, values.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while True:
        cuts = [(_signed(m), _signed(x)) for m in masks for x in _bands(m)]
        finer = spark.createDataFrame(cuts, "mask bigint, finer bigint")
        todo = (
            todo.join(F.broadcast(finer), "mask")  # five rows for each way to fix bits so far
            .select("fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("key"))
        )
        sizes = todo.groupBy("mask", "key").count().where(F.col("count") > 1)
        placed = store(todo.join(sizes, ["mask", "key"]), "fingerprint-buckets")
        found = _compare(placed.where(F.col("count") <= bucket))
        links = found if links is None else links.unionByName(found)
        todo = placed.where(F.col("count") > bucket).select("fingerprint", "mask")
        masks = [r[0] % (1 << 64) for r in todo.select("mask").distinct().collect()]
        if not masks:
            return connect(links).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    The component is the smallest id reachable by links, the row's own
    included; it is null if none of them has an id.  Equal fingerprints link,
    so all texts without words do.
    """
    prints = store(fingerprints(docs), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = store(distinct.join(link_fingerprints(distinct), "fingerprint"), "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = linked.join(least, "component").select("fingerprint", "least")
    of_all = distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(of_all, "fingerprint").select("doc_id", "fingerprint", "component_id")
