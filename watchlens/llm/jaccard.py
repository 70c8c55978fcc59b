"""Near-duplicate documents: a Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap by 80 % or
more of their union.  The join finds components of linked documents without
listing all pairs of a large group:

1. Documents with equal sets form one class, and one of them stands for it.
2. A document with too many shingles that nobody shares has no link.  A fixed
   part of the hash range settles this for most documents.
3. The others are gathered in cells: documents that share one of their rarest
   shingles.  A set of n shingles can miss 20 % of them at most, so a link always
   shows among the rarest 20 %.
4. Within a cell, a search by T-occurrence finds links.  Of a document's
   inverted lists, the short ones are merged and counted, and the candidates
   found are looked up in the long ones by binary search (DivideSkip), or
   counted there too if they are many.
   Candidates that are already connected with the document are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.llm.components import connect
from watchlens.llm.words import find_words, hash_shingles, hash_words, slices
from watchlens.session import settled, store

SHINGLE_WORDS = 5
PERCENT = 80
# Text hashed at a time; a worker process keeps the memory that its largest step took.
HASHED_BYTES = 1 << 20
# The part of the hash range in which unshared shingles are counted first.
SCREENED = 0.3
# Shingles searched in one task; larger cells are cut into blocks.
BLOCK_SHINGLES = 4_000_000
PIVOTS = 32
# Looking up one candidate in the long lists takes as long as counting so many of their entries.
COUNTED_INSTEAD = 3000


def shingle_sets(docs: DataFrame, size: int = SHINGLE_WORDS, below: float = 1.0) -> DataFrame:
    """``doc_id``, set size ``n``, a 128-bit ``signature`` of the set, and its sorted hashes below a share of the range."""
    limit = min(-(2**63) + int(below * 2**64), 2**63 - 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HASHED_BYTES):
                words = find_words(part.column(1))
                hashes, owner = hash_shingles(words, hash_words(words), size)
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                values, counts, signs = [], [], []
                for a, b in zip(edges[:-1], edges[1:]):
                    own = np.unique(hashes[a:b])
                    signs.append(np.array([own.sum(), np.bitwise_xor.reduce(own * (own | np.uint64(1)))], np.uint64).tobytes())
                    counts.append(len(own))
                    signed = np.sort((own ^ np.uint64(1 << 63)).view(np.int64))
                    values.append(signed if below >= 1 else signed[:np.searchsorted(signed, limit, "right")])
                ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
                flat = np.concatenate(values) if values else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(signs, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    ["doc_id", "n", "signature", "shingles"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        build, "doc_id bigint, n bigint, signature binary, shingles array<bigint>"
    )


def _linkable(sets: DataFrame) -> DataFrame:
    """The ids of documents not ruled out by their unshared shingles.

    A linked document misses at most 20 % of its own shingles in the other.
    """
    alone = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(F.col("holders") == 1)
        .groupBy("doc_id").agg(F.count("*").alias("alone"))
    )
    return (
        sets.select("doc_id", "n").join(alone, "doc_id", "left")
        .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - PERCENT) * F.col("n"))
        .select("doc_id")
    )


def _cells(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``cell`` of documents that share one of their rarest shingles with another."""
    pairs = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    shared = pairs.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    rarest = Window.partitionBy("doc_id").orderBy("holders", "shingle")
    # Unshared shingles are the rarest of all and use up part of the 20 %.
    ranked = (
        pairs.join(shared, "shingle")
        .withColumn("place", F.row_number().over(rarest))
        .withColumn("unshared", F.col("n") - F.count("*").over(Window.partitionBy("doc_id")))
        .where(100 * (F.col("place") + F.col("unshared") - 1) <= (100 - PERCENT) * F.col("n"))
    )
    return connect(ranked.select(F.col("doc_id").alias("node"), F.col("shingle").alias("group"))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cell")
    )


class _Groups:
    """Union-find over positions."""

    def __init__(self, labels: np.ndarray):
        first: dict[int, int] = {}
        self.up = np.array([first.setdefault(x, i) for i, x in enumerate(labels.tolist())])

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def all(self) -> np.ndarray:
        while (self.up != (further := self.up[self.up])).any():
            self.up = further
        return self.up


def search_links(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """Connect ``sets`` (sorted hashes) by their links, found by T-occurrence.

    ``labels`` say what is connected already, ``asks`` which sets look for
    links.  Links within what is connected meanwhile are not searched.
    Returns for each set the position of one that stands for its component.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner, tokens = owner[order], tokens[order]
    distinct, starts = np.unique(tokens, return_index=True)
    ends = np.append(starts[1:], len(tokens))
    groups, all_ask = _Groups(labels), bool(asks.all())
    for i in np.flatnonzero(asks):
        known = groups.all()
        connected = np.count_nonzero(known == known[i])
        # Whatever is left outside a component of more than half of the sets looks for its links itself.
        if connected == len(sets) or (all_ask and 2 * connected > len(sets)):
            continue
        lists = np.searchsorted(distinct, sets[i])
        length = ends[lists] - starts[lists]
        lists = lists[np.argsort(length, kind="stable")]
        needed = -(-PERCENT * sizes[i] // 100)
        # Long lists cost a look-up for each candidate instead of a merge.
        n_long = min(int(needed / (0.01 * log2(length.max() + 1) + 1)), needed - 1)
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        merged = np.concatenate([owner[starts[t]:ends[t]] for t in short[ends[short] - starts[short] > 1]] or [owner[:0]])
        merged = merged[known[merged] != known[i]]
        found, times = np.unique(merged, return_counts=True)
        keep = (times + n_long >= needed) & (100 * np.minimum(sizes[found], sizes[i]) >= PERCENT * np.maximum(sizes[found], sizes[i]))
        found, times = found[keep], times[keep]
        if (ends[long] - starts[long]).sum() < COUNTED_INSTEAD * len(found):
            rest = np.concatenate([owner[starts[t]:ends[t]] for t in long] or [owner[:0]])
            times = times + np.bincount(rest, minlength=len(sets))[found]
            for j in found[100 * times >= PERCENT * (sizes[i] + sizes[found] - times)].tolist():
                groups.up[groups.find(i)] = groups.find(j)
            continue
        for j, overlap in zip(found.tolist(), times.tolist()):
            if groups.find(i) == groups.find(j):
                continue
            probes = distinct[long]
            at = np.minimum(np.searchsorted(sets[j], probes), sizes[j] - 1)
            overlap += int((sets[j][at] == probes).sum())
            if 100 * overlap >= PERCENT * (sizes[i] + sizes[j] - overlap):
                groups.up[groups.find(i)] = groups.find(j)
    return groups.all()


def _search(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Search each group of rows (``doc_id``, ``label``, ``asks``, ``shingles``).

    Returns ``node`` and ``group``: the documents and the smallest id that
    each is connected with in its group of rows.
    """

    def connected(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        column = table.column("shingles").combine_chunks()
        flat, edges = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
        parts = search_links(
            [flat[a:b] for a, b in zip(edges[:-1], edges[1:])],
            table.column("label").to_numpy(), np.asarray(table.column("asks").to_pylist(), dtype=bool),
        )
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, parts, ids)
        return pa.table({"node": ids, "group": least[parts]})

    return rows.groupBy(*keys).applyInArrow(connected, "node bigint, group bigint")


def _linked(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all documents in cells, from ``doc_id``, ``cell``, ``n`` and ``shingles``."""
    sizes = sets.groupBy("cell").agg(F.sum("n").alias("total"), F.count("*").alias("docs")).where(F.col("docs") > 1)
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    placed = sets.join(sizes.select("cell", "docs", blocks.alias("blocks")), "cell").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    # A few documents of a large cell go to all of its blocks and tie them together.
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("docs")) < PIVOTS)
    everywhere = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = store(
        _search(
            placed.withColumn("block", F.explode(everywhere)).withColumns({"label": F.col("doc_id"), "asks": F.lit(True)}),
            ["cell", "block"],
        ),
        "links",
    )
    if not sizes.where(blocks > 1).limit(1).count():
        return first.withColumnRenamed("group", "component")
    # Of any two documents of a cell not connected yet, one is outside the cell's
    # largest component; those outside are searched for in every block.
    labels = connect(first).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    labelled = store(placed.where(F.col("blocks") > 1).join(labels, "doc_id"), "labelled")
    main = labelled.groupBy("cell", "label").count().groupBy("cell").agg(F.max_by("label", "count").alias("main"))
    labelled = labelled.join(main, "cell")
    outside = labelled.where(F.col("label") != F.col("main"))
    parts = outside.groupBy("cell").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    asking = outside.join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"), "doc_id", "label", F.lit(True).alias("asks"), "shingles",
    )
    asked = labelled.join(parts, "cell").select(
        "cell", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "doc_id", "label", F.lit(False).alias("asks"), "shingles",
    )
    return connect(first.unionByName(_search(asking.unionByName(asked), ["cell", "block", "part"])))


@settled
def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest id reachable by links, the document's own
    included.  A-Z count as a-z.  A text of one to four words has its whole
    sequence as one shingle; a null, empty or blank text has none and no link.
    Exact repeats of a row give equal results, once each.  A row without
    ``doc_id`` links with nothing and has no component.
    Documents already connected are not compared again, so the number of a
    document's links is not known.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sets = store(shingle_sets(ids, below=SCREENED), "shingle-sets")
    classes = sets.where(F.col("n") > 0).groupBy("signature", "n").agg(F.min("doc_id").alias("class"))
    chosen = sets.join(
        classes.select(F.col("class").alias("doc_id"), "signature").distinct(), ["doc_id", "signature"], "left_semi"
    ).dropDuplicates(["doc_id"])
    linkable = store(_linkable(chosen), "linkable")
    whole = store(
        shingle_sets(ids.join(linkable, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingle-sets"
    )
    whole = whole.join(_linkable(whole), "doc_id", "left_semi")
    cells = store(whole.join(_cells(whole), "doc_id").select("doc_id", "cell", "n", "shingles"), "cells")
    linked = _linked(cells).select(F.col("node").alias("class"), "component")
    named = classes.join(linked, "class", "left").select(
        "signature", F.coalesce("component", "class").alias("component_id")
    )
    nameless = shingle_sets(docs.where(F.col("doc_id").isNull()), below=0).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    return sets.select("doc_id", F.col("n").alias("n_shingles"), "signature").join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).unionByName(nameless)
