"""Mixing sources to target weights in blocks of a fixed number of words.

The documents of a source, in order of their ids, form one stream of words cut
into blocks.  A mix is a sequence of slots in output shards.  Each shard draws
how many slots every source gets; a source's slots walk through a pseudorandom
permutation of its blocks, one permutation for each pass over the source, and
meet the blocks' contents by index.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchlens.llm.text import words
from watchlens.llm.words import find_words, slices
from watchlens.session import store

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # size of the mix over the size of all documents
MOST_PASSES = 2
SEED = 17


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> list[float]:
    """Words wanted of each source: ``share`` of all words dealt by repeating weights.

    No source gives more than ``most`` times its size; what it cannot give is
    dealt to the others by weight.
    """
    size = np.array(sizes, dtype=float)
    weight = np.resize(np.array(weights, dtype=float), len(size))
    out, free = np.zeros(len(size)), np.ones(len(size), dtype=bool)
    left = share * size.sum()
    while free.any() and left > 0:
        dealt = left * weight / weight[free].sum()
        over = free & (dealt >= most * size)
        if not over.any():
            out[free] = dealt[free]
            break
        out[over] = most * size[over]
        left, free = left - out[over].sum(), free & ~over
    return out.tolist()


def draw_counts(quotas: np.ndarray, shard_slots: int, seed: int) -> Iterator[np.ndarray]:
    """Slots of each source in each shard: multinomial draws by what the sources still owe.

    A source that owes less than it drew gives all, and the shard draws the
    rest again, so the counts of all shards add up to the quotas.
    """
    random, owed = np.random.default_rng(seed), quotas.astype(np.int64)
    while owed.sum():
        counts = np.zeros_like(owed)
        while (missing := min(shard_slots - counts.sum(), owed.sum())) > 0:
            more = np.minimum(random.multinomial(missing, owed / owed.sum()), owed)
            counts, owed = counts + more, owed - more
        yield counts


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of 0 to n - 1, at the given indices.

    A four-round Feistel network permutes the next power of four; results past
    the end are permuted again until they fall inside.
    """
    half = np.uint64(max(1, ceil((n - 1).bit_length() / 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        x = out[todo]
        left, right = x >> half, x & mask
        for turn in range(4):
            h = (right + np.uint64((key * 4 + turn) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((h >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = out >= n
    return out.astype(np.int64)


def _slots(plan: pd.DataFrame, spark, seed: int) -> DataFrame:
    """One row for each slot: its shard, source, pass over the source, and block."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                index = np.arange(row["first"], row["first"] + row["n"])
                turn, block = index // row["blocks"], np.empty(len(index), dtype=np.int64)
                for t in np.unique(turn):
                    own = turn == t
                    block[own] = permute(index[own] % row["blocks"], row["blocks"], seed + 1000 * row["source_no"] + int(t))
                fill = lambda x, kind: pa.array(np.full(len(index), x), kind)
                yield pa.RecordBatch.from_arrays(
                    [fill(row["shard"], pa.int64()), fill(row["source_no"], pa.int32()), pa.array(turn, pa.int64()), pa.array(block)],
                    ["shard", "source_no", "turn", "block"],
                )

    rows = spark.createDataFrame(plan, "shard bigint, source_no int, first bigint, n bigint, blocks bigint")
    return rows.repartition("shard", "source_no").mapInArrow(expand, "shard bigint, source_no int, turn bigint, block bigint")


def source_sizes(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> pd.DataFrame:
    """Each source's number (by code point, null last), size and target; one row for each source."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in rows]
    return pd.DataFrame({
        "source_no": range(len(rows)), "source": [r["source"] for r in rows], "source_size": sizes,
        "target": targets(sizes, weights, share),
    })


def _content(docs: DataFrame) -> Column:
    """A hash of a whole row, nulls included; rows with the same one are copies of each other."""
    return F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))


def mix(
    docs: DataFrame,
    block_words: int = BLOCK_WORDS,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """A mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Every row is a document of its own, also where ids repeat or are null, and
    has a number ``row``.  Returns the documents' sizes (``row``, ``doc_id``,
    ``size``, ``source_size``, ``target``) and the mix: for each slot of each
    ``shard`` the runs of words that its block holds (``row``, ``doc_id``,
    ``content``, a hash of the row, ``first_word``, ``n_words``) and ``turn``,
    the pass over the source.  A null source is a source of its own; null and
    empty texts have no words.  The same rows and seed give the same mix,
    however they are partitioned.
    """
    spark = docs.sparkSession
    sized = store(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), _content(docs).alias("content"))
        .withColumn("row", F.monotonically_increasing_id()),
        "word-counts",
    )
    table = source_sizes(sized, weights, share)
    sources = F.broadcast(spark.createDataFrame(
        list(table.itertuples(index=False, name=None)), "source_no int, source string, source_size bigint, target double"
    ))
    sized = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    sizes = sized.select("row", "doc_id", "size", "source_size", "target")

    # Where each document begins in its source's stream: running sums within
    # ranges of ids, on top of the sums of the ranges before.
    order = ["doc_id", "size", "content", "row"]
    ranges = store(
        sized.where(F.col("size") > 0).select("source_no", *order)
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
        "source-streams",
    )
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy("source_no", "part").agg(F.sum("size").alias("n")).select(
        "source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    own = Window.partitionBy("source_no", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("base") + F.col("upto") - F.col("size")
    runs = (
        ranges.withColumn("upto", F.sum("size").over(own)).join(bases, ["source_no", "part"])
        .select("row", "doc_id", "content", "source_no", start.alias("start"), (start + F.col("size")).alias("end"))
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
        )))
        .withColumn("from", F.greatest("start", F.col("block") * block_words))
        .select(
            "source_no", "block", "row", "doc_id", "content", (F.col("from") - F.col("start")).alias("first_word"),
            (F.least("end", (F.col("block") + 1) * block_words) - F.col("from")).alias("n_words"),
        )
    )

    blocks = np.ceil(table["source_size"].to_numpy(dtype=float) / block_words).astype(np.int64)
    mean_words = table["source_size"].to_numpy(dtype=float) / np.maximum(blocks, 1)
    quotas = np.minimum(np.rint(table["target"].to_numpy() / np.maximum(mean_words, 1)), MOST_PASSES * blocks).astype(np.int64)
    plan, first = [], np.zeros(len(blocks), dtype=np.int64)
    for shard, counts in enumerate(draw_counts(quotas, SHARD_SLOTS, seed)):
        at = np.flatnonzero(counts)
        plan.append(pd.DataFrame({"shard": shard, "source_no": at, "first": first[at], "n": counts[at], "blocks": blocks[at]}))
        first = first + counts
    plan = pd.concat(plan) if plan else pd.DataFrame({c: [] for c in ("shard", "source_no", "first", "n", "blocks")}, dtype="int64")
    # Slots and runs both grow with the documents, and Spark takes either for smaller than it is.
    mixed = _slots(plan, spark, seed).join(runs.hint("shuffle_merge"), ["source_no", "block"])
    return sizes, mixed.select("shard", "turn", "block", "row", "doc_id", "content", "first_word", "n_words")


def taken_words(sizes: DataFrame, mixed: DataFrame) -> DataFrame:
    """``sizes`` without ``row``, but with ``taken``: how many words of each document the mix holds, repeats counted."""
    taken = mixed.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row", "left").drop("row").withColumn(
        "taken", F.coalesce("taken", F.lit(0)).cast("bigint")
    )


def mixed_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as documents: for each pass, a document with the words taken from it.

    All columns of ``docs`` stay; ``text`` holds the taken runs, joined by a
    line feed where words between them are missing.  A document whose words
    are all taken keeps its text as it is.  ``docs`` are the rows that were mixed.
    """
    runs = mixed.groupBy("row", F.col("doc_id").alias("_doc"), F.col("content").alias("_content"), "turn").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_runs")
    ).drop("row", "turn")
    # Each copy of a row has runs of its own, so one of the copies gives the text for all.
    texts = docs.withColumn("_own", _content(docs)).dropDuplicates(["doc_id", "_own"])
    same = texts["doc_id"].eqNullSafe(runs["_doc"]) & (texts["_own"] == runs["_content"])
    joined = texts.join(runs, same).select(*(texts[c] for c in docs.columns), "_runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                found, texts = find_words(part.column(at)), []
                for i, runs in enumerate(part.column(len(part.schema) - 1).to_pylist()):
                    a, n = found.first[i], found.first[i + 1] - found.first[i]
                    spans: list[list[int]] = []
                    for run in runs:
                        if spans and spans[-1][1] == run["first_word"]:
                            spans[-1][1] += run["n_words"]
                        else:
                            spans.append([run["first_word"], run["first_word"] + run["n_words"]])
                    if spans == [[0, n]]:
                        texts.append(part.column(at)[i].as_py())
                    else:
                        texts.append("\n".join(
                            found.data[found.start[a + x]:found.end[a + y - 1]].tobytes().decode() for x, y in spans
                        ))
                columns = list(part.columns)[:-1]
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, part.schema.names[:-1])

    return joined.mapInArrow(cut, T.StructType(list(docs.schema)))
