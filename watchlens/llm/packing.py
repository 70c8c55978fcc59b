"""Packing tokenized documents into training sequences by best fit.

Every document, or piece of a long one, goes to the sequence with the smallest
gap that holds it.  Each round sorts the documents left and the open gaps by
size over all tasks and deals them out by rank, so every task gets documents
and gaps of all sizes and no gap is claimed twice.  A task sweeps its rows from
large to small and keeps the gaps met so far, of which the latest is always the
successor of the next document.  Then the gaps shrink and the next round
begins, until every document has a place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.llm.subwords import file_encoder
from watchlens.llm.words import slices
from watchlens.session import store

# Documents and gaps swept by one task.
ROWS_EACH_TASK = 50_000
GAP, UNIT, PLACED = 0, 1, 2
SWEPT = "kind int, id bigint, size int, sequence bigint, start int"


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The documents' token ids, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (ids before the piece),
    ``length`` and ``ids`` (unsigned little-endian 32-bit numbers).  Each
    document ends with ``end_id``, so null and empty texts have one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                ids, edges = encode(part.column(1))
                rows = []
                for doc, a, b in zip(part.column(0).to_pylist(), edges[:-1], edges[1:]):
                    whole = np.append(ids[a:b], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), capacity)):
                        own = whole[start:start + capacity]
                        rows.append((doc, piece, start, len(own), own.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def _bundled(pieces: DataFrame, capacity: int) -> DataFrame:
    """Number the units of stored rows (``_row`` and ``length``): a piece, or a run of very short ones that stay together.

    ``_row`` counts up within each partition of the rows as they were stored.
    Runs keep the rounds few however short the documents are.
    """
    short, part = F.col("length") <= capacity // 64, F.shiftright("_row", 33)
    before = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = F.coalesce(F.sum(F.when(short, F.col("length")).otherwise(0)).over(before), F.lit(0))
    run = F.floor(F.col("_sum") / (capacity // 32))
    return (
        pieces.withColumn("_part", part).withColumn("_sum", sum_before)
        .withColumn("_unit", F.when(short, -1 - F.shiftleft("_part", 33) - run).otherwise(F.col("_row")))
        .withColumn("_within", F.col("_sum") - F.min("_sum").over(Window.partitionBy("_part", "_unit")))
        .select("_row", "length", "_unit", "_within")
    )


def sweep(rows: Iterator[tuple[int, int, int]], capacity: int) -> Iterator[tuple]:
    """Best fit over rows (kind, id, size) from large to small, gaps before units of their size.

    Yields (kind, id, size, sequence, start): units with their place, units
    without one, and the gaps left.
    """
    gaps: list[tuple[int, int]] = []  # the last is the smallest, and holds all units to come
    shrunk: list[tuple[int, int]] = []  # a heap of gaps too small for now, by negative size
    for kind, row, size in rows:
        while shrunk and -shrunk[0][0] >= size:
            gap, sequence = heapq.heappop(shrunk)
            gaps.append((-gap, sequence))
        if kind == GAP:
            gaps.append((size, row))
        elif gaps:
            gap, sequence = gaps.pop()
            yield PLACED, row, size, sequence, capacity - gap
            if gap > size:
                heapq.heappush(shrunk, (size - gap, sequence))
        else:
            yield UNIT, row, size, None, None
    yield from ((GAP, sequence, gap, None, None) for gap, sequence in gaps)
    yield from ((GAP, sequence, -gap, None, None) for gap, sequence in shrunk)


def _round(rows: DataFrame, tasks: int, turn: int, capacity: int) -> DataFrame:
    """Rank rows (kind, id, size) by size, deal them to tasks by rank and sweep each task's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = list(sweep(table, capacity))
        if found:
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
            names = ["kind", "id", "size", "sequence", "start"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    order = [F.desc("size"), F.col("kind"), F.col("id")]
    ranked = rows.select("kind", "id", "size").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    rank = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    dealt = ranked.withColumn("lane", (rank + turn) % tasks).repartition(tasks, "lane").drop("lane")
    return store(dealt.sortWithinPartitions(*order).mapInArrow(run, SWEPT), "packing-round")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``length`` is a piece's number of tokens, from 1 to ``capacity``; other
    columns pass through.  Pieces fill each sequence from 0 without gaps.  The
    first round opens as many sequences as the tokens or the pieces over half
    the capacity need; more are opened only when nothing fits any more.
    """
    spark = pieces.sparkSession
    pieces = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    bundled = store(_bundled(pieces.select("_row", "length"), capacity), "units")
    units = store(
        bundled.groupBy("_unit").agg(F.sum("length").cast("int").alias("size"))
        .select(F.lit(UNIT).alias("kind"), F.col("_unit").alias("id"), "size"),
        "units",
    )
    n_units, tokens, large = units.select(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.count_if(F.col("size") > capacity // 2)
    ).first()
    rows, opened, n_gaps, turn = units, 0, 0, 0
    places = spark.createDataFrame([], "_unit bigint, _sequence bigint, _at int")
    fresh = max(large, ceil(tokens / capacity))
    is_unit, is_gap = F.col("kind") == UNIT, F.col("kind") == GAP
    while n_units:
        if fresh:
            new = spark.range(opened, opened + fresh).select(F.lit(GAP).alias("kind"), "id", F.lit(capacity).alias("size"))
            rows, opened, n_gaps = rows.unionByName(new), opened + fresh, n_gaps + fresh
        tasks = ceil((n_units + n_gaps) / ROWS_EACH_TASK)
        swept = _round(rows, tasks, turn, capacity)
        places = places.unionByName(
            swept.where(F.col("kind") == PLACED).select(F.col("id").alias("_unit"), F.col("sequence").alias("_sequence"), F.col("start").alias("_at"))
        )
        n_left, tokens_left, smallest = swept.where(is_unit).agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.min("size"), F.lit(0))
        ).first()
        # Gaps smaller than every unit left are finished.
        rows = swept.where((is_unit | is_gap) & (F.col("size") >= smallest)).select("kind", "id", "size")
        n_gaps = rows.where(is_gap).count() if n_left else 0
        # With one task, or after a round without a match, nothing left fits a gap.
        fresh = ceil(tokens_left / capacity) if tasks == 1 or n_left == n_units or not n_gaps else 0
        n_units, turn = n_left, turn + 1
    # Token ids move once, to meet their places.
    placed = bundled.join(places, "_unit").select(
        "_row", F.col("_sequence").alias("sequence_id"), (F.col("_at") + F.col("_within")).alias("offset")
    )
    return pieces.join(placed, "_row").drop("_row")
