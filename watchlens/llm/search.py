"""Exact top-k search by inner product over integer vectors.

Each vector is summed up at several resolutions: the mean and the deviation of
its segments.  From these follows a lower bound of the distance between a
query and a candidate, and so an upper bound of their inner product.  Bounds
are checked from coarse to fine, and only candidates that pass all of them
against the query's k-th best score so far get an exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.session import store

# Queries compared in one pass over the table; they are sent to every task.
QUERIES_EACH_PASS = 8192
# Candidates compared at once within a task.
ROWS = 1024
# Numbers of segments, coarse to fine.
LEVELS = (4, 16)


def to_integers(vector: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x); null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def summarize(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled by the root of the segment's length.

    The inner product of two summaries is at least that of the vectors: with m
    components in a segment, its part of the squared distance is at least
    m ((mean difference)^2 + (deviation difference)^2), while the norms are
    the same on both sides.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    means, spreads = np.stack([p.mean(1) for p in parts], 1), np.stack([p.std(1) for p in parts], 1)
    return np.hstack([means * root, spreads * root])


class Best:
    """The k best candidates of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.real = vectors.astype(float)
        self.levels = [summarize(self.real, n) for n in LEVELS]
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.zeros((len(ids), k), dtype=np.int64)
        self.filled = np.zeros((len(ids), k), dtype=bool)
        self.norm = np.linalg.norm(self.real, axis=1)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        real = vectors.astype(float)
        slack = 1e-9 * (1 + self.norm[:, None] * np.linalg.norm(real, axis=1)[None, :])
        # A query that has k results needs candidates at least as good.
        least = np.where(self.filled[:, -1], self.scores[:, -1].astype(float), -np.inf)[:, None]
        open_pairs = self.ids[:, None] != ids[None, :]
        for level, mine in zip(LEVELS, self.levels):
            rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
            if not len(rows):
                return
            at = np.ix_(rows, columns)
            open_pairs[at] &= mine[rows] @ summarize(real[columns], level).T + slack[at] >= least[rows]
        rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        if not len(rows):
            return
        # Doubles are exact for integers up to 2^53.
        exact = self.norm.max() * np.linalg.norm(real, axis=1).max() < 2**53
        scores = (
            np.rint(self.real[rows] @ real[columns].T).astype(np.int64) if exact else self.vectors[rows] @ vectors[columns].T
        )
        fits = open_pairs[np.ix_(rows, columns)] & (scores >= least[rows])
        for row, mask, score in zip(rows, fits, scores):
            if mask.any():
                self._merge(row, ids[columns[mask]], score[mask])

    def _merge(self, row: int, ids: np.ndarray, scores: np.ndarray) -> None:
        old = self.filled[row]
        ids, scores = np.concatenate([self.found[row][old], ids]), np.concatenate([self.scores[row][old], scores])
        order = np.lexsort((ids, -scores))
        # A repeated row takes one place.
        new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0))
        order = order[new][:self.k]
        n = len(order)
        self.found[row, :n], self.scores[row, :n], self.filled[row, :n] = ids[order], scores[order], True


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest scores of each query among all other rows.

    Both tables have ``vec_id`` and ``vector`` (array of integers); other
    columns are ignored.  Null vectors and those of another length than the
    query take no part, a row is no candidate of a query with its own id, and
    exact repeats of a row count once.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  Each pass over the table compares a bounded
    number of queries and keeps k candidates of each query for every task.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    take = lambda df: df.where(usable).select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
    queries = store(take(queries).dropDuplicates(), "queries").withColumn("_size", F.size("vector"))
    schema = "query_id bigint, vec_id bigint, score bigint"
    found = []
    for size, n in sorted(tuple(r) for r in queries.groupBy("_size").count().collect()):
        passes = -(-n // QUERIES_EACH_PASS)
        for i in range(passes):
            part = (
                queries.where((F.col("_size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i))
                .select("vec_id", "vector")
                .toArrow()
            )
            if not len(part):
                continue
            ids, mine = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))

            def search(batches: Iterator[pa.RecordBatch], ids=ids, mine=mine) -> Iterator[pa.RecordBatch]:
                best = Best(ids, mine, k)
                for batch in batches:
                    for j in range(0, len(batch), ROWS):
                        rows = batch.slice(j, ROWS)
                        best.add(rows.column(0).to_numpy(), _matrix(rows.column(1)))
                at = np.nonzero(best.filled)
                columns = [best.ids[at[0]], best.found[at], best.scores[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

            found.append(take(vectors).where(F.size("vector") == size).mapInArrow(search, schema))
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    merged = found[0]
    for part in found[1:]:
        merged = merged.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.dropDuplicates()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
