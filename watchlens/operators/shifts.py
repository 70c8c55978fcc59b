"""Dates on which a video's engagement moved to a lastingly higher or lower level."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.functions import engagement_score
from watchlens.operators.catalogue import catalogue_views
from watchlens.operators.cleaning import clean_log
from watchlens.session import spread

LEAST_DATES = 7


def best_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, least: int = LEAST_DATES) -> list[int]:
    """Where periods start, from each date's number of values, their sum and that of their squares.

    Periods have at least ``least`` dates.  They minimize the squared distances
    of all values from their period's mean, plus twice the sample variance times
    the logarithm of the number of values for each period after the first.
    """
    sums = np.concatenate([np.zeros((3, 1)), np.cumsum([n, total, squares], axis=1, dtype=float)], axis=1)
    count, whole, square = sums[:, -1]
    spread = square - whole**2 / count
    if len(n) < 2 * least or spread <= 0:
        return [0]
    penalty = 2 * spread / (count - 1) * log(count)
    # The cost of a period from each date (row) up to another (column).
    own = sums[:, None, :] - sums[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        costs = own[2] - own[1] ** 2 / own[0] + penalty
    # The least cost up to each date, its number of periods and the last one's start.
    best, periods, last = np.full(len(n) + 1, np.inf), np.zeros(len(n) + 1, int), np.zeros(len(n) + 1, int)
    best[0] = -penalty
    for end in range(least, len(n) + 1):
        totals = best[:end - least + 1] + costs[:end - least + 1, end]
        best[end] = totals.min()
        ties = np.flatnonzero(totals == best[end])
        last[end] = ties[periods[ties].argmin()]
        periods[end] = periods[last[end]] + 1
    found, at = [], len(n)
    while at:
        at = int(last[at])
        found.append(at)
    return found[::-1]


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for video, middle, days in zip(*(c.to_pylist() for c in batch.columns)):
            n, total, squares = (np.array([d[c] for d in days], float) for c in ("n", "total", "squares"))
            starts = best_periods(n, total, squares)
            means = [middle + total[a:b].sum() / n[a:b].sum() for a, b in zip(starts, [*starts[1:], len(days)])]
            rows += [(video, days[at]["watch_date"], *pair) for at, pair in zip(starts[1:], zip(means, means[1:]))]
        types = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["video_id", "shift_date", "avg_before", "avg_after"])


def engagement_shifts(log: DataFrame, videos: DataFrame, longest_sec: int = 86400) -> DataFrame:
    """Per catalogue video, the dates that start a new level of engagement, with the means before and after.

    Counts the cleaned log without views of ``longest_sec`` or more.  Views are
    reduced to one row of sums per video and date, and those of a video to one
    row, so only calendar dates meet in the search for the best periods.
    """
    views = catalogue_views(clean_log(log).where(F.col("watch_time_sec") < longest_sec), videos)
    score = engagement_score().cast("double")
    # Scores are taken from a whole number near their mean, which keeps the sums of squares exact.
    middles = views.groupBy("catalogue_id").agg(F.round(F.avg(score)).alias("middle"), F.count_distinct("watch_date").alias("dates"))
    sums = views.groupBy("catalogue_id", "watch_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("sum"), F.sum(score * score).alias("sum_squares")
    ).join(middles.where(F.col("dates") >= 2 * LEAST_DATES), "catalogue_id")
    moved = sums.select(
        "catalogue_id", "middle",
        F.struct(
            "watch_date", "n", (F.col("sum") - F.col("n") * F.col("middle")).alias("total"),
            (F.col("sum_squares") - 2 * F.col("middle") * F.col("sum") + F.col("n") * F.col("middle") ** 2).alias("squares"),
        ).alias("day"),
    )
    days = moved.groupBy("catalogue_id").agg(F.min("middle").alias("middle"), F.array_sort(F.collect_list("day")).alias("days"))
    return spread(days).mapInArrow(_shifts, "video_id string, shift_date date, avg_before double, avg_after double")
