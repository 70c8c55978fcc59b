"""Distributions: equal-width histograms, smoothed density curves, scatter points.

Both histograms and density curves start from the column's distinct values
with their multiplicities (``value_counts``): one map-side-combined
aggregation, after which everything works on a table no larger than the
number of distinct values, however many rows the log has.  The extremes,
count and spread are scalar subqueries over that table: Spark computes each
once and inlines the value, so no step joins rows to a statistics table.
Empty histogram bins are filled from a ``range`` of bin numbers; the density
curve spreads each distinct value over only the grid points its kernel
reaches.

Several value-count tables can come from one pass over the log (see the chart
tables of :mod:`watchlens.plans.exports`), which is why the public functions
accept either rows or value counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below exp(-745) a double is exactly zero, so a Gaussian term farther than
# this many bandwidths from a grid point adds exactly nothing to its sum.
KERNEL_REACH = 39.0


def value_counts(df: DataFrame, column: str | Column) -> DataFrame:
    """The distinct non-null values of ``column`` as ``x`` (double) with their count ``c``."""
    x = F.col(column) if isinstance(column, str) else column
    return (
        df.select(x.cast("double").alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def _stats(counts: DataFrame) -> dict[str, Column]:
    """Scalar subqueries: lo, hi, n and the sample standard deviation sd.

    The spread is taken in two passes over the distinct values (mean first,
    then squared deviations), which keeps it accurate for large values.
    """
    first = counts.agg(
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.sum("c").alias("n"),
        F.try_divide(F.sum(F.col("x") * F.col("c")), F.sum("c")).alias("mean"),
    )
    mean = first.select("mean").scalar()
    n = first.select("n").scalar()
    spread = counts.agg(
        F.sqrt(F.try_divide(F.sum(F.col("c") * F.pow(F.col("x") - mean, 2)), n - 1)).alias("sd")
    )
    return {
        "lo": first.select("lo").scalar(),
        "hi": first.select("hi").scalar(),
        "n": F.coalesce(n, F.lit(0)),
        "sd": spread.select("sd").scalar(),
    }


def histogram_of_counts(counts: DataFrame, bins: int) -> DataFrame:
    """A ``bins``-bin equal-width histogram from value counts (``x``, ``c``)."""
    s = _stats(counts)
    same = s["lo"] == s["hi"]
    lo = F.when(same, s["lo"] - 0.5).otherwise(s["lo"])
    hi = F.when(same, s["hi"] + 0.5).otherwise(s["hi"])
    binned = counts.select(
        F.least(F.floor((F.col("x") - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)).cast("int").alias("bin"),
        "c",
    )
    per_bin = binned.groupBy("bin").agg(F.sum("c").alias("views"))
    width = (hi - lo) / F.lit(bins)
    frame = counts.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    # At most ``bins`` rows on either side.
    return (
        frame.join(F.broadcast(per_bin), "bin", "left")
        .where(s["n"] > 0)
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("bin_lo"),
            (lo + F.col("bin") * width + width).alias("bin_hi"),
            F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        )
        .orderBy("bin")
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins of the non-null values of ``column``.

    lo and hi are the least and greatest values, widened by 0.5 each way when
    they are equal.  A value's bin is ``least(floor((x - lo) * bins / (hi - lo)),
    bins - 1)``, so only the last bin includes its right edge.  Output columns:
    bin, bin_lo, bin_hi and views; empty bins are included with views 0.  No
    rows when there is no value.  The counts sum to the non-null count.
    """
    return histogram_of_counts(value_counts(df, column), bins)


def density_of_counts(counts: DataFrame, bins: int, points: int = 200) -> DataFrame:
    """A Gaussian density curve from value counts (``x``, ``c``); see :func:`density_curve`."""
    s = _stats(counts)
    lo, hi, n = s["lo"], s["hi"], s["n"]
    h = s["sd"] * F.pow(n.cast("double"), F.lit(-0.2))
    valid = (n >= 2) & (hi > lo)
    span = hi - lo
    step = span / F.lit(points - 1)
    reach = F.lit(KERNEL_REACH) * h
    first = F.greatest(F.ceil((F.col("x") - reach - lo) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("x") + reach - lo) / step), F.lit(points - 1)).cast("int")
    spread = counts.where(valid).select("x", "c", F.explode(F.sequence(first, last)).alias("point"))
    grid_x = lo + F.col("point") * span / F.lit(points - 1)
    terms = spread.select(
        "point",
        (F.col("c") * F.exp(-F.pow((grid_x - F.col("x")) / h, 2) / 2)).alias("k"),
    )
    scale = (span / F.lit(bins)) / (h * F.lit(math.sqrt(2 * math.pi)))
    sums = terms.groupBy("point").agg(F.sum("k").alias("k"))
    frame = counts.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    # At most ``points`` rows on either side.
    return (
        frame.join(F.broadcast(sums), "point", "left")
        .where(valid)
        .select(
            "point",
            (lo + F.col("point") * span / F.lit(points - 1)).alias("x"),
            (F.coalesce(F.col("k"), F.lit(0.0)) * scale).alias("height"),
        )
        .orderBy("point")
    )


def density_curve(df: DataFrame, column: str, bins: int, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``column`` scaled to the counts of a ``bins``-bin histogram.

    With n non-null values x, lo and hi their extremes and w = (hi - lo) / bins,
    the bandwidth is h = stddev_samp(x) * n^(-1/5) (Scott's rule).  Output
    ``points`` rows: point, x = lo + point * (hi - lo) / (points - 1) and
    height = w * sum(exp(-((x - xi) / h)^2 / 2)) / (h * sqrt(2 pi)).  No rows
    when n < 2 or all values are equal.
    """
    return density_of_counts(value_counts(df, column), bins, points)


def scatter_points(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """One row per distinct (x, y, by) with the number of rows there, ``views``.

    Rows with a null x or y are left out; a null ``by`` is a value of its own.
    """
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y, by)
        .agg(F.count(F.lit(1)).alias("views"))
    )
