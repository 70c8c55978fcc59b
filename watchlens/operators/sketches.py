"""Approximate aggregates: distinct counts (HyperLogLog) and medians (quantile sketch).

Both are mergeable sketches, so each map task summarises its rows in fixed
memory and only the sketches are shuffled; a key holding a third of the log
costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logarithm of the distinct-count sketch's registers: a standard error of 0.8 %.
DISTINCT_LOG_REGISTERS = 14

# Quantile sketch accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Estimated number of distinct non-null ``column`` values per group, from one pass.

    Small groups are held exactly by the sketch; a group of nulls alone has 0.
    Null keys are groups of their own.
    """
    sketch = F.hll_sketch_agg(column, DISTINCT_LOG_REGISTERS)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_median(
    df: DataFrame, keys: list[str], column: str, name: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """An observed value of ``column`` per group whose rank is within n / accuracy of the median."""
    return df.groupBy(*keys).agg(F.percentile_approx(column, 0.5, accuracy).alias(name))
