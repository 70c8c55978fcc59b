"""Joins against a side that is usually small, stored before it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.session import store


def join_stored(
    big: DataFrame, small: DataFrame, keys: list[str], how: str = "left", null_safe: bool = False, stored: bool = False
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, computing ``small`` once.

    ``small`` is stored as Parquet, unless it is ``stored`` already, so Spark knows its size in bytes: it is
    broadcast within the session's ``spark.sql.autoBroadcastJoinThreshold``, and
    beyond that the join shuffles and adaptive execution splits skewed keys of
    ``big``.  The columns of the result are those of ``big`` followed by the
    non-key columns of ``small``.
    """
    side = small if stored else store(small, "join-side")
    if not null_safe:
        return big.join(side, keys, how).select(*big.columns, *[c for c in side.columns if c not in keys and "semi" not in how and "anti" not in how])
    b, s = big.alias("_big"), side.alias("_small")
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(f"_big.{k}").eqNullSafe(F.col(f"_small.{k}"))
    extra = [] if "semi" in how or "anti" in how else [F.col(f"_small.{c}") for c in side.columns if c not in keys]
    return b.join(s, condition, how).select(*[F.col(f"_big.{c}") for c in big.columns], *extra)
