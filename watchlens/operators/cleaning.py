"""Cleaning of a watch log: incomplete rows, impossible values, repeated views.

Duplicate removal is an aggregation on the five input columns with
``min``/``min_by`` over the record id, which Spark runs as a hash aggregate
with a map-side partial step: a group of copies, however large, reaches the
reducer as one row per map task.  No window sorts the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.columns import INPUT_COLUMNS
from watchlens.functions import is_blank


def incomplete(subset: list[str] | None = None) -> Column:
    """True when any of the input columns is null."""
    cols = subset or INPUT_COLUMNS
    cond = None
    for c in cols:
        x = F.col(c).isNull()
        cond = x if cond is None else cond | x
    return cond


def inconsistent() -> Column:
    """True for an impossible value; a null is never a violation.

    Negative watch time, a skip rate outside 0 to 100, or a video id that is
    empty or only white space.
    """
    violation = (
        (F.col("watch_time_sec") < 0)
        | (F.col("skip_rate_pct") < 0)
        | (F.col("skip_rate_pct") > 100)
        | is_blank("video_id")
    )
    return F.coalesce(violation, F.lit(False))


def drop_incomplete(log: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the five input columns (or ``subset``)."""
    return log.where(~incomplete(subset))


def drop_inconsistent(log: DataFrame) -> DataFrame:
    """Drop rows with impossible values; rows with nulls are left to drop_incomplete."""
    return log.where(~inconsistent())


def drop_duplicate_views(log: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of the input columns: the one with the lowest log_id.

    Nulls count as equal.  Copies of a record (same log_id) are identical, so
    the kept row appears once.  Other columns are taken from the kept record.
    """
    keys = subset or INPUT_COLUMNS
    rest = [c for c in log.columns if c not in keys and c != "log_id"]
    kept = log.groupBy(*keys).agg(
        F.min("log_id").alias("log_id"),
        *[F.min_by(c, "log_id").alias(c) for c in rest],
    )
    return kept.select(*log.columns)


def clean_log(log: DataFrame) -> DataFrame:
    """drop_incomplete, then drop_inconsistent, then drop_duplicate_views.

    Run before enrichment when wanted, because it changes the video baseline.
    Cleaning a cleaned log changes nothing.
    """
    return log.transform(drop_incomplete).transform(drop_inconsistent).transform(drop_duplicate_views)


def cleaning_audit(log: DataFrame) -> DataFrame:
    """What each cleaning step removes: rows_in, incomplete, inconsistent, duplicates, rows_out.

    Both row tests depend only on the five input columns, so one aggregation
    by those columns carries every count: a group's rows are either all
    incomplete, all inconsistent, or all clean, and a clean group keeps one row.
    """
    groups = log.groupBy(*INPUT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flagged = groups.select(
        "n",
        incomplete().alias("is_incomplete"),
        inconsistent().alias("is_inconsistent"),
    )
    clean = ~F.col("is_incomplete") & ~F.col("is_inconsistent")
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("is_incomplete"), F.col("n"))), F.lit(0)).cast("bigint").alias("incomplete"),
        F.coalesce(
            F.sum(F.when(~F.col("is_incomplete") & F.col("is_inconsistent"), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("inconsistent"),
        F.coalesce(F.sum(F.when(clean, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(clean).cast("bigint").alias("rows_out"),
    )


__all__ = [
    "clean_log",
    "cleaning_audit",
    "drop_duplicate_views",
    "drop_incomplete",
    "drop_inconsistent",
    "inconsistent",
    "incomplete",
]
