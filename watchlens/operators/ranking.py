"""Rankings: top-k, orderings with positions and top-k per group.

Top-k is ``orderBy`` next to ``limit``, which Spark runs as a distributed
take-ordered: every task keeps its own k best rows and only those meet.  Top-k
per group ranks already aggregated cells, never raw rows, so a popular group
is a handful of rows by the time it is windowed.  Positions over a whole table
come from a range-partitioned sort plus per-partition offsets, so no step sees
all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.operators.aggregates import user_engagement, user_profile, video_group_metrics, video_watch_range
from watchlens.session import store


def order_columns(metric: str, keys: list[str], descending: bool = True) -> list[Column]:
    """Sort order: the metric (nulls last), then each key ascending with nulls last."""
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return [m] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, metric: str, keys: list[str], k: int = 5, descending: bool = True) -> DataFrame:
    """The ``k`` rows highest (or lowest) in ``metric``; ties go to the smaller key."""
    return df.orderBy(*order_columns(metric, keys, descending)).limit(k)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows of ``df`` from 1 in ``order``, which must be a total order.

    The table is range-partitioned and sorted, stored once so that every later
    read sees the same partitions, and each row's position is its partition's
    offset (a running count over the partitions' sizes, one row per partition)
    plus its index within the partition.
    """
    sorted_df = store(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .select(
            (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.col("_first") + 1).alias(name),
            *df.columns,
        )
    )


def sort_by_metric(
    df: DataFrame, metric: str, keys: list[str], descending: bool = True, k: int | None = None
) -> DataFrame:
    """Order any result by ``metric`` (nulls last, ties by key) with each row's position.

    With ``k`` only the first ``k`` rows are kept, through a distributed
    take-ordered rather than a full numbering.
    """
    order = order_columns(metric, keys, descending)
    if k is not None:
        limited = df.orderBy(*order).limit(k)
        return limited.select(
            F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *df.columns
        )
    return with_position(df, order).withColumn("position", F.col("position").cast("bigint"))


def top_videos(en: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` videos with the highest mean watch time, with shortest and longest watch."""
    return top_k(video_watch_range(en), "avg_watch", ["video_id"], k)


def top_users(en: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` viewers with the highest mean engagement score."""
    return top_k(user_engagement(en), "avg_engagement", ["user_id"], k)


def top_videos_by_skip(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` videos of a video summary with the highest mean skip rate."""
    return top_k(summary, "avg_skip", ["video_id"], k)


def top_videos_by_replays(en: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` videos with the most replay views (replay score above 1)."""
    counts = en.groupBy("video_id").agg(
        F.count_if(F.col("replay_score") > 1).alias("replay_count"),
        F.count(F.lit(1)).alias("views"),
    )
    return top_k(counts, "replay_count", ["video_id"], k)


def top_users_by_replay(en: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` viewers with the highest mean replay score, with their standard metrics."""
    return top_k(user_profile(en), "avg_replay", ["user_id"], k)


def hot_zones(log: DataFrame, metric: str = "views", k: int = 3) -> DataFrame:
    """Per video, the ``k`` watch segments highest in ``metric``, with ``zone_rank``.

    ``metric`` is ``views``, ``avg_skip`` or ``avg_replay``.  Cells with a null
    segment are left out; null metric values rank last and ties go to the
    smaller segment.  The segment is a duration bucket (whole minutes modulo
    10), not a position in the video.  ``log`` holds all viewers' rows with
    their segments; the baseline of replay scores follows from the cells.
    """
    cells = video_group_metrics(
        log.where(F.col("watch_segment").isNotNull()),
        ["watch_segment"],
        ["views", "avg_skip", "avg_replay"],
    )
    w = Window.partitionBy("video_id").orderBy(*order_columns(metric, ["watch_segment"]))
    return (
        cells.withColumn("zone_rank", F.row_number().over(w).cast("int"))
        .where(F.col("zone_rank") <= k)
    )
