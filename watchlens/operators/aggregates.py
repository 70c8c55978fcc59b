"""Grouped summaries of an enriched log.

Every summary is one ``groupBy`` of declarative aggregates (count, avg, min,
max), so Spark reduces each map task's rows per key before the shuffle and a
video or viewer holding a large share of the log adds one row per task to the
shuffle, not its whole volume.  Null keys form groups of their own and video
ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions import metric_aggs
from watchlens.session import store


def group_metrics(en: DataFrame, keys: list[str], metrics: list[str] | None = None) -> DataFrame:
    """Named metrics per group: the keys followed by the metric columns.

    ``metrics`` defaults to the standard ones: views, avg_watch, avg_skip,
    avg_engagement and avg_replay.
    """
    return en.groupBy(*keys).agg(*metric_aggs(metrics))


def video_group_metrics(log: DataFrame, by: list[str], metrics: list[str] | None = None) -> DataFrame:
    """Like :func:`group_metrics` per video and ``by``, replay scores included, from a log without baseline.

    Within a video, the mean replay score of a group is its mean watch time
    over the video's.  The latter follows from the groups themselves, so the
    log is read once and nothing is joined to it.  ``log`` must hold all views
    of its videos, with :func:`watchlens.operators.enrich.with_features` columns
    where keys or metrics need them, and ``by`` few values for each video, such
    as segments or dates.
    """
    keys = ["video_id", *by]
    names = metrics or ["views", "avg_watch", "avg_skip", "avg_engagement", "avg_replay"]
    replay = {"avg_replay", "replay_freq"}
    plain = [n for n in dict.fromkeys(["avg_watch", *names]) if n not in replay]
    groups = log.groupBy(*keys).agg(
        *metric_aggs(plain), F.sum(F.col("watch_time_sec").cast("double")).alias("_total"), F.count("watch_time_sec").alias("_n")
    )
    mean = F.col("avg_watch")
    if by:
        video = Window.partitionBy("video_id")
        groups = groups.withColumn("_all", F.sum("_n").over(video)).withColumn("_total", F.sum("_total").over(video))
        mean = F.when(F.col("_all") > 0, F.col("_total") / F.col("_all"))
    score = F.when(mean > 0, F.col("avg_watch") / mean).otherwise(F.lit(0.0))
    return groups.select(*keys, *[score.alias(n) if n in replay else F.col(n) for n in names])


def video_watch_range(en: DataFrame) -> DataFrame:
    """Per video: mean, shortest and longest watch time."""
    return group_metrics(en, ["video_id"], ["avg_watch", "min_watch", "max_watch"])


def user_engagement(en: DataFrame) -> DataFrame:
    """Per viewer: mean engagement score and mean skip rate."""
    return group_metrics(en, ["user_id"], ["avg_engagement", "avg_skip"])


def watch_cells(en: DataFrame) -> DataFrame:
    """Heatmap cells: mean watch time per observed (video, watch segment)."""
    return group_metrics(en, ["video_id", "watch_segment"], ["avg_watch"])


def skip_cells(en: DataFrame) -> DataFrame:
    """Heatmap cells: mean skip rate per observed (video, skip segment)."""
    return group_metrics(en, ["video_id", "skip_segment"], ["avg_skip"])


def replay_cells(en: DataFrame) -> DataFrame:
    """Heatmap cells: mean replay score per observed (video, watch segment)."""
    return group_metrics(en, ["video_id", "watch_segment"], ["avg_replay"])


def daily_trends(en: DataFrame, with_views: bool = False) -> DataFrame:
    """Per viewing date that occurs, in date order: mean watch, skip and engagement.

    The null date is one row (first in the order).  Dates without rows are not
    filled in.
    """
    names = (["views"] if with_views else []) + ["avg_watch", "avg_skip", "avg_engagement"]
    return group_metrics(en, ["watch_date"], names).orderBy(F.col("watch_date").asc_nulls_first())


def trends_in_range(en: DataFrame, start, end, video_id: str | None = None) -> DataFrame:
    """Daily trends between two dates, both inclusive, optionally for one video (exact id).

    Rows with a null date never fall in a range.
    """
    cond = (F.col("watch_date") >= F.lit(start).cast("date")) & (F.col("watch_date") <= F.lit(end).cast("date"))
    if video_id is not None:
        cond = cond & (F.col("video_id") == F.lit(video_id))
    return daily_trends(en.where(cond))


def video_summary(en: DataFrame) -> DataFrame:
    """Per video: mean watch time, mean skip rate and mean replay score (replay_freq)."""
    return group_metrics(en, ["video_id"], ["avg_watch", "avg_skip", "replay_freq"])


def whole_video_summary(log: DataFrame) -> DataFrame:
    """:func:`video_summary` of all viewers, from one read of a log that is not enriched."""
    return video_group_metrics(log, [], ["avg_watch", "avg_skip", "replay_freq"])


def user_profile(en: DataFrame, users: list[int] | None = None) -> DataFrame:
    """Per viewer (all, or the listed ones): the standard metrics."""
    if users is not None:
        en = en.where(F.col("user_id").isin(list(users)))
    return group_metrics(en, ["user_id"])


def user_daily_trends(en: DataFrame) -> DataFrame:
    """Per viewer and viewing date: the standard metrics."""
    return group_metrics(en, ["user_id", "watch_date"])


def user_video_engagement(en: DataFrame) -> DataFrame:
    """Per viewer and video: the standard metrics."""
    return group_metrics(en, ["user_id", "video_id"])


def video_daily_trends(en: DataFrame) -> DataFrame:
    """Per video and viewing date: the standard metrics."""
    return group_metrics(en, ["video_id", "watch_date"])


def video_profile(en: DataFrame, video_id: str) -> DataFrame:
    """One video's standard metrics per watch segment (exact id)."""
    return group_metrics(en.where(F.col("video_id") == F.lit(video_id)), ["video_id", "watch_segment"])


def segment_drilldown(en: DataFrame) -> DataFrame:
    """Standard metrics per observed (watch segment, skip segment)."""
    return group_metrics(en, ["watch_segment", "skip_segment"])


def user_replay_cells(en: DataFrame) -> DataFrame:
    """Views and mean replay score per observed (video, watch segment)."""
    return group_metrics(en, ["video_id", "watch_segment"], ["views", "avg_replay"])


def distinct_users(log: DataFrame) -> DataFrame:
    """The distinct non-null viewers, in ascending numeric order."""
    return (
        log.select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
        .orderBy("user_id")
    )


def calendar_profile(en: DataFrame, unit: str) -> DataFrame:
    """Standard metrics per calendar unit.

    ``unit`` is ``hour`` (hour of event_ts, 0-23, as stored), ``weekday`` (ISO
    day of week of watch_date, 1 Monday to 7 Sunday) or ``month`` (first day of
    watch_date's month, as ``month_start``).  Rows whose time is null are left
    out.
    """
    if unit == "hour":
        key, src = F.hour("event_ts").cast("int"), "event_ts"
        name = "hour"
    elif unit == "weekday":
        key, src = (F.weekday("watch_date") + 1).cast("int"), "watch_date"
        name = "weekday"
    elif unit == "month":
        key, src = F.trunc("watch_date", "month"), "watch_date"
        name = "month_start"
    else:
        raise ValueError(f"unknown calendar unit {unit!r}; use hour, weekday or month")
    return group_metrics(en.where(F.col(src).isNotNull()).withColumn(name, key), [name])


def grouped_by_sets(df: DataFrame, sets: dict[str, list[str]], aggs: list) -> dict[str, DataFrame]:
    """Aggregate ``df`` by several key sets in one pass; return one table per set.

    ``groupingSets`` expands each row once per set and aggregates them all
    together with a map-side partial step, so ``df`` is read and shuffled
    once.  ``grouping_id`` tells the sets apart even where a key is null.  The
    grouped result (one row per group) is stored once: otherwise the
    optimizer would push each table's ``grouping_id`` filter below the
    aggregation and read ``df`` once per table.  Each returned table holds its
    set's keys followed by the aggregate columns.
    """
    keys = list(dict.fromkeys(k for cols in sets.values() for k in cols))
    grouped = df.groupingSets([[F.col(c) for c in cols] for cols in sets.values()], *[F.col(c) for c in keys]).agg(
        F.grouping_id(*[F.col(c) for c in keys]).alias("_gid"), *aggs
    )
    grouped = store(grouped)
    names = [c for c in grouped.columns if c not in keys and c != "_gid"]

    def gid(cols: list[str]) -> int:
        # Bit (len - 1 - i) is set for every key i that the set does not group by.
        return sum(1 << (len(keys) - 1 - i) for i, c in enumerate(keys) if c not in cols)

    return {
        name: grouped.where(F.col("_gid") == gid(cols)).select(*cols, *names)
        for name, cols in sets.items()
    }
