"""The dashboard's computation: eight result tables from one enriched log.

``build_report`` enriches the whole log (so every video mean uses every
viewer), optionally keeps one viewer, and defines the eight tables the page
shows.  The tables are lazy; ``report_sizes`` materialises them.

The seven grouped tables are computed in one pass: a single aggregation over
grouping sets of the enriched rows, so the log is scanned and shuffled once
for all of them rather than once per table.  The grouped result is small (one
row per group) and is stored once, and each table is a filter of it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.operators import aggregates as agg
from watchlens.operators import ranking
from watchlens.operators.enrich import enrich, video_baseline
from watchlens.operators.filters import filter_user
from watchlens.session import new_work_path, store, write_counted

SECTIONS = [
    "preview",
    "top_videos",
    "top_users",
    "watch_cells",
    "skip_cells",
    "replay_cells",
    "daily_trends",
    "video_summary",
]


def preview(en: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest log_id (a distributed take-ordered)."""
    return en.orderBy("log_id").limit(n)


def enriched_preview(log: DataFrame, n: int = 5, baseline: DataFrame | None = None) -> DataFrame:
    """The first ``n`` rows of a log, enriched after they are chosen.

    Without a given ``baseline`` only their own videos' means are computed.
    """
    rows = store(preview(log, n), "preview")
    if baseline is None:
        videos = rows.select(F.col("video_id").alias("_chosen")).distinct()
        own = log.join(F.broadcast(videos), F.col("video_id").eqNullSafe(F.col("_chosen")), "left_semi")
        baseline = video_baseline(own)
    return enrich(rows, baseline).orderBy("log_id")


@dataclass
class Report:
    """The eight result tables of the dashboard, as lazy DataFrames."""

    preview: DataFrame
    top_videos: DataFrame
    top_users: DataFrame
    watch_cells: DataFrame
    skip_cells: DataFrame
    replay_cells: DataFrame
    daily_trends: DataFrame
    video_summary: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SECTIONS}


class EmptySelection(ValueError):
    """No row of the log survives the viewer filter."""


def build_report(en: DataFrame, k: int = 5, n: int = 5) -> Report:
    """The eight tables over an enriched (and possibly filtered) log, each defined as its own query."""
    return Report(
        preview=preview(en, n),
        top_videos=ranking.top_videos(en, k),
        top_users=ranking.top_users(en, k),
        watch_cells=agg.watch_cells(en),
        skip_cells=agg.skip_cells(en),
        replay_cells=agg.replay_cells(en),
        daily_trends=agg.daily_trends(en),
        video_summary=agg.video_summary(en),
    )


# Key sets of the grouped report tables.
_GROUPINGS = {
    "video": ["video_id"],
    "user": ["user_id"],
    "watch_cell": ["video_id", "watch_segment"],
    "skip_cell": ["video_id", "skip_segment"],
    "date": ["watch_date"],
}


def build_report_one_pass(en: DataFrame, k: int = 5, n: int = 5) -> Report:
    """The same eight tables, with the seven grouped ones from one aggregation
    over grouping sets (see :func:`watchlens.operators.aggregates.grouped_by_sets`)."""
    parts = agg.grouped_by_sets(
        en,
        _GROUPINGS,
        [
            F.avg("watch_time_sec").alias("avg_watch"),
            F.min("watch_time_sec").alias("min_watch"),
            F.max("watch_time_sec").alias("max_watch"),
            F.avg("skip_rate_pct").alias("avg_skip"),
            F.avg("engagement_score").alias("avg_engagement"),
            F.avg("replay_score").alias("avg_replay"),
        ],
    )
    return report_of_groups(parts, preview(en, n), k)


def report_of_groups(parts: dict[str, DataFrame], first_rows: DataFrame, k: int = 5) -> Report:
    """The eight tables from the means by video, user, watch cell, skip cell and date, and the preview's rows."""
    videos, users, watch = parts["video"], parts["user"], parts["watch_cell"]
    return Report(
        preview=first_rows,
        top_videos=ranking.top_k(
            videos.select("video_id", "avg_watch", "min_watch", "max_watch"), "avg_watch", ["video_id"], k
        ),
        top_users=ranking.top_k(
            users.select("user_id", "avg_engagement", "avg_skip"), "avg_engagement", ["user_id"], k
        ),
        watch_cells=watch.select("video_id", "watch_segment", "avg_watch"),
        skip_cells=parts["skip_cell"].select("video_id", "skip_segment", "avg_skip"),
        replay_cells=watch.select("video_id", "watch_segment", "avg_replay"),
        daily_trends=parts["date"]
        .select("watch_date", "avg_watch", "avg_skip", "avg_engagement")
        .orderBy(F.col("watch_date").asc_nulls_first()),
        video_summary=videos.select("video_id", "avg_watch", "avg_skip", F.col("avg_replay").alias("replay_freq")),
    )


def report_for(log: DataFrame, user_id: int | None = None, one_pass: bool = True) -> Report:
    """Enrich the whole log, keep one viewer if asked, and build the report.

    Raises :class:`EmptySelection` when no row survives the filter.
    """
    baseline = store(video_baseline(log), "baseline")
    en = filter_user(enrich(log, baseline), user_id)
    if user_id is not None and en.select("log_id").isEmpty():
        raise EmptySelection(f"viewer {user_id} has no rows in the log")
    report = build_report_one_pass(en) if one_pass else build_report(en)
    return replace(report, preview=enriched_preview(filter_user(log, user_id), baseline=baseline))


def report_sizes(report: Report) -> DataFrame:
    """One row per table: section and row_count.

    Every table is stored in full under the session's shared folder, and its
    rows are counted as they are written.
    """
    spark = report.preview.sparkSession
    folder = new_work_path(spark, "report")
    counts = write_counted(report.tables(), lambda name, df: df.write.parquet(f"{folder}/{name}"))
    return spark.createDataFrame(list(counts.items()), "section string, row_count bigint")
