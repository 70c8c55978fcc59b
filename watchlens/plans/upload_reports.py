"""The dashboard's tables for many uploaded logs at once, each from its own rows.

Every key set of the dashboard gets the upload in front, so one aggregation
serves all uploads and a video's mean never mixes two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions import metric_aggs
from watchlens.operators.aggregates import grouped_by_sets
from watchlens.operators.enrich import enrich
from watchlens.operators.ranking import order_columns
from watchlens.session import store

UPLOAD = "upload_id"
METRICS = ["views", "avg_watch", "min_watch", "max_watch", "avg_skip", "avg_engagement", "avg_replay"]


def _first(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each upload."""
    w = Window.partitionBy(UPLOAD).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def upload_reports(log: DataFrame, k: int = 5, n: int = 5) -> dict[str, DataFrame]:
    """The eight tables of the dashboard with ``upload_id`` in front, stored under the shared folder.

    ``log`` holds admitted lines: upload_id, line_no and the five input
    columns.  The preview shows each upload's first ``n`` lines, the top tables
    ``k`` rows for each upload.  ``video_summary`` has all metrics and counts
    the replay views (replay score above 1).
    """
    en = enrich(log, within=[UPLOAD])
    keys = {
        "video": ["video_id"], "user": ["user_id"], "watch": ["video_id", "watch_segment"],
        "skip": ["video_id", "skip_segment"], "date": ["watch_date"],
    }
    parts = grouped_by_sets(
        en, {name: [UPLOAD, *by] for name, by in keys.items()},
        [*metric_aggs(METRICS), F.count_if(F.col("replay_score") > 1).alias("replay_views")],
    )
    tables = {
        "preview": _first(en, [F.col("line_no")], n),
        "top_videos": _first(
            parts["video"].select(UPLOAD, "video_id", "avg_watch", "min_watch", "max_watch"), order_columns("avg_watch", ["video_id"]), k
        ),
        "top_users": _first(
            parts["user"].select(UPLOAD, "user_id", "avg_engagement", "avg_skip"), order_columns("avg_engagement", ["user_id"]), k
        ),
        "watch_cells": parts["watch"].select(UPLOAD, "video_id", "watch_segment", "avg_watch"),
        "skip_cells": parts["skip"].select(UPLOAD, "video_id", "skip_segment", "avg_skip"),
        "replay_cells": parts["watch"].select(UPLOAD, "video_id", "watch_segment", "avg_replay"),
        "daily_trends": parts["date"].select(UPLOAD, "watch_date", "avg_watch", "avg_skip", "avg_engagement"),
        "video_summary": parts["video"],
    }
    return {name: store(df, f"uploads-{name}") for name, df in tables.items()}
