"""Enrichment: the per-video baseline and the five derived columns.

The replay score compares a view with its video's mean watch time over the
whole, unfiltered log.  That mean is a small aggregate (one row per video id),
so it is computed once, stored, measured and broadcast to the log; the log
itself is never shuffled to attach it.  User and date filters are applied
after enrichment, so they never change a baseline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.functions import engagement_score, replay_score, skip_segment, watch_segment
from watchlens.operators.joins import join_stored


def video_baseline(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Mean watch time per video id over every row of ``log``, or over those alike in the columns ``within``.

    Ids compare exactly; rows with a null id form one group.  The mean skips
    null watch times and is null when none is left.
    """
    return log.groupBy(*within, "video_id").agg(F.avg("watch_time_sec").alias("video_avg_watch"))


def attach_baseline(log: DataFrame, baseline: DataFrame, within: Sequence[str] = (), stored: bool = False) -> DataFrame:
    """Many-to-one left join of ``log`` to ``baseline`` on video id (and ``within``), null matching null.

    Every row of ``log`` is kept.  ``baseline`` must hold ``video_id`` and
    ``video_avg_watch`` with one row per id; it is stored first, unless it is ``stored``.
    """
    keys = [*within, "video_id"]
    return join_stored(log, baseline.select(*keys, "video_avg_watch"), keys, how="left", null_safe=True, stored=stored)


def with_features(log: DataFrame) -> DataFrame:
    """Add watch segment, skip segment and engagement score (no baseline needed)."""
    return log.withColumns(
        {
            "watch_segment": watch_segment("watch_time_sec"),
            "skip_segment": skip_segment("skip_rate_pct"),
            "engagement_score": engagement_score("watch_time_sec", "skip_rate_pct"),
        }
    )


def enrich(log: DataFrame, baseline: DataFrame | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Add the five derived columns to every row of ``log``.

    ``baseline`` defaults to :func:`video_baseline` of ``log`` itself; a given
    one is joined as it is, so it should be small or stored.  Rows that differ in the
    columns ``within`` are logs of their own, each with its own means.  The result has the columns
    of ``log`` followed by watch_segment, skip_segment, engagement_score,
    video_avg_watch and replay_score, and exactly as many rows as ``log``.
    """
    if baseline is None:
        joined = attach_baseline(log, video_baseline(log, within), within)
    else:
        joined = attach_baseline(log, baseline, within, stored=True)
    cols = [c for c in log.columns]
    return joined.select(
        *cols,
        watch_segment("watch_time_sec").alias("watch_segment"),
        skip_segment("skip_rate_pct").alias("skip_segment"),
        engagement_score("watch_time_sec", "skip_rate_pct").alias("engagement_score"),
        F.col("video_avg_watch"),
        replay_score("watch_time_sec", "video_avg_watch").alias("replay_score"),
    )
