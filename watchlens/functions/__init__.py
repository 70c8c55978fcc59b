"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from watchlens.functions.expressions import (
    engagement_score,
    hour_start,
    is_blank,
    metric_aggs,
    normalized_variant,
    replay_score,
    skip_segment,
    tidy_video_id,
    watch_segment,
    week_start,
)

__all__ = [
    "engagement_score",
    "hour_start",
    "is_blank",
    "metric_aggs",
    "normalized_variant",
    "replay_score",
    "skip_segment",
    "tidy_video_id",
    "watch_segment",
    "week_start",
]
