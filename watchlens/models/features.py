"""Per-viewer history features as of a cutoff date.

Everything is one aggregation by viewer over the rows before the cutoff,
with a map-side partial step, so a viewer with a large share of the log costs
one partial row per task.  Rows on or after the cutoff never reach a feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.functions import engagement_score

FEATURES = [
    "log_views",
    "log_active_days",
    "recency_days",
    "tenure_days",
    "log_views_7d",
    "log_views_28d",
    "active_days_28d",
    "mean_watch",
    "median_watch",
    "mean_skip",
    "mean_engagement",
    "median_engagement",
    "mean_engagement_28d",
]


def _day(d: str | dt.date) -> Column:
    return F.lit(d).cast("date")


def history_features(log: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """One row per non-null viewer with a row dated before ``cutoff``: user_id and FEATURES.

    Missing measures take no part in means and medians.  Means of watch time
    and engagement are on a logarithmic scale that keeps their sign, so a
    player reporting watch times of days does not swamp a viewer's features.
    Medians are quantile-sketch estimates.
    """
    cut = _day(cutoff)
    rows = log.where(F.col("user_id").isNotNull() & (F.col("watch_date") < cut)).select(
        "user_id",
        "watch_date",
        F.col("watch_time_sec").alias("watch"),
        "skip_rate_pct",
        engagement_score("watch_time_sec", "skip_rate_pct").alias("eng"),
        F.date_diff(cut, F.col("watch_date")).alias("age"),
    )
    recent = F.col("age") <= 28
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("watch_date").alias("active_days"),
        F.min("age").alias("recency_days"),
        F.max("age").alias("tenure_days"),
        F.count_if(F.col("age") <= 7).alias("views_7d"),
        F.count_if(recent).alias("views_28d"),
        F.count_distinct(F.when(recent, F.col("watch_date"))).alias("active_days_28d"),
        F.avg("watch").alias("mean_watch"),
        F.percentile_approx("watch", 0.5, 1000).alias("median_watch"),
        F.avg("skip_rate_pct").alias("mean_skip"),
        F.avg("eng").alias("mean_engagement"),
        F.percentile_approx("eng", 0.5, 1000).alias("median_engagement"),
        F.avg(F.when(recent, F.col("eng"))).alias("mean_engagement_28d"),
    )
    return agg.select(
        "user_id",
        F.log1p("views").alias("log_views"),
        F.log1p("active_days").alias("log_active_days"),
        F.col("recency_days").cast("double"),
        F.col("tenure_days").cast("double"),
        F.log1p("views_7d").alias("log_views_7d"),
        F.log1p("views_28d").alias("log_views_28d"),
        F.col("active_days_28d").cast("double"),
        F.asinh("mean_watch").alias("mean_watch"),
        F.col("median_watch").cast("double"),
        F.col("mean_skip").cast("double"),
        F.asinh("mean_engagement").alias("mean_engagement"),
        F.col("median_engagement").cast("double"),
        F.asinh(F.coalesce(F.col("mean_engagement_28d"), F.col("mean_engagement"))).alias(
            "mean_engagement_28d"
        ),
    )


def active_between(log: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Distinct non-null viewers with a row dated in [start, end)."""
    return (
        log.where(
            F.col("user_id").isNotNull() & (F.col("watch_date") >= _day(start)) & (F.col("watch_date") < _day(end))
        )
        .select("user_id")
        .distinct()
    )
