"""Reshaping: heatmap grids, long-form series and side-by-side comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.columns import STANDARD_METRICS
from watchlens.operators.aggregates import group_metrics


def to_matrix(en: DataFrame, row: str, measure: str, videos: list[str]) -> DataFrame:
    """A grid of the mean of ``measure``: a row per non-null ``row`` value, a column per video.

    Only rows of the listed (exact) video ids take part.  A cell is 0.0 when
    that video has no row in that segment or its mean is null.  Passing the
    videos fixes the output columns and spares Spark a job to find them.
    """
    cells = (
        en.where(F.col("video_id").isin(videos) & F.col(row).isNotNull())
        .groupBy(row)
        .pivot("video_id", videos)
        .agg(F.avg(measure))
    )
    return cells.select(row, *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in videos])


def watch_matrix(en: DataFrame, videos: list[str]) -> DataFrame:
    """Mean watch time per watch segment and video."""
    return to_matrix(en, "watch_segment", "watch_time_sec", videos)


def skip_matrix(en: DataFrame, videos: list[str]) -> DataFrame:
    """Mean skip rate per skip segment and video."""
    return to_matrix(en, "skip_segment", "skip_rate_pct", videos)


def replay_matrix(en: DataFrame, videos: list[str]) -> DataFrame:
    """Mean replay score per watch segment and video."""
    return to_matrix(en, "watch_segment", "replay_score", videos)


def to_series(df: DataFrame, key: str | list[str], metrics: list[str]) -> DataFrame:
    """Long form for line and bar charts: the key, ``metric`` and ``value`` (nulls kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        keys, metrics, "metric", "value"
    )


def metric_table(en: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """Standard metrics of the chosen key values in long form: key, metric, value.

    ``chosen`` holds the key values, one row each; it is small by construction
    (a list of ids) and joined as a broadcast semi-join.
    """
    picked = en.join(F.broadcast(chosen.select(key).distinct()), key, "left_semi")
    profile = group_metrics(picked, [key])
    return to_series(profile, key, STANDARD_METRICS)


def compare(en: DataFrame, key: str, ids: list) -> DataFrame:
    """Side by side: a row per standard metric, a column per chosen id.

    A column is null for an id without rows.  All five metric rows are always
    present.
    """
    spark = en.sparkSession
    chosen = spark.createDataFrame([(i,) for i in ids], f"{key} {dict(en.dtypes)[key]}")
    long = metric_table(en, key, chosen)
    wide = long.groupBy("metric").pivot(key, ids).agg(F.first("value"))
    names = spark.createDataFrame([(m, i) for i, m in enumerate(STANDARD_METRICS)], "metric string, _order int")
    out = names.join(wide, "metric", "left").orderBy("_order")
    return out.select("metric", *[F.col(f"`{i}`").alias(str(i)) for i in ids])
