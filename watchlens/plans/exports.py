"""Export jobs: filtered rows, summaries, the cleaned and enriched log, chart tables.

Every job writes to new folders (an existing folder is an error) with the
round-trip-exact options of :mod:`watchlens.sinks.files`, then returns what it
wrote, read back with the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.columns import ENRICHED_SCHEMA
from watchlens.operators import aggregates as agg
from watchlens.operators import distributions, ranking, reshape
from watchlens.operators.cleaning import clean_log
from watchlens.functions import engagement_score, replay_score, skip_segment, watch_segment
from watchlens.operators.enrich import enrich, with_features
from watchlens.operators.joins import join_stored
from watchlens.session import passing_tables, store, write_counted
from watchlens.sinks.files import export, read_export

SUMMARY_SCHEMA = "video_id STRING, avg_watch DOUBLE, avg_skip DOUBLE, replay_freq DOUBLE"


def _schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def export_rows(df: DataFrame, path: str, fmt: str, schema: str | None = None, compression: str = "none") -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it read back."""
    export(df, path, fmt, compression=compression)
    return read_export(df.sparkSession, path, schema or _schema_of(df), fmt)


def export_filtered(log: DataFrame, path: str, user_id: int, fmt: str = "csv") -> DataFrame:
    """One viewer's enriched rows (video means over every viewer) as CSV or JSON Lines."""
    en = enrich(log).where(F.col("user_id") == F.lit(user_id))
    return export_rows(en, path, fmt, ENRICHED_SCHEMA)


def export_video_summary(log: DataFrame, path: str, fmt: str = "json") -> DataFrame:
    """The per-video summary as JSON Lines (nulls written out) or CSV."""
    return export_rows(agg.whole_video_summary(log), path, fmt, SUMMARY_SCHEMA)


def clean_enrich_export(log: DataFrame, csv_path: str, json_path: str) -> tuple[DataFrame, DataFrame]:
    """Clean the log, enrich it with means over the cleaned rows, write CSV and JSON Lines.

    The cleaned and enriched rows are stored once (they are written twice), then
    both files are written from the stored copy, which is deleted afterwards.
    The files are compressed with gzip, since as plain text the whole log would
    take many times its stored size.  Returns both read back.
    """
    with passing_tables(log.sparkSession):
        en = store(enrich(clean_log(log)))
        return tuple(
            export_rows(en, path, fmt, ENRICHED_SCHEMA, compression="gzip") for path, fmt in ((csv_path, "csv"), (json_path, "json"))
        )


CHARTS = [
    "watch_matrix",
    "skip_matrix",
    "replay_matrix",
    "daily_trends",
    "trend_series",
    "video_summary",
    "video_series",
    "top_videos",
    "watch_histogram",
    "skip_histogram",
    "engagement_histogram",
    "watch_density_curve",
    "skip_density_curve",
    "watch_skip_points",
]


def _matrix(cells: DataFrame, row: str, value: str, videos: list[str]) -> DataFrame:
    """A grid from per-(video, row) means: a row per non-null segment, a column per video."""
    grid = (
        cells.where(F.col("video_id").isin(videos) & F.col(row).isNotNull())
        .groupBy(row)
        .pivot("video_id", videos)
        .agg(F.first(value))
    )
    return grid.select(row, *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in videos])


def _weighted_mean(x: str) -> F.Column:
    """Mean of ``x`` over the rows a point stands for (``n`` each), skipping nulls."""
    return F.try_divide(F.sum(F.col("n") * F.col(x)), F.sum(F.when(F.col(x).isNotNull(), F.col("n"))))


def _value_counts(points: DataFrame, value: F.Column) -> DataFrame:
    return (
        points.select(value.cast("double").alias("x"), "n")
        .where(F.col("x").isNotNull())
        .groupBy("x")
        .agg(F.sum("n").alias("c"))
    )


def chart_tables(log: DataFrame, videos: list[str]) -> dict[str, DataFrame]:
    """The table behind every chart of the page, for all viewers, in two passes.

    Every chart but the daily trends depends on a row only through its watch
    time, skip rate and video.  So the log is first reduced to its distinct
    (watch_time_sec, skip_rate_pct, video_id) points with their row counts;
    the per-video baseline is derived from them and joined to them, and the
    scored points are stored once.  The cells,
    the per-video summary, each measure's distinct values and the scatter
    points are then computed from that table (means weighted by the counts),
    and the log itself is never joined.  The daily trends are a second pass.
    Where values repeat, as they do in a large log, the points table is far
    smaller than the log.
    Each table equals the query of the same name.
    """
    points = log.groupBy("watch_time_sec", "skip_rate_pct", "video_id").agg(F.count(F.lit(1)).alias("n"))
    baseline = points.groupBy("video_id").agg(_weighted_mean("watch_time_sec").alias("video_avg_watch"))
    scored = join_stored(points, baseline, ["video_id"], how="left", null_safe=True)
    scored = store(
        scored.select(
            "*",
            watch_segment("watch_time_sec").alias("watch_segment"),
            skip_segment("skip_rate_pct").alias("skip_segment"),
            engagement_score("watch_time_sec", "skip_rate_pct").alias("engagement_score"),
            replay_score("watch_time_sec", "video_avg_watch").alias("replay_score"),
        )
    )
    watch_cells = scored.groupBy("video_id", "watch_segment").agg(
        _weighted_mean("watch_time_sec").alias("avg_watch"), _weighted_mean("replay_score").alias("avg_replay")
    )
    skip_cells = scored.groupBy("video_id", "skip_segment").agg(_weighted_mean("skip_rate_pct").alias("avg_skip"))
    per_video = scored.groupBy("video_id").agg(
        _weighted_mean("watch_time_sec").alias("avg_watch"),
        F.min("watch_time_sec").alias("min_watch"),
        F.max("watch_time_sec").alias("max_watch"),
        _weighted_mean("skip_rate_pct").alias("avg_skip"),
        _weighted_mean("replay_score").alias("replay_freq"),
    )
    summary = per_video.select("video_id", "avg_watch", "avg_skip", "replay_freq")
    trends = store(agg.daily_trends(with_features(log)))
    # Each feeds a histogram and a density curve.
    watch_counts = store(_value_counts(scored, F.col("watch_time_sec")))
    skip_counts = store(_value_counts(scored, F.col("skip_rate_pct")))
    scatter = scored.where(F.col("watch_time_sec").isNotNull() & F.col("skip_rate_pct").isNotNull())
    return {
        "watch_matrix": _matrix(watch_cells, "watch_segment", "avg_watch", videos),
        "skip_matrix": _matrix(skip_cells, "skip_segment", "avg_skip", videos),
        "replay_matrix": _matrix(watch_cells, "watch_segment", "avg_replay", videos),
        "daily_trends": trends,
        "trend_series": reshape.to_series(trends, "watch_date", ["avg_watch", "avg_skip", "avg_engagement"]),
        "video_summary": summary,
        "video_series": reshape.to_series(summary, "video_id", ["avg_watch", "avg_skip", "replay_freq"]),
        "top_videos": ranking.top_k(
            per_video.select("video_id", "avg_watch", "min_watch", "max_watch"), "avg_watch", ["video_id"], 5
        ),
        "watch_histogram": distributions.histogram_of_counts(watch_counts, 15),
        "skip_histogram": distributions.histogram_of_counts(skip_counts, 10),
        "engagement_histogram": distributions.histogram_of_counts(
            _value_counts(scored, F.col("engagement_score")), 15
        ),
        "watch_density_curve": distributions.density_of_counts(watch_counts, 15),
        "skip_density_curve": distributions.density_of_counts(skip_counts, 10),
        "watch_skip_points": scatter.select(
            "watch_time_sec", "skip_rate_pct", "video_id", F.col("n").cast("bigint").alias("views")
        ),
    }


def chart_tables_export(spark: SparkSession, log: DataFrame, folder: str, videos: list[str]) -> DataFrame:
    """Write each chart table as CSV with a header into ``folder/<chart>``.

    Returns one row per chart: chart and row_count, the rows written.
    """
    counts = write_counted(chart_tables(log, videos), lambda name, df: export(df, f"{folder}/{name}", "csv"))
    return spark.createDataFrame(list(counts.items()), "chart string, row_count bigint")
