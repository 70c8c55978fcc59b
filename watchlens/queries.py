"""The named queries: each takes a session and the folder holding the tables
and returns a DataFrame.

They read the stored tables (``view_log``, ``videos``, ``upload_files``,
``upload_lines``, ``experiments``, ``ab_assignments``) under ``base_dir`` and
apply the library's operators with the parameters a dashboard user would
pick: viewer 7 for drill-downs, video V100007 for single-video views, February
2024 for date ranges.  Jobs that write (exports, incremental tables, streams)
write under the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.functions import engagement_score
from watchlens.models import prediction, recommend, segments
from watchlens.operators import aggregates as agg
from watchlens.operators import  cleaning, distributions, patterns, ranking, reshape, shifts, sketches
from watchlens.operators import enrich as enrichment
from watchlens.operators.enrich import enrich, with_features
from watchlens.operators.experiments import assignment_conflicts, early_stopping, variant_summary, welch_t_test
from watchlens.operators import filters
from watchlens.operators.filters import filter_user
from watchlens.operators import validation
from watchlens.plans import dashboard, exports, incremental
from watchlens.plans import report as report_plan
from watchlens.plans.upload_reports import upload_reports
from watchlens.session import new_work_path, store
from watchlens.streaming import jobs as streaming
from watchlens.streaming import trending
from watchlens.sources.tables import read_table, read_view_log

# Parameters of the drill-down views.
USER = 7
VIDEO = "V100007"
MONTH_START, MONTH_END = "2024-02-01", "2024-02-29"
# CSV header names that count as a required one.
OTHER_HEADERS = {"userid": "UserID"}
# The ten videos laid out as heatmap columns, and those compared side by side.
MATRIX_VIDEOS = [f"V1000{n:02d}" for n in range(1, 11)]
COMPARED_VIDEOS = ["V100007", "V100001", "V100002"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_view_log(spark, base_dir)


def _enriched(spark: SparkSession, base_dir: str, videos: list[str] | None = None) -> DataFrame:
    # A video's mean depends on its own views alone, so chosen videos are picked before it is taken.
    return enrich(filters.filter_log(_log(spark, base_dir), videos=videos))


def _with_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_features(_log(spark, base_dir))


# --- enrichment and summaries -------------------------------------------------


def enriched_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view with its watch segment, skip segment, engagement, video mean and replay score."""
    return _enriched(spark, base_dir)


def video_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean watch time per video over the unfiltered log."""
    return enrichment.video_baseline(_log(spark, base_dir))


def video_summary_for_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewer 7's per-video means, with replay scores against every viewer's video mean."""
    return agg.video_summary(filter_user(_enriched(spark, base_dir), USER))


def video_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: mean watch time, skip rate and replay score over the whole log."""
    return agg.whole_video_summary(_log(spark, base_dir))


def video_watch_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: mean, shortest and longest watch time."""
    return agg.video_watch_range(_log(spark, base_dir))


def user_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer: mean engagement score and mean skip rate."""
    return agg.user_engagement(with_features(_log(spark, base_dir)))


def watch_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heatmap cells: mean watch time per video and watch segment."""
    return agg.watch_cells(with_features(_log(spark, base_dir)))


def skip_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heatmap cells: mean skip rate per video and skip segment."""
    return agg.skip_cells(with_features(_log(spark, base_dir)))


def replay_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heatmap cells: mean replay score per video and watch segment."""
    return agg.video_group_metrics(_with_features(spark, base_dir), ["watch_segment"], ["avg_replay"])


def daily_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewing date, in date order: mean watch time, skip rate and engagement."""
    return agg.daily_trends(with_features(_log(spark, base_dir)))


def video_daily_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video and viewing date: the standard metrics."""
    return agg.video_group_metrics(_with_features(spark, base_dir), ["watch_date"])


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer: views and mean watch, skip, engagement and replay."""
    return agg.user_profile(_enriched(spark, base_dir))


def user_daily_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer and viewing date: the standard metrics."""
    return agg.user_daily_trends(_enriched(spark, base_dir))


def user_video_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer and video: the standard metrics."""
    return agg.user_video_engagement(_enriched(spark, base_dir))


def video_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video V100007's standard metrics per watch segment."""
    return agg.video_profile(_enriched(spark, base_dir, [VIDEO]), VIDEO)


def video_segment_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video V100007 in February 2024 by watch segment and skip segment."""
    en = filters.filter_log(_enriched(spark, base_dir, [VIDEO]), start=MONTH_START, end=MONTH_END)
    return agg.segment_drilldown(en)


def user_replay_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewer 7's replay score per video and watch segment, against every viewer's video mean."""
    return agg.user_replay_cells(filter_user(_enriched(spark, base_dir), USER))


def distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The viewers offered for drill-down, in numeric order."""
    return agg.distinct_users(_log(spark, base_dir))


def calendar_profile_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard metrics per hour of day of the view."""
    return agg.calendar_profile(_enriched(spark, base_dir), "hour")


def calendar_profile_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard metrics per ISO day of the week."""
    return agg.calendar_profile(_enriched(spark, base_dir), "weekday")


def calendar_profile_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard metrics per calendar month."""
    return agg.calendar_profile(_enriched(spark, base_dir), "month")


# --- filters and ranges ---------------------------------------------------------


def filter_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three videos, the first two weeks of February, watch and skip segments 0 to 4."""
    return filters.filter_log(
        _enriched(spark, base_dir, ["V100007", "V100002", "V100003"]),
        start="2024-02-01",
        end="2024-02-14",
        watch_segments=range(0, 5),
        skip_segments=range(0, 5),
    )


def trends_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trends over February 2024."""
    return agg.trends_in_range(with_features(_log(spark, base_dir)), MONTH_START, MONTH_END)


def video_trends_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trends of video V100007 over February 2024."""
    return agg.trends_in_range(with_features(_log(spark, base_dir)), MONTH_START, MONTH_END, VIDEO)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five enriched views by record id."""
    return report_plan.enriched_preview(_log(spark, base_dir), 5)


# --- rankings -------------------------------------------------------------------


def top_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five videos with the highest mean watch time, with shortest and longest watch."""
    return ranking.top_videos(_log(spark, base_dir), 5)


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five viewers with the highest mean engagement score."""
    return ranking.top_users(with_features(_log(spark, base_dir)), 5)


def top_videos_by_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five videos with the highest mean skip rate."""
    return ranking.top_videos_by_skip(agg.whole_video_summary(_log(spark, base_dir)), 5)


def top_videos_by_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five videos with the most views watched longer than the video's mean."""
    return ranking.top_videos_by_replays(_enriched(spark, base_dir), 5)


def top_users_by_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five viewers with the highest mean replay score."""
    return ranking.top_users_by_replay(_enriched(spark, base_dir), 5)


def sort_videos_by_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The video summary by descending mean skip rate, each row with its position."""
    summary = agg.whole_video_summary(_log(spark, base_dir))
    return ranking.sort_by_metric(summary, "avg_skip", ["video_id"], descending=True).select(
        "position", "video_id", "avg_watch", "avg_skip", "replay_freq"
    )


def hot_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, the three most-watched watch segments."""
    return ranking.hot_zones(_with_features(spark, base_dir), "views", 3)


def skip_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, the three watch segments with the highest mean skip rate."""
    return ranking.hot_zones(_with_features(spark, base_dir), "avg_skip", 3)


def replay_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, the three watch segments with the highest mean replay score."""
    return ranking.hot_zones(_with_features(spark, base_dir), "avg_replay", 3)


def trend_turning_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peaks and dips of daily mean engagement."""
    return patterns.daily_turning_points(with_features(_log(spark, base_dir)), "avg_engagement")


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers by first viewing week, and how many were active in each later week."""
    return patterns.retention_cohorts(_log(spark, base_dir))


# --- reshaping ------------------------------------------------------------------


def watch_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid of mean watch time: a row per watch segment, a column per listed video."""
    return reshape.watch_matrix(_log(spark, base_dir).transform(with_features), MATRIX_VIDEOS)


def skip_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid of mean skip rate: a row per skip segment, a column per listed video."""
    return reshape.skip_matrix(_log(spark, base_dir).transform(with_features), MATRIX_VIDEOS)


def replay_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid of mean replay score: a row per watch segment, a column per listed video."""
    return reshape.replay_matrix(_enriched(spark, base_dir, MATRIX_VIDEOS), MATRIX_VIDEOS)


def trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trends in long form, one series per metric."""
    trends = agg.daily_trends(with_features(_log(spark, base_dir)))
    return reshape.to_series(trends, "watch_date", ["avg_watch", "avg_skip", "avg_engagement"])


def video_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The video summary in long form, one series per metric."""
    summary = agg.whole_video_summary(_log(spark, base_dir))
    return reshape.to_series(summary, "video_id", ["avg_watch", "avg_skip", "replay_freq"])


def compare_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewer 7 and the two smallest other viewer ids, metric by metric (long form)."""
    log = _log(spark, base_dir)
    others = (
        log.select("user_id")
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != USER))
        .distinct()
        .orderBy("user_id")
        .limit(2)
    )
    chosen = others.unionByName(spark.createDataFrame([(USER,)], "user_id bigint"))
    return reshape.metric_table(enrich(log), "user_id", chosen)


def compare_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three videos side by side: a row per standard metric, a column per video."""
    return reshape.compare(_enriched(spark, base_dir, COMPARED_VIDEOS), "video_id", COMPARED_VIDEOS)


# --- distributions --------------------------------------------------------------


def watch_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen equal-width bins of watch time."""
    return distributions.histogram(_log(spark, base_dir), "watch_time_sec", 15)


def skip_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of skip rate."""
    return distributions.histogram(_log(spark, base_dir), "skip_rate_pct", 10)


def engagement_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen equal-width bins of engagement score."""
    log = _log(spark, base_dir).select(engagement_score().alias("engagement_score"))
    return distributions.histogram(log, "engagement_score", 15)


def watch_density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed density of watch time, scaled to its 15-bin histogram."""
    return distributions.density_curve(_log(spark, base_dir), "watch_time_sec", 15)


def skip_density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed density of skip rate, scaled to its 10-bin histogram."""
    return distributions.density_curve(_log(spark, base_dir), "skip_rate_pct", 10)


def watch_skip_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter points of watch time against skip rate per video, with counts."""
    return distributions.scatter_points(_log(spark, base_dir), "watch_time_sec", "skip_rate_pct", "video_id")


# --- cleaning -------------------------------------------------------------------


def drop_duplicate_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with one row per distinct view (lowest record id kept)."""
    return cleaning.drop_duplicate_views(_log(spark, base_dir))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log without rows missing one of the five view columns."""
    return cleaning.drop_incomplete(_log(spark, base_dir))


def drop_inconsistent(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log without rows holding impossible values."""
    return cleaning.drop_inconsistent(_log(spark, base_dir))


def clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log after all three cleaning steps."""
    return cleaning.clean_log(_log(spark, base_dir))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows each cleaning step removes."""
    return cleaning.cleaning_audit(_log(spark, base_dir))


# --- validation -----------------------------------------------------------------


def unmatched_video_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged video ids missing from the catalogue, with views and whether tidying matches them."""
    return validation.unmatched_video_ids(_log(spark, base_dir), read_table(spark, base_dir, "videos"))


# --- the catalogue --------------------------------------------------------------


def _views_and_videos(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return _log(spark, base_dir), read_table(spark, base_dir, "videos")


def session_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewing sessions per viewer, split at pauses of more than 30 minutes."""
    return patterns.session_lengths(_log(spark, base_dir))


def returns_to_a_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogue video: how often viewers come back to it and after how long."""
    return patterns.returns_to_a_video(*_views_and_videos(spark, base_dir))


def viewing_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths from video to video that viewers often take within a session."""
    return patterns.viewing_paths(*_views_and_videos(spark, base_dir))


def engagement_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a catalogue video's engagement moved to another level and stayed there."""
    return shifts.engagement_shifts(*_views_and_videos(spark, base_dir))


# --- audiences ------------------------------------------------------------------


# --- sketches -------------------------------------------------------------------


def approx_distinct_viewers_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewers of each video."""
    return sketches.approx_distinct(_log(spark, base_dir), ["video_id"], "user_id", "viewers")


def approx_daily_distinct_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewers per viewing date."""
    return sketches.approx_distinct(_log(spark, base_dir), ["watch_date"], "user_id", "viewers")


def approx_watch_median_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median watch time of each video."""
    return sketches.approx_median(_log(spark, base_dir), ["video_id"], "watch_time_sec", "approx_median")


# --- experiments ----------------------------------------------------------------


def _ab_tables(spark: SparkSession, base_dir: str):
    return (
        _log(spark, base_dir),
        read_table(spark, base_dir, "ab_assignments"),
        read_table(spark, base_dir, "experiments"),
    )


def ab_variant_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment and arm: viewers, counted views, mean watch time and engagement."""
    return variant_summary(*_ab_tables(spark, base_dir))


def ab_test_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch's t test of treatment against control on engagement, per experiment."""
    return welch_t_test(*_ab_tables(spark, base_dir))


def ab_assignment_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers assigned to both arms of an experiment."""
    return assignment_conflicts(read_table(spark, base_dir, "ab_assignments"))


def experiment_early_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every experiment's state on each of its dates, and whether it may stop early."""
    return early_stopping(*_ab_tables(spark, base_dir))


# --- the dashboard report -------------------------------------------------------


def dashboard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the eight result tables of the page for all viewers."""
    return report_plan.report_sizes(report_plan.report_for(_log(spark, base_dir)))


def user_drilldown_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the eight result tables for viewer 7; an error if the viewer has no rows."""
    return report_plan.report_sizes(report_plan.report_for(_log(spark, base_dir), USER))



def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each query returns, keyed by query name.

    The statements live in ``sql/<name>.sql`` beside this module and read the
    stored tables as views named after them; a line ``-- include: <name>``
    stands for the common table expressions of ``sql/_<name>.sql``.
    """
    folder = Path(__file__).with_name("sql")
    texts = {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}

    def expand(text: str) -> str:
        lines = []
        for line in text.splitlines():
            if line.startswith("-- include: "):
                lines.append(expand(texts["_" + line.split(": ", 1)[1].strip()]).rstrip())
            else:
                lines.append(line)
        return "\n".join(lines)

    return {name: expand(text) for name, text in texts.items() if not name.startswith("_")}


# --- uploads --------------------------------------------------------------------


def _uploads(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "upload_files"), read_table(spark, base_dir, "upload_lines")


# --- exports --------------------------------------------------------------------


def export_filtered_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewer 7's enriched rows written as CSV to a new folder, read back."""
    path = new_work_path(spark, "export-user-csv")
    return exports.export_filtered(_log(spark, base_dir), path, USER, "csv")


def export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The video summary written as JSON Lines to a new folder, read back."""
    path = new_work_path(spark, "export-summary-json")
    return exports.export_video_summary(_log(spark, base_dir), path, "json")


def clean_enrich_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned, enriched log written as CSV and JSON Lines; the CSV read back."""
    folder = new_work_path(spark, "clean-enrich")
    from_csv, _ = exports.clean_enrich_export(_log(spark, base_dir), f"{folder}/csv", f"{folder}/json")
    return from_csv


def chart_tables_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chart table written as CSV to its own folder; their row counts."""
    folder = new_work_path(spark, "charts")
    return exports.chart_tables_export(spark, _log(spark, base_dir), folder, MATRIX_VIDEOS)


# --- incremental tables ---------------------------------------------------------


def daily_trends_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trends kept current over received-day batches; the stored table at the end."""
    folder = new_work_path(spark, "daily-trends-store")
    return incremental.run_daily_trends(spark, _log(spark, base_dir), folder)


def merge_views_by_log_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log merged by record id over received-day batches; the stored table at the end."""
    folder = new_work_path(spark, "log-id-store")
    return incremental.run_merge_by_log_id(spark, _log(spark, base_dir), folder)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The heatmap cells of a dashboard that takes in records as they arrive, each view once."""
    folder = new_work_path(spark, "dashboard")
    return dashboard.refresh_dashboard(spark, _log(spark, base_dir), folder).cells()


# --- streams --------------------------------------------------------------------

# Records received before this instant form the stored baseline of the
# enrichment stream.
BASELINE_BEFORE = "2024-02-01 00:00:00"


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # As a pattern the path matches a table stored as one file or as a folder.
    return streaming.view_stream(spark, f"{base_dir}/view_log.parque[t]", max_files=1000)


def _run(query) -> None:
    query.awaitTermination()


def streaming_daily_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trends kept current from the record stream; the table once the stream is drained."""
    folder = new_work_path(spark, "stream-daily-trends")
    _run(streaming.start_daily_trends(_stream(spark, base_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return streaming.read_daily_trends(spark, f"{folder}/out")


def streaming_video_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly distinct-record counts per video from the record stream."""
    folder = new_work_path(spark, "stream-hourly-views")
    _run(streaming.start_hourly_views(_stream(spark, base_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return streaming.read_hourly_views(spark, f"{folder}/out")


def streaming_enriched_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every streamed record once, scored against the baseline stored before February 2024."""
    folder = new_work_path(spark, "stream-enriched")
    before = F.lit(BASELINE_BEFORE).cast("timestamp_ntz")
    baseline = streaming.store_baseline(_log(spark, base_dir), before, f"{folder}/baseline")
    out = f"{folder}/out"
    _run(streaming.start_enriched_append(_stream(spark, base_dir), baseline, out, f"{folder}/checkpoint"))
    return streaming.read_enriched(spark, out)


def streaming_trending_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten trending videos a day from 8 January to the end of March 2024, kept current from the record stream."""
    folder = new_work_path(spark, "stream-trending")
    videos = read_table(spark, base_dir, "videos")
    _run(trending.start_trending(_stream(spark, base_dir), videos, f"{folder}/out", f"{folder}/checkpoint"))
    return trending.read_trending(spark, f"{folder}/out", "2024-01-08", "2024-03-31")


# --- models ---------------------------------------------------------------------


def retention_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """For viewers active in February 2024: probability they watch again in March."""
    return prediction.return_probability(_log(spark, base_dir), "2024-03-01", "2024-02-01")


def engagement_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewer's predicted mean engagement in March 2024, from viewing before March."""
    return prediction.predicted_engagement(_log(spark, base_dir), "2024-03-01", "2024-02-01")


def video_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unwatched videos per viewer, from the viewing of similar viewers."""
    return recommend.recommend_videos(_log(spark, base_dir), k=10)


def viewer_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every viewer's behaviour segment (five segments) with their profile."""
    return segments.viewer_segments(_enriched(spark, base_dir), k=5)
