"""Physical plans: filters reach the scan, only needed columns are read, the
baseline is broadcast, top-k is a take-ordered, and no Python runs."""

from __future__ import annotations

import re

import pytest

from watchlens import queries
from watchlens.operators import ranking
from watchlens.operators.enrich import enrich
from watchlens.operators.filters import filter_user
from watchlens.sources.tables import read_view_log


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_reaches_the_log_scan_only(spark, small_dir):
    df = filter_user(enrich(read_view_log(spark, small_dir)), 7)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_the_columns_used(spark, small_dir):
    plan = plan_of(queries.video_watch_range(spark, small_dir))
    assert "ReadSchema: struct<video_id:string,watch_time_sec:bigint>" in plan


def test_top_k_is_a_take_ordered(spark, small_dir):
    plan = plan_of(ranking.top_videos(read_view_log(spark, small_dir), 5))
    assert "TakeOrderedAndProject" in plan


def test_aggregates_have_a_map_side_step(spark, small_dir):
    plan = plan_of(queries.video_summary(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
    assert "partial_avg" in plan


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without a partition spec; such a window runs in a single task.

    In a window's ``windowspecdefinition(...)`` the partition columns come
    first and carry no sort direction, so the window is unpartitioned when
    its first argument is a sort order or the frame itself.
    """
    found = []
    for line in plan.splitlines():
        if not re.search(r"[+-] Window \[", line):
            continue
        for spec in re.findall(r"windowspecdefinition\(([^,]*)", line):
            if spec.startswith("specifiedwindowframe") or " ASC" in spec or " DESC" in spec:
                found.append(line)
                break
    return found


@pytest.mark.parametrize(
    "name",
    ["enriched_log", "dashboard_report", "hot_zones", "watch_density_curve", "clean_log",
     "weekly_retention_cohorts", "ab_test_engagement", "compare_videos", "drop_duplicate_views",
     "user_replay_cells", "filter_log", "top_videos_by_replays"],
)
def test_no_python_and_no_single_task_window(spark, small_dir, name):
    plan = plan_of(getattr(queries, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert unpartitioned_windows(plan) == []


def test_positions_window_only_over_partition_sizes(spark, small_dir):
    # The one unpartitioned window numbers partitions, a row per partition.
    plan = plan_of(queries.sort_videos_by_metric(spark, small_dir))
    windows = unpartitioned_windows(plan)
    assert len(windows) == 1 and "_part" in windows[0]


def test_histogram_range_is_a_scalar_subquery(spark, small_dir):
    plan = plan_of(queries.watch_histogram(spark, small_dir))
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_the_size_of_the_stored_side_decides_the_join(spark, small_dir):
    from watchlens.operators.enrich import video_baseline
    from watchlens.operators.joins import join_stored

    log = read_view_log(spark, small_dir)
    joined = join_stored(log, video_baseline(log), ["video_id"], how="left", null_safe=True)
    assert joined.count() == log.count()
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        shuffled = join_stored(log, video_baseline(log), ["video_id"], how="left", null_safe=True)
        assert "Broadcast" not in shuffled._jdf.queryExecution().sparkPlan().toString()
        assert shuffled.count() == log.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_chosen_videos_are_filtered_before_their_baseline(spark, small_dir, monkeypatch):
    from watchlens.operators import joins

    sides = []
    stored = joins.store
    monkeypatch.setattr(joins, "store", lambda df, name: sides.append(plan_of(df)) or stored(df, name))
    plan = plan_of(queries.video_profile(spark, small_dir))
    for scan in (plan, *sides):
        assert "EqualTo(video_id,V100007)" in scan
    assert len(sides) == 1
