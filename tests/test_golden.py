"""An eight-row log small enough to check by hand, and the edge cases of the
data model (negative watch times, nulls, ties, zero means, constant columns)."""

from __future__ import annotations

import datetime as dt

import pytest

from watchlens.columns import STORED_SCHEMA
from watchlens.operators import aggregates as agg
from watchlens.operators import distributions, ranking, reshape
from watchlens.operators.enrich import enrich
from watchlens.operators.filters import filter_user
from watchlens.plans import report as report_plan

D = dt.date


def golden(spark):
    # Made-up log: eight views of four videos by three viewers.
    rows = [
        (1, 100, "V1001", 300, 10, D(2025, 2, 1)),
        (2, 100, "V1002", 600, 25, D(2025, 2, 1)),
        (3, 101, "V1001", 900, 5, D(2025, 2, 1)),
        (4, 101, "V1002", 200, 30, D(2025, 2, 2)),
        (5, 9, "V1001", 600, 9, D(2025, 2, 2)),
        (6, 9, "V1003", 59, 34, D(2025, 2, 4)),
        (7, 100, "V1003", 599, 0, D(2025, 2, 4)),
        (8, 101, "V1004", 0, 100, D(2025, 2, 4)),
    ]
    return spark.createDataFrame([r + (None, None) for r in rows], STORED_SCHEMA)


def r6(x):
    return None if x is None else round(x, 6)


def test_enrichment_of_golden_log(spark):
    got = {r["log_id"]: r for r in enrich(golden(spark)).collect()}
    want = {
        1: (5, 1, 280, 600, 0.5),
        2: (0, 2, 550, 400, 1.5),
        3: (5, 0, 890, 600, 1.5),
        4: (3, 3, 140, 400, 0.5),
        5: (0, 0, 582, 600, 1.0),
        6: (0, 3, -9, 329, 0.179331),
        7: (9, 0, 599, 329, 1.820669),
        8: (0, 10, -200, 0, 0.0),
    }
    for log_id, (ws, ss, eng, mean, replay) in want.items():
        r = got[log_id]
        assert (r["watch_segment"], r["skip_segment"], r["engagement_score"]) == (ws, ss, eng)
        assert r6(r["video_avg_watch"]) == mean and r6(r["replay_score"]) == replay


def test_per_video_and_per_user_tables(spark):
    en = enrich(golden(spark))
    top = [tuple(r) for r in ranking.top_videos(en, 5).collect()]
    assert top == [("V1001", 600.0, 300, 900), ("V1002", 400.0, 200, 600), ("V1003", 329.0, 59, 599),
                   ("V1004", 0.0, 0, 0)]
    summary = {r["video_id"]: (r["avg_skip"], r6(r["replay_freq"])) for r in agg.video_summary(en).collect()}
    assert summary == {"V1001": (8.0, 1.0), "V1002": (27.5, 1.0), "V1003": (17.0, 1.0), "V1004": (100.0, 0.0)}
    users = [(r["user_id"], r6(r["avg_engagement"]), r6(r["avg_skip"])) for r in ranking.top_users(en, 5).collect()]
    assert users == [(100, 476.333333, 11.666667), (9, 286.5, 21.5), (101, 276.666667, 45.0)]


def test_daily_trends_skip_missing_dates(spark):
    trends = [tuple(map(r6, r[1:])) for r in agg.daily_trends(enrich(golden(spark))).collect()]
    dates = [r["watch_date"] for r in agg.daily_trends(enrich(golden(spark))).collect()]
    assert dates == [D(2025, 2, 1), D(2025, 2, 2), D(2025, 2, 4)]
    assert trends == [(600.0, 13.333333, 573.333333), (400.0, 19.5, 361.0), (219.333333, 44.666667, 130.0)]


def test_video_means_are_taken_before_the_user_filter(spark):
    en = filter_user(enrich(golden(spark)), 100)
    freq = {r["video_id"]: r6(r["replay_freq"]) for r in agg.video_summary(en).collect()}
    assert freq == {"V1001": 0.5, "V1002": 1.5, "V1003": 1.820669}


def test_watch_matrix_fills_absent_cells_with_zero(spark):
    m = {r["watch_segment"]: tuple(r)[1:] for r in
         reshape.watch_matrix(enrich(golden(spark)), ["V1001", "V1002", "V1003", "V1004"]).collect()}
    assert m == {0: (600.0, 600.0, 59.0, 0.0), 3: (0.0, 200.0, 0.0, 0.0), 5: (600.0, 0.0, 0.0, 0.0),
                 9: (0.0, 0.0, 599.0, 0.0)}


def test_histograms_and_density(spark):
    log = golden(spark)
    watch = [r["views"] for r in distributions.histogram(log, "watch_time_sec", 15).collect()]
    assert watch == [2, 0, 0, 1, 0, 1, 0, 0, 0, 1, 2, 0, 0, 0, 1]
    skip = [r["views"] for r in distributions.histogram(log, "skip_rate_pct", 10).collect()]
    assert skip == [3, 1, 1, 2, 0, 0, 0, 0, 0, 1]
    curve = {r["point"]: r6(r["height"]) for r in distributions.density_curve(log, "watch_time_sec", 15).collect()}
    assert len(curve) == 200
    assert (curve[0], curve[100], curve[199]) == (0.344225, 0.453199, 0.239038)


def test_report_sizes_of_golden_log(spark):
    sizes = {r["section"]: r["row_count"] for r in report_plan.report_sizes(report_plan.report_for(golden(spark))).collect()}
    assert sizes == {"preview": 5, "top_videos": 4, "top_users": 3, "watch_cells": 7, "skip_cells": 7,
                     "replay_cells": 7, "daily_trends": 3, "video_summary": 4}
    one_pass = report_plan.report_for(golden(spark), one_pass=True)
    plain = report_plan.report_for(golden(spark), one_pass=False)
    for name in report_plan.SECTIONS:
        a = sorted(map(tuple, getattr(one_pass, name).collect()), key=str)
        b = sorted(map(tuple, getattr(plain, name).collect()), key=str)
        assert a == b, name


def test_unknown_viewer_stops_the_drilldown(spark):
    with pytest.raises(report_plan.EmptySelection, match="viewer 12345"):
        report_plan.report_for(golden(spark), 12345)


def edge_log(spark):
    # Made-up edge cases: negative watch times and skip rate, a null watch time,
    # a null video id, a zero-mean video and six videos with equal means.
    rows = [
        (1, 1, "A", -30, -5, D(2025, 1, 1)),
        (2, 1, "A", -570, 10, D(2025, 1, 1)),
        (3, 1, "A", 1000, 10, D(2025, 1, 1)),
        (4, 2, "B", None, 20, D(2025, 1, 2)),
        (5, 2, "B", 100, 20, D(2025, 1, 2)),
        (6, 3, None, 50, 1, None),
        (7, 3, None, 70, 1, None),
        (8, 4, "Z", 0, 0, D(2025, 1, 3)),
    ] + [(10 + i, 5, f"T{i}", 42, 1, D(2025, 1, 4)) for i in range(6)]
    return spark.createDataFrame([r + (None, None) for r in rows], STORED_SCHEMA)


def test_edge_cases(spark):
    en = {r["log_id"]: r for r in enrich(edge_log(spark)).collect()}
    assert (en[1]["watch_segment"], en[1]["skip_segment"]) == (-1, -1)
    assert en[2]["watch_segment"] == -10
    assert en[4]["watch_segment"] is None and en[4]["engagement_score"] is None and en[4]["replay_score"] is None
    assert en[5]["video_avg_watch"] == 100.0 and en[5]["replay_score"] == 1.0
    assert en[6]["video_avg_watch"] == 60.0 and en[7]["replay_score"] == pytest.approx(70 / 60)
    assert en[8]["replay_score"] == 0.0
    top = [r["video_id"] for r in ranking.top_k(agg.video_summary(enrich(edge_log(spark)).where("user_id = 5")),
                                                "avg_watch", ["video_id"], 5).collect()]
    assert top == ["T0", "T1", "T2", "T3", "T4"]
    users = [r["user_id"] for r in agg.distinct_users(edge_log(spark)).collect()]
    assert users == [1, 2, 3, 4, 5]


def test_constant_column_histogram_and_no_density(spark):
    log = spark.createDataFrame([(i, 7) for i in range(10)], "id long, x long")
    h = distributions.histogram(log, "x", 15).collect()
    assert h[0]["bin_lo"] == 6.5 and h[-1]["bin_hi"] == pytest.approx(7.5)
    assert [r["views"] for r in h] == [0] * 7 + [10] + [0] * 7
    assert distributions.density_curve(log, "x", 15).count() == 0
    empty = log.where("x > 100")
    assert distributions.histogram(empty, "x", 15).count() == 0


def test_preview_histogram_counts_five(spark):
    en = enrich(golden(spark))
    pv = report_plan.preview(en, 5)
    assert sum(r["views"] for r in distributions.histogram(pv, "watch_time_sec", 15).collect()) == 5


def test_hour_and_week_starts_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from watchlens.functions import hour_start, week_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on a spring-forward day does not exist in that zone.
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), D(2024, 3, 10))], "t timestamp_ntz, d date")
        row = df.select(hour_start("t").alias("h"), week_start("d").alias("w"), F.weekday("d")).first()
        assert row["h"] == dt.datetime(2024, 3, 10, 2, 0)
        assert row["w"] == D(2024, 3, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
