"""Operators on small made-up tables: orderings with positions, filters,
comparisons, turning points, calendar units and cleaning rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from watchlens.columns import STORED_SCHEMA
from watchlens.operators import aggregates as agg
from watchlens.operators import cleaning, patterns, ranking, reshape
from watchlens.operators.enrich import enrich
from watchlens.operators.filters import filter_log

D = dt.date


def small_log(spark):
    # Made-up views: three viewers, four videos (one id padded), a null date.
    rows = [
        (1, 1, "A", 120, 10, D(2024, 1, 1)),
        (2, 1, "B", 30, 50, D(2024, 1, 2)),
        (3, 2, "A", 600, 0, D(2024, 1, 3)),
        (4, 2, "C", None, 90, D(2024, 1, 3)),
        (5, 3, " A", 45, 20, D(2024, 1, 4)),
        (6, 3, "B", 300, 5, None),
        (7, 3, "D", 10, 100, D(2024, 1, 6)),
    ]
    return spark.createDataFrame([r + (None, None) for r in rows], STORED_SCHEMA)


def test_positions_number_every_row_in_order(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), F.col("id").alias("k")).repartition(7)
    got = ranking.with_position(df, [F.col("g").desc(), F.col("k").asc()]).collect()
    want = sorted(((r["g"], r["k"]) for r in got), key=lambda t: (-t[0], t[1]))
    assert [(r["g"], r["k"]) for r in sorted(got, key=lambda r: r["position"])] == want
    assert sorted(r["position"] for r in got) == list(range(1, 1001))


def test_sort_by_metric_with_and_without_limit(spark):
    summary = agg.video_summary(enrich(small_log(spark)))
    full = ranking.sort_by_metric(summary, "avg_skip", ["video_id"]).orderBy("position").collect()
    top = ranking.sort_by_metric(summary, "avg_skip", ["video_id"], k=2).orderBy("position").collect()
    assert [r["video_id"] for r in full] == ["D", "C", "B", " A", "A"]
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:2]]
    asc = ranking.sort_by_metric(summary, "avg_watch", ["video_id"], descending=False).orderBy("position")
    assert [r["video_id"] for r in asc.collect()] == ["D", " A", "B", "A", "C"]


def test_filter_log_limits(spark):
    en = enrich(small_log(spark))
    assert filter_log(en, videos=[]).count() == 0
    assert filter_log(en).count() == 7
    assert {r["log_id"] for r in filter_log(en, users=[1, 3], start="2024-01-02", end="2024-01-04").collect()} == {2, 5}
    assert {r["log_id"] for r in filter_log(en, skip_segments=[10]).collect()} == {7}


def test_compare_fills_missing_ids_with_null(spark):
    got = reshape.compare(enrich(small_log(spark)), "video_id", ["A", "Z"]).collect()
    assert [r["metric"] for r in got] == ["views", "avg_watch", "avg_skip", "avg_engagement", "avg_replay"]
    assert got[0]["A"] == 2.0 and all(r["Z"] is None for r in got)


def test_turning_points_per_group(spark):
    trends = spark.createDataFrame(
        [("x", D(2024, 1, d), v) for d, v in [(1, 1.0), (2, 3.0), (3, 2.0), (5, 0.5), (6, 4.0)]]
        + [("y", D(2024, 1, d), v) for d, v in [(1, 5.0), (2, None), (3, 1.0), (4, 2.0)]],
        "g string, watch_date date, m double",
    )
    got = sorted(tuple(r) for r in patterns.turning_points(trends, "m", ["g"]).collect())
    # 2024-01-03 lies between a higher and a lower neighbour; group y's dates
    # all sit next to its null value or at an end.
    assert got == [("x", D(2024, 1, 2), 3.0, "peak"), ("x", D(2024, 1, 5), 0.5, "dip")]


def test_calendar_units(spark):
    en = enrich(small_log(spark))
    weekdays = {r["weekday"]: r["views"] for r in agg.calendar_profile(en, "weekday").collect()}
    # 2024-01-01 was a Monday; the null date is left out.
    assert weekdays == {1: 1, 2: 1, 3: 2, 4: 1, 6: 1}
    months = agg.calendar_profile(en, "month").collect()
    assert [(r["month_start"], r["views"]) for r in months] == [(D(2024, 1, 1), 6)]
    with pytest.raises(ValueError):
        agg.calendar_profile(en, "year")


def test_cleaning_rules(spark):
    # Made-up damaged rows: blank and tab-only ids, out-of-range values, a
    # re-delivered copy and a double-fired view with a later id.
    rows = [
        (1, 1, "A", 10, 5, D(2024, 1, 1)),
        (1, 1, "A", 10, 5, D(2024, 1, 1)),
        (9, 1, "A", 10, 5, D(2024, 1, 1)),
        (2, 1, " \t", 10, 5, D(2024, 1, 1)),
        (3, 1, "", 10, 5, D(2024, 1, 1)),
        (4, 1, " a ", 10, 5, D(2024, 1, 1)),
        (5, 1, "B", -1, 5, D(2024, 1, 1)),
        (6, 1, "B", 1, 101, D(2024, 1, 1)),
        (7, 1, "B", 1, -1, D(2024, 1, 1)),
        (8, None, "B", 1, 1, D(2024, 1, 1)),
    ]
    log = spark.createDataFrame([r + (None, None) for r in rows], STORED_SCHEMA)
    assert sorted(r["log_id"] for r in cleaning.drop_inconsistent(log).collect()) == [1, 1, 4, 8, 9]
    assert sorted(r["log_id"] for r in cleaning.drop_duplicate_views(log).collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert sorted(r["log_id"] for r in cleaning.clean_log(log).collect()) == [1, 4]
    audit = cleaning.cleaning_audit(log).first()
    assert tuple(audit) == (10, 1, 5, 2, 2)


def test_variants_compare_without_any_white_space_around(spark):
    from watchlens.functions.expressions import normalized_variant

    rows = spark.createDataFrame([("control\t",), (" CONTROL\r\n",)], "variant string")
    assert {r[0] for r in rows.select(normalized_variant("variant")).collect()} == {"control"}


def test_missing_watch_times_leave_a_viewers_median_and_mean(spark):
    import datetime as dt

    from watchlens.models.features import history_features

    rows = [(1, dt.date(2024, 1, 1), w, 0) for w in (None, 100)]
    log = spark.createDataFrame(rows, "user_id long, watch_date date, watch_time_sec long, skip_rate_pct long")
    features = history_features(log, "2024-02-01").first()
    assert features.median_watch == 100
    assert abs(features.mean_watch - 5.298342) < 1e-5


def test_distinct_counts_of_nulls_alone_are_zero(spark):
    from watchlens.operators.sketches import approx_distinct

    log = spark.createDataFrame([("a", None), ("b", 1), ("b", 1), ("b", 2)], "video_id string, user_id long")
    assert {tuple(r) for r in approx_distinct(log, ["video_id"], "user_id", "n").collect()} == {("a", 0), ("b", 2)}
