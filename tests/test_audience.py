"""Audience, shift and stopping operators against counts and searches in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations
from math import gamma, inf, isclose, log, pi, sqrt
from statistics import fmean, variance

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchlens import queries
from watchlens.functions.statistics import two_sided_p
from watchlens.operators.shifts import best_periods
from watchlens.session import store

DAY = dt.date(2024, 2, 5)


def _all_divisions(days: list[list[int]], least: int) -> list[int]:
    scores = [x for d in days for x in d]
    penalty = 2 * variance(scores) * log(len(scores))
    best = (inf, 0, [])
    for k in range(len(days) // least):
        for cuts in combinations(range(least, len(days) - least + 1), k):
            edges = [0, *cuts, len(days)]
            if min(b - a for a, b in zip(edges, edges[1:])) < least:
                continue
            parts = [[x for d in days[a:b] for x in d] for a, b in zip(edges, edges[1:])]
            total = sum(sum((x - fmean(p)) ** 2 for x in p) for p in parts) + k * penalty
            best = min(best, (total, k, edges[:-1]))
    return best[2]


def test_periods_are_the_best_of_all_divisions():
    random = np.random.default_rng(1)
    for trial in range(60):
        levels = random.integers(0, 4, 3) * 12
        days = [(levels[i // 5] + random.integers(0, 12, random.integers(1, 5))).tolist() for i in range(14)]
        sums = [np.array([f(d) for d in days]) for f in (len, sum, lambda d: sum(x * x for x in d))]
        assert best_periods(*sums, least=3) == _all_divisions(days, 3), trial
    assert best_periods(np.ones(20), np.full(20, 7.0), np.full(20, 49.0)) == [0]


def test_p_values_equal_the_area_under_the_density():
    for t, dof in [(0.0, 3.0), (0.7, 1.5), (2.1, 7.3), (-3.4, 40.2), (5.0, 150.0)]:
        x = np.linspace(-abs(t), abs(t), 200_001)
        front = gamma((dof + 1) / 2) / (sqrt(dof * pi) * gamma(dof / 2))
        assert isclose(two_sided_p(t, dof), 1 - np.trapezoid(front * (1 + x * x / dof) ** (-(dof + 1) / 2), x), abs_tol=1e-9)
    assert isclose(two_sided_p(1.959963984540054, 1e9), 0.05, abs_tol=1e-8)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_looks_equal_tests_of_the_views_so_far(spark, small_dir, which):
    from watchlens.operators.experiments import clean_assignments, counted_views

    base = small_dir.replace("sf0.01", which)
    tables = [spark.read.parquet(f"{base}/{t}.parquet") for t in ("view_log", "ab_assignments", "experiments")]
    views = counted_views(tables[0], clean_assignments(*tables[1:])).where("engagement_score is not null").collect()
    rows = sorted(queries.experiment_early_stop(spark, base).collect())
    spans = {r["experiment_id"]: (r["end_date"] - r["start_date"]).days + 1 for r in tables[2].collect()}
    assert len(rows) == sum(spans.values())
    stopped = set()
    for r in rows:
        scores = defaultdict(list)
        for v in views:
            if v["experiment_id"] == r["experiment_id"] and v["watch_date"] <= r["look_date"]:
                scores[v["variant"], v["user_id"]].append(v["engagement_score"])
        arms = [[fmean(s) for (arm, _), s in scores.items() if arm == name] for name in ("control", "treatment")]
        assert [len(a) for a in arms] == [r["viewers_control"], r["viewers_treatment"]]
        if all(arms):
            assert isclose(r["difference"], fmean(arms[1]) - fmean(arms[0]), rel_tol=1e-9, abs_tol=1e-9)
        if min(map(len, arms)) < 2:
            assert r["p_value"] is None
        else:
            qc, qt = (variance(a) / len(a) for a in arms)
            dof = (qc + qt) ** 2 / (qc**2 / (len(arms[0]) - 1) + qt**2 / (len(arms[1]) - 1))
            p = two_sided_p((fmean(arms[1]) - fmean(arms[0])) / sqrt(qc + qt), dof)
            assert isclose(r["p_value"], p, abs_tol=1e-9)
            if p <= 0.05 / spans[r["experiment_id"]]:
                stopped.add(r["experiment_id"])
        assert r["may_stop"] == (r["experiment_id"] in stopped)


def test_looking_back_shuffles_the_views_once(spark, capsys):
    from watchlens.operators.patterns import _before

    at = lambda hour, minute: dt.datetime(2024, 1, 1, hour, minute)
    # Made-up views: two in one hour, one in a later hour, and another viewer's.
    rows = spark.createDataFrame(
        [(1, 7, at(1, 0), at(1, 5), "A"), (2, 7, at(1, 0), at(1, 9), "B"), (3, 7, at(4, 0), at(4, 1), "C"), (4, 8, at(4, 0), at(4, 2), "D")],
        "log_id bigint, user_id bigint, hour timestamp_ntz, event_ts timestamp_ntz, video string",
    )
    adaptive, broadcast = "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"
    kept = {key: spark.conf.get(key) for key in (adaptive, broadcast)}
    spark.conf.set(adaptive, "false")
    spark.conf.set(broadcast, "-1")
    try:
        seen = _before(rows, F.col("video"))
        seen.explain()
        assert "ReusedExchange" in capsys.readouterr().out
        assert {r["log_id"]: r["before"] for r in seen.collect()} == {1: None, 2: "A", 3: "B", 4: None}
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
