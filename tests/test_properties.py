"""Properties over generated small logs: enrichment keeps rows, filtering never
changes a row's values, histogram counts add up, cleaning is idempotent, and
results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from watchlens.columns import STORED_SCHEMA
from watchlens.operators import aggregates as agg
from watchlens.operators import distributions
from watchlens.operators.cleaning import clean_log
from watchlens.operators.enrich import enrich
from watchlens.operators.filters import filter_log

# Generated rows lean on awkward values: nulls, negatives, blank and padded
# ids, repeated rows.
row = st.tuples(
    st.integers(1, 40),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["V1", "V2", "v1", " V1", "", "  "])),
    st.one_of(st.none(), st.integers(-700, 5000)),
    st.one_of(st.none(), st.integers(-10, 120)),
    st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 10))),
)
logs = st.lists(row, min_size=0, max_size=30).map(lambda rows: rows + rows[: len(rows) // 3])

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, partitions=2):
    full = [r + (None, None) for r in rows]
    return spark.createDataFrame(full, STORED_SCHEMA).repartition(partitions)


@SETTINGS
@given(rows=logs)
def test_enrichment_keeps_every_row(spark, rows):
    assert enrich(frame(spark, rows)).count() == len(rows)


@SETTINGS
@given(rows=logs)
def test_filtering_never_changes_a_row(spark, rows):
    en = enrich(frame(spark, rows))
    kept = filter_log(en, videos=["V1", "v1"], start="2024-01-02", watch_segments=range(-10, 10))
    assert kept.exceptAll(en).count() == 0


@SETTINGS
@given(rows=logs)
def test_histogram_counts_add_up(spark, rows):
    log = frame(spark, rows)
    n = sum(1 for r in rows if r[3] is not None)
    got = distributions.histogram(log, "watch_time_sec", 15).collect()
    assert sum(r["views"] for r in got) == n
    assert len(got) == (15 if n else 0)


@SETTINGS
@given(rows=logs)
def test_cleaning_is_idempotent(spark, rows):
    once = clean_log(frame(spark, rows))
    twice = clean_log(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@SETTINGS
@given(rows=logs)
def test_results_do_not_depend_on_partitioning(spark, rows):
    def summary(parts):
        out = agg.video_summary(enrich(frame(spark, rows, parts))).collect()
        return sorted(((r[0],) + tuple(None if v is None else round(v, 9) for v in r[1:]) for r in out), key=str)

    assert summary(1) == summary(5)
