"""Exports: exact CSV and JSON Lines round trips, refusal of existing folders,
and the chart-table run."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.compare import same_rows
from watchlens import queries
from watchlens.plans import exports
from watchlens.session import new_work_path
from watchlens.sinks.files import export, read_export
from watchlens.sources.tables import read_view_log

SCHEMA = "id bigint, s string, t timestamp_ntz, d date, x double"


def awkward_rows():
    # Made-up values that default CSV and JSON options would not bring back:
    # empty and blank strings, padding, line breaks, quotes, microseconds.
    return [
        (1, None, dt.datetime(2024, 1, 1, 1, 2, 3, 456789), dt.date(1970, 1, 1), 0.1 + 0.2),
        (2, "", None, None, None),
        (3, " ", dt.datetime(2024, 3, 31, 23, 59, 59, 1), dt.date(2024, 2, 29), -1e-300),
        (4, " V100007 ", None, None, 1e300),
        (5, "a\nb\r\n", None, None, float("inf")),
        (6, 'q"x,y', None, None, 5.0),
        (7, "\t", None, None, -0.0),
    ]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_round_trip_is_exact(spark, tmp_path, fmt):
    df = spark.createDataFrame(awkward_rows(), SCHEMA)
    path = str(tmp_path / fmt)
    export(df, path, fmt)
    back = read_export(spark, path, SCHEMA, fmt)
    assert sorted(map(tuple, back.collect())) == sorted(awkward_rows())
    with pytest.raises(Exception):
        export(df, path, fmt)


def test_round_trip_of_stored_log(spark, tmp_path, odd_dir):
    log = read_view_log(spark, odd_dir)
    csv_back, json_back = exports.clean_enrich_export(log, str(tmp_path / "c"), str(tmp_path / "j"))
    assert csv_back.exceptAll(json_back).count() == 0
    assert json_back.exceptAll(csv_back).count() == 0
    assert csv_back.count() == json_back.count()


def test_whole_log_export_keeps_only_compressed_files(spark, tmp_path, tiny_dir):
    tables = Path(new_work_path(spark, "any")).parent
    before = set(tables.glob("*"))
    exports.clean_enrich_export(read_view_log(spark, tiny_dir), str(tmp_path / "c"), str(tmp_path / "j"))
    assert set(tables.glob("*")) == before
    assert list(tmp_path.glob("c/*.csv.gz")) and list(tmp_path.glob("j/*.json.gz"))


def test_filtered_export_keeps_repeated_rows(spark, tmp_path, odd_dir):
    log = read_view_log(spark, odd_dir)
    back = exports.export_filtered(log, str(tmp_path / "u7"), 7)
    assert back.count() == log.where("user_id = 7").count()


def test_chart_tables_match_their_queries(spark, tmp_path, tiny_dir):
    log = read_view_log(spark, tiny_dir)
    got = {
        r["chart"]: r["row_count"]
        for r in exports.chart_tables_export(spark, log, str(tmp_path / "charts"), queries.MATRIX_VIDEOS).collect()
    }
    assert set(got) == set(exports.CHARTS)
    tables = exports.chart_tables(log, queries.MATRIX_VIDEOS)
    for name, n in got.items():
        alone = [tuple(r) for r in getattr(queries, name)(spark, tiny_dir).collect()]
        assert len(alone) == n, name
        problem = same_rows([tuple(r) for r in tables[name].collect()], alone)
        assert problem is None, (name, problem)
    assert (tmp_path / "charts" / "watch_histogram").is_dir()
