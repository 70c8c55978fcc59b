"""Incremental stores: batch by batch, caught up, stopped and resumed."""

from __future__ import annotations

import datetime as dt

import duckdb

from tests.compare import same_rows
from pyspark.sql import functions as F
from watchlens.columns import STORED_SCHEMA
from watchlens.plans import incremental as inc

D = dt.date
T = dt.datetime


def made_up_log(spark):
    # Made-up records over four received days: a late record revising an old
    # date, a re-delivered copy, a double-fired view, nulls and a null date.
    rows = [
        (1, 7, "V1", 100, 10, D(2024, 1, 1), T(2024, 1, 1, 9), T(2024, 1, 1, 9, 0, 5)),
        (2, 8, "V2", 50, None, D(2024, 1, 1), T(2024, 1, 1, 10), T(2024, 1, 1, 10, 0, 1)),
        (3, 9, "V1", None, 20, None, None, T(2024, 1, 2, 8)),
        (2, 8, "V2", 50, None, D(2024, 1, 1), T(2024, 1, 1, 10), T(2024, 1, 1, 10, 0, 1)),
        (4, 7, "V1", 300, 0, D(2024, 1, 2), T(2024, 1, 2, 9), T(2024, 1, 2, 9, 0, 2)),
        (5, 7, "V1", 300, 0, D(2024, 1, 2), T(2024, 1, 2, 9, 0, 1), T(2024, 1, 2, 9, 0, 3)),
        (6, 10, " v3", 20, 90, D(2024, 1, 1), T(2024, 1, 1, 23), T(2024, 1, 4, 1)),
        (7, 11, "V2", 60, 5, D(2024, 1, 3), T(2024, 1, 3, 12), T(2024, 1, 5, 0, 0, 0, 1)),
    ]
    return spark.createDataFrame(rows, STORED_SCHEMA)


def expected_trends(rows):
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE l (log_id BIGINT, user_id BIGINT, video_id VARCHAR, watch_time_sec BIGINT, "
        "skip_rate_pct BIGINT, watch_date DATE, event_ts TIMESTAMP, received_ts TIMESTAMP)"
    )
    con.executemany("INSERT INTO l VALUES (?, ?, ?, ?, ?, ?, ?, ?)", [tuple(r) for r in rows])
    return con.execute(
        "SELECT watch_date, count(*), avg(watch_time_sec), avg(skip_rate_pct), "
        "avg(watch_time_sec - 2 * skip_rate_pct) FROM l GROUP BY watch_date"
    ).fetchall()


def test_daily_trends_equal_whole_log_metrics(spark, tmp_path):
    log = made_up_log(spark)
    got = inc.run_daily_trends(spark, log, str(tmp_path / "store"))
    assert got.columns == ["watch_date", "views", "avg_watch", "avg_skip", "avg_engagement"]
    assert same_rows([tuple(r) for r in got.collect()], expected_trends(log.collect())) is None


def test_daily_trends_one_by_one_equals_catch_up(spark, tmp_path):
    log = made_up_log(spark)
    a = inc.run_daily_trends(spark, log, str(tmp_path / "a"), one_by_one=True)
    b = inc.run_daily_trends(spark, log, str(tmp_path / "b"))
    assert same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]) is None
    stored_a = inc._BatchTable(spark, str(tmp_path / "a"), inc.STATE_SCHEMA, partitioned=False).rows()
    stored_b = inc._BatchTable(spark, str(tmp_path / "b"), inc.STATE_SCHEMA, partitioned=False).rows()
    assert sorted(map(tuple, stored_a.collect()), key=str) == sorted(map(tuple, stored_b.collect()), key=str)


def test_daily_trends_resume_after_stop(spark, tmp_path):
    log = made_up_log(spark)
    folder = str(tmp_path / "store")
    partial = inc.run_daily_trends(spark, log, folder, stop_after=2)
    assert inc.DailyTrendsStore(spark, folder).last_batch() == D(2024, 1, 2)
    assert partial.count() == 3
    inc.run_daily_trends(spark, log, folder, stop_after=1, one_by_one=True)
    final = inc.run_daily_trends(spark, log, folder)
    again = inc.run_daily_trends(spark, log, folder)
    want = expected_trends(log.collect())
    assert same_rows([tuple(r) for r in final.collect()], want) is None
    assert same_rows([tuple(r) for r in again.collect()], want) is None


def test_merge_by_log_id_keeps_one_row_per_id(spark, tmp_path):
    log = made_up_log(spark)
    folder = str(tmp_path / "store")
    got = inc.run_merge_by_log_id(spark, log, folder)
    rows = got.collect()
    assert len(rows) == 7
    assert len({r["log_id"] for r in rows}) == 7
    assert {tuple(r) for r in rows} == {tuple(r) for r in log.dropDuplicates().collect()}


def test_merge_reruns_and_resume_leave_table_unchanged(spark, tmp_path):
    log = made_up_log(spark)
    folder = str(tmp_path / "store")
    inc.run_merge_by_log_id(spark, log, folder, stop_after=2, one_by_one=True)
    assert inc.LogIdStore(spark, folder).completed[-1] == D(2024, 1, 2)
    inc.run_merge_by_log_id(spark, log, folder)
    first = sorted(tuple(r) for r in inc.LogIdStore(spark, folder).table().collect())
    rerun = inc.run_merge_by_log_id(spark, log, folder, rerun=[D(2024, 1, 1), D(2024, 1, 4)])
    assert sorted(tuple(r) for r in rerun.collect()) == first
    assert len(first) == 7


def test_merge_on_stored_log(spark, tmp_path, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/view_log.parquet")
    got = inc.run_merge_by_log_id(spark, log, str(tmp_path / "store"))
    assert got.count() == log.select("log_id").distinct().count()
    assert got.exceptAll(log.dropDuplicates()).count() == 0


def test_merge_resumes_from_a_store_with_only_the_newest_day(spark, tmp_path, odd_dir):
    from watchlens.plans.incremental import run_merge_by_log_id
    from watchlens.sources.tables import read_view_log

    log, folder = read_view_log(spark, odd_dir), str(tmp_path / "store")
    newest = log.agg(F.max(F.to_date("received_ts"))).first()[0]
    # What a run leaves that stopped while its files were being moved.
    log.where(F.to_date("received_ts") == newest).limit(1).write.parquet(f"{folder}/rows/batch={newest}")
    merged = run_merge_by_log_id(spark, log, folder)
    assert merged.count() == log.select("log_id").distinct().count()
