"""Streaming jobs: results equal the whole-table batch result, across a stop
and restart with more files landing in between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, same_rows
from watchlens import queries
from watchlens.sources.tables import read_view_log
from watchlens.streaming import jobs, trending

SPLIT = [dt.datetime(2024, 1, 20), dt.datetime(2024, 2, 20)]


def land(log, folder, part):
    """Write the records received in one period as a new file in the landing folder."""
    lo = [dt.datetime(1900, 1, 1), *SPLIT][part]
    hi = [*SPLIT, dt.datetime(2100, 1, 1)][part]
    rows = log.where((F.col("received_ts") >= F.lit(lo)) & (F.col("received_ts") < F.lit(hi)))
    rows.orderBy("received_ts").coalesce(1).write.parquet(f"{folder}/part={part}")


def run_in_two_goes(spark, log, tmp_path, start):
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(log, landing, 0)
    stream = jobs.view_stream(spark, landing + "/*", max_files=1)
    start(stream, out, ckpt).awaitTermination()
    land(log, landing, 1)
    land(log, landing, 2)
    stream = jobs.view_stream(spark, landing + "/*", max_files=1)
    start(stream, out, ckpt).awaitTermination()
    return out


@pytest.fixture(scope="module")
def odd_log(spark, odd_dir):
    return read_view_log(spark, odd_dir)


def test_hourly_views_survive_restart(spark, tmp_path, odd_log, odd_dir):
    out = run_in_two_goes(spark, odd_log, tmp_path, jobs.start_hourly_views)
    got = [tuple(r) for r in jobs.read_hourly_views(spark, out).collect()]
    _, want = duck_rows(odd_dir, queries.reference_sql()["streaming_video_views_hourly"])
    assert same_rows(got, want) is None


def test_enriched_append_writes_each_record_once(spark, tmp_path, odd_log, odd_dir):
    before = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    baseline = jobs.store_baseline(odd_log, before, str(tmp_path / "baseline"))
    again = jobs.store_baseline(odd_log.limit(10), before, str(tmp_path / "baseline"))
    assert again.count() == baseline.count()

    def start(stream, out, ckpt):
        return jobs.start_enriched_append(stream, baseline, out, ckpt)

    out = run_in_two_goes(spark, odd_log, tmp_path, start)
    got = [tuple(r) for r in jobs.read_enriched(spark, out).collect()]
    _, want = duck_rows(odd_dir, queries.reference_sql()["streaming_enriched_append"])
    assert same_rows(got, want) is None


def test_replayed_micro_batch_is_not_written_twice(spark, tmp_path):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    jobs.write_batch(df, 0, str(tmp_path / "sink"))
    jobs.write_batch(df, 0, str(tmp_path / "sink"))
    jobs.write_batch(df, 1, str(tmp_path / "sink"))
    assert spark.read.parquet(str(tmp_path / "sink")).count() == 2


def test_copies_are_recognised_in_any_order(spark, tmp_path):
    # Made-up micro-batches: a copy of record 1 arrives two batches later,
    # after newer records, and batch 1 is replayed.
    sink = str(tmp_path / "records")
    batches = [[(1, "a"), (2, "b"), (2, "b")], [(5, "c"), (6, "d")], [(1, "a"), (7, "e")], [(5, "c"), (6, "d")]]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "log_id bigint, v string")
        jobs._write_new_records(df, batch_id if batch_id < 3 else 1, sink)
    stored = sorted(tuple(r)[:2] for r in spark.read.parquet(sink).collect())
    assert stored == [(1, "a"), (2, "b"), (5, "c"), (6, "d"), (7, "e")]


def test_one_file_and_a_folder_of_files_stream_alike(spark, tmp_path, odd_dir):
    folder = str(tmp_path / "tables")
    read_view_log(spark, odd_dir).repartition(3).write.parquet(f"{folder}/view_log.parquet")
    for query in (queries.streaming_daily_trends, queries.streaming_video_views_hourly, queries.streaming_enriched_append):
        one, many = ([tuple(r) for r in query(spark, d).collect()] for d in (odd_dir, folder))
        assert one and same_rows(one, many) is None


def test_a_half_written_batch_is_repaired_on_replay(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "log_id long, video_id string")
    rows.where("log_id = 1").write.parquet(f"{out}/batch_id=0")
    jobs._write_new_records(rows, 0, out)
    jobs._write_new_records(rows.unionByName(spark.createDataFrame([(3, "c")], rows.schema)), 1, out)
    assert sorted((r.log_id, r.batch_id) for r in spark.read.parquet(out).collect()) == [(1, 0), (2, 0), (3, 1)]


def test_trending_lists_survive_restart_and_late_records(spark, tmp_path, odd_log, odd_dir):
    videos = spark.read.parquet(f"{odd_dir}/videos.parquet")
    out = run_in_two_goes(spark, odd_log, tmp_path, lambda stream, out, ckpt: trending.start_trending(stream, videos, out, ckpt))
    got = [tuple(r) for r in trending.read_trending(spark, out, "2024-01-08", "2024-03-31").collect()]
    _, want = duck_rows(odd_dir, queries.reference_sql()["streaming_trending_videos"])
    assert want and same_rows(got, want) is None


def test_late_viewers_can_empty_a_list(spark, tmp_path):
    # Made-up viewers: one on the 9th, then seven who turn out to have come on the 8th, and a replay.
    out, day = str(tmp_path / "trending"), lambda d: dt.date(2024, 1, d)
    batches = [[(day(9), "A", 1)], [(day(8), "A", u) for u in range(7)], [(day(9), "A", 1)]]
    read = lambda: [tuple(r) for r in trending.read_trending(spark, out, day(1), day(31)).orderBy("watch_date").collect()]
    seen = []
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            trending._revise(spark.createDataFrame(rows, "watch_date date, video_id string, user_id bigint"), batch_id, out, 10)
        seen.append(read())
    assert seen[0] == [(day(9), 1, "A", 1, 0.0)]
    assert seen[1] == seen[2] == [(day(8), 1, "A", 7, 0.0)]


def test_an_unreadable_sink_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "sink" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "sink" / "batch_id=0" / "part.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part.parquet"):
        jobs.stored_batches(spark, str(tmp_path / "sink"), "log_id bigint").collect()
    assert jobs.stored_batches(spark, str(tmp_path / "none"), "log_id bigint").collect() == []
