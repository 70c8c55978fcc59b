"""Log files, admission of tables as logs, and the generated sample."""

from __future__ import annotations

import datetime as dt

import pytest

from watchlens.sources.logs import MissingColumns, conform_log, load_log, read_log
from watchlens.sources.sample import sample_log


def write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_sample_is_seeded_and_partition_independent(spark):
    one = sample_log(spark, partitions=1).orderBy("log_id").collect()
    four = sample_log(spark, partitions=4).orderBy("log_id").collect()
    assert one == four
    assert [r["user_id"] for r in one[:5]] == [130, 107, 125, 106, 136]
    assert len(one) == 200
    assert all(100 <= r["user_id"] <= 139 and 180 <= r["watch_time_sec"] <= 899 for r in one)
    assert all(5 <= r["skip_rate_pct"] <= 34 and r["video_id"] in {f"V{n}" for n in range(1001, 1011)} for r in one)


def test_csv_columns_bind_by_name_and_extra_columns_stay(spark, tmp_path):
    # Made-up log file with shuffled columns and a notes column.
    path = write(tmp_path / "a" / "log.csv",
                 'Date,VideoID,Notes,SkipRate_pct,UserID,WatchTime_sec\n'
                 '2025-02-01,V1001,"a, b",10,100,300\n')
    row = read_log(spark, path).collect()[0]
    assert tuple(row) == (100, "V1001", 300, 10, dt.date(2025, 2, 1), "a, b")


def test_files_with_different_orders_are_an_error(spark, tmp_path):
    write(tmp_path / "b" / "1.csv", "UserID,VideoID,WatchTime_sec,SkipRate_pct,Date\n1,V1,2,3,2025-02-01\n")
    write(tmp_path / "b" / "2.csv", "VideoID,UserID,WatchTime_sec,SkipRate_pct,Date\nV2,4,5,6,2025-02-02\n")
    with pytest.raises(Exception):
        read_log(spark, str(tmp_path / "b")).collect()


def test_missing_columns_are_named_in_order_and_fallback_gives_sample(spark, tmp_path):
    path = write(tmp_path / "c" / "log.csv", "userid,VideoID,WatchTime_sec,SkipRate_pct\n1,V1,2,3\n")
    with pytest.raises(MissingColumns) as err:
        read_log(spark, path)
    assert err.value.missing == ["Date", "UserID"]
    with pytest.warns(UserWarning, match="Date, UserID"):
        fallback = load_log(spark, path, fallback=True)
    assert fallback.count() == 200
    assert load_log(spark).count() == 200


def test_blank_file_lacks_every_column(spark, tmp_path):
    # The two blank CRLF lines of an empty export.
    path = write(tmp_path / "d" / "log.csv", "\r\n\r\n")
    with pytest.raises(MissingColumns) as err:
        read_log(spark, path)
    assert err.value.missing == ["Date", "SkipRate_pct", "UserID", "VideoID", "WatchTime_sec"]


def test_bad_values_fail_or_become_null(spark, tmp_path):
    path = write(tmp_path / "e" / "log.csv",
                 "UserID,VideoID,WatchTime_sec,SkipRate_pct,Date\n1,V1,abc,3,2025-02-30\n")
    with pytest.raises(Exception):
        read_log(spark, path).collect()
    row = read_log(spark, path, on_bad_value="null").collect()[0]
    assert row["watch_time_sec"] is None and row["watch_date"] is None


def test_fractional_measures_need_double(spark, tmp_path):
    path = write(tmp_path / "f" / "log.csv",
                 "UserID,VideoID,WatchTime_sec,SkipRate_pct,Date\n1,V1,12.5,3,2025-02-01\n")
    with pytest.raises(Exception):
        read_log(spark, path).collect()
    assert read_log(spark, path, measure_type="double").collect()[0]["watch_time_sec"] == 12.5


def test_json_lines_log(spark, tmp_path):
    path = write(tmp_path / "g" / "log.json",
                 '{"VideoID": "V1", "UserID": 7, "WatchTime_sec": "30", "SkipRate_pct": 5, "Date": "2025-02-01"}\n'
                 '{"UserID": 8, "VideoID": "V2", "WatchTime_sec": 60, "SkipRate_pct": null, "Date": "2025-02-02", "Device": "tv"}\n')
    rows = sorted(tuple(r) for r in read_log(spark, path, fmt="json").collect())
    assert rows == [(7, "V1", 30, 5, dt.date(2025, 2, 1), None), (8, "V2", 60, None, dt.date(2025, 2, 2), "tv")]


def test_conform_accepts_our_names(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/view_log.parquet")
    conformed = conform_log(log)
    assert conformed.columns[:5] == ["user_id", "video_id", "watch_time_sec", "skip_rate_pct", "watch_date"]
    assert conformed.count() == log.count()
