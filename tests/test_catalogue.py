"""Catalogue joins and viewing sessions on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

from watchlens.columns import STORED_SCHEMA
from watchlens.operators.patterns import session_lengths

START = dt.datetime(2024, 2, 5, 23, 30)
VIDEOS = "video_id string, channel_id bigint, duration_sec bigint, published_date date"


def view(log_id, user, video, watch, minutes=0.0):
    at = START + dt.timedelta(minutes=minutes)
    return (log_id, user, video, watch, 10, at.date(), at, at)


def tables(spark):
    log = [view(1, 1, "V1", 50), view(2, 2, " v1\t", 150), view(3, 2, "V2", None), view(4, 3, None, 5), view(5, 3, "V9", 7)]
    # V1 stands twice in the catalogue, V2 is a live recording, nobody watched V3.
    day = dt.date(2024, 2, 1)
    videos = [("V1", 10, 100, day), ("V1", 10, 100, day), ("V2", 10, None, day), ("V3", 11, 60, day), (None, 12, 60, day)]
    return spark.createDataFrame(log, STORED_SCHEMA), spark.createDataFrame(videos, VIDEOS)


def test_sessions_break_after_more_than_the_gap(spark):
    # Exactly 30 minutes goes on, past midnight too; 30 minutes and a little does not.
    log = [view(1, 1, "V1", 5), view(2, 1, "V2", None, 30), view(2, 1, "V2", None, 30), view(3, 1, "V1", 7, 60), view(4, 1, "V1", None, 90.1)]
    rows = session_lengths(spark.createDataFrame(log + [view(9, None, "V1", 5)], STORED_SCHEMA)).orderBy("session_start").collect()
    hour = dt.timedelta(hours=1)
    late = START + dt.timedelta(minutes=90.1)
    assert [tuple(r) for r in rows] == [(1, START, START + hour, 3, 12), (1, late, late, 1, None)]
    assert session_lengths(spark.createDataFrame([], STORED_SCHEMA)).collect() == []


def test_sessions_of_a_longer_log_use_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("watchlens.session.ROWS_EACH_TASK", 2, raising=False)
    log = spark.createDataFrame([view(i, i, "V1", 5) for i in range(40)], STORED_SCHEMA)
    sessions = session_lengths(log)
    assert sessions.count() == 40 and sessions.rdd.getNumPartitions() == 20
