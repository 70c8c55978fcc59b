"""The dashboard of many uploads equals that of each upload alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from watchlens.sources import logs

# Two made-up files: the first names its viewers' column otherwise.
FILES = [(1, "csv"), (2, "csv"), (3, "csv")]
LINES = [
    (1, 1, "userid,VideoID,WatchTime_sec,SkipRate_pct,Date"),
    *[(1, i + 2, f"{i % 3},V{i % 4},{60 * i},{7 * i % 100},2024-02-0{i % 5 + 1}") for i in range(20)],
    (1, 30, "NA,NA,NA,NA,NA"),
    (2, 1, "UserID,userid,VideoID,WatchTime_sec,SkipRate_pct,Date"),
    *[(2, i + 2, f"{i % 5},x,V{i % 2},{900 - 40 * i},{i},2024-03-01") for i in range(15)],
    (3, 1, "viewer,VideoID,WatchTime_sec,SkipRate_pct,Date"),
    (3, 2, "1,V1,60,5,2024-03-01"),
]


def test_other_header_names_bind_where_the_required_one_is_missing(spark):
    log = spark.createDataFrame([("7", "V1", "60", "5", "2024-03-01")], ["userid", "VideoID", "WatchTime_sec", "SkipRate_pct", "Date"])
    assert logs.conform_log(log, columns={"userid": "UserID"}).first().user_id == 7
    both = log.withColumn("viewer", F.lit("8"))
    assert logs.conform_log(both, columns={"userid": "UserID", "viewer": "UserID"}).first().user_id == 7
    with pytest.raises(logs.MissingColumns):
        logs.conform_log(log)
