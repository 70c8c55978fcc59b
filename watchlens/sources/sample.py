"""A generated sample watch log, for a page opened without data.

Every value is drawn from a hash of the seed, a column tag and the row
number, so the sample is the same on any number of partitions and is built
on the executors from ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _draw(seed: int, tag: str, low: int, size: int) -> Column:
    """A uniform integer in [low, low + size) for each row id."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(seed), F.lit(tag), F.col("id"))), 1, 8), 16, 10)
    return F.lit(low) + (h.cast("bigint") % F.lit(size))


def sample_log(
    spark: SparkSession,
    rows: int = 200,
    seed: int = 42,
    users: int = 40,
    videos: int = 10,
    days: int = 200,
    start: str = "2025-02-01",
    partitions: int | None = None,
) -> DataFrame:
    """A log of ``rows`` independent uniform views.

    Viewers 100 to 100 + users - 1, videos V1001 onwards, watch times 180 to
    899 s, skip rates 5 to 34 %, dates among ``days`` consecutive days from
    ``start``.  ``log_id`` is the row number.
    """
    base = spark.range(0, rows, 1, partitions)
    return base.select(
        F.col("id").alias("log_id"),
        _draw(seed, "user", 100, users).alias("user_id"),
        F.format_string("V%d", _draw(seed, "video", 1001, videos)).alias("video_id"),
        _draw(seed, "watch", 180, 720).alias("watch_time_sec"),
        _draw(seed, "skip", 5, 30).alias("skip_rate_pct"),
        F.date_add(F.lit(start).cast("date"), _draw(seed, "date", 0, days).cast("int")).alias("watch_date"),
    ).select("user_id", "video_id", "watch_time_sec", "skip_rate_pct", "watch_date", "log_id")
