"""Validation of logged video ids against the video catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.functions import tidy_video_id
from watchlens.operators.joins import join_stored


def unmatched_video_ids(log: DataFrame, videos: DataFrame) -> DataFrame:
    """Logged video ids that equal no catalogue id exactly.

    One row per such id (nulls left out) with its number of views and
    ``tidy_match``: whether the id, trimmed of white space and upper-cased,
    names a catalogue video.  The log is first reduced to one row per distinct
    id, so the catalogue lookups touch distinct ids only.
    """
    ids = log.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.count(F.lit(1)).alias("views"))
    catalogue = videos.select("video_id").distinct()
    unmatched = join_stored(ids, catalogue, ["video_id"], how="left_anti")
    tidy = catalogue.select(F.col("video_id").alias("tidy_id"), F.lit(True).alias("tidy_match"))
    flagged = join_stored(
        unmatched.withColumn("tidy_id", tidy_video_id("video_id")), tidy, ["tidy_id"], how="left"
    )
    return flagged.select(
        "video_id",
        F.col("views").cast("bigint"),
        F.coalesce(F.col("tidy_match"), F.lit(False)).alias("tidy_match"),
    )
