"""Each date's trending videos, kept current while view records stream in.

A video trends on a date by how far its viewers exceed their mean over the
seven dates before.  Three tables grow with the stream under one folder, each
with a part for every micro-batch that a replay of the batch replaces:

* ``audience``: who watched which video on which date, once each;
* ``viewers``: how many viewers that added per video and date;
* ``lists``: the new lists of all dates that the batch can have changed.

A late record changes its own date and the seven after it, so their lists are
made again from the counts, never from the views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchlens.operators.catalogue import catalogue_views
from watchlens.streaming.jobs import stored_batches, write_batch

USUAL_DAYS = 7
AUDIENCE = "watch_date date, video_id string, user_id bigint"
VIEWERS = "watch_date date, video_id string, viewers bigint"
LISTS = "watch_date date, videos array<struct<trend_rank: int, video_id: string, viewers: bigint, usual_viewers: double>>"


def trending_lists(viewers: DataFrame, k: int) -> DataFrame:
    """``watch_date`` and ``videos``, its ``k`` videos with the greatest rise, from one row per date and video.

    Only rises above 0 count, and equal ones go to the smaller id.  Dates without a rise are left out.
    """
    week = Window.partitionBy("video_id").orderBy("day").rangeBetween(-USUAL_DAYS, -1)
    before = F.coalesce(F.sum("viewers").over(week), F.lit(0))
    # Whole numbers, so that equal rises are equal.
    rise = USUAL_DAYS * F.col("viewers") - F.col("before")
    best = Window.partitionBy("watch_date").orderBy(F.desc("rise"), "video_id")
    entry = F.struct("trend_rank", "video_id", "viewers", (F.col("before") / USUAL_DAYS).alias("usual_viewers"))
    return (
        viewers.withColumn("day", F.unix_date("watch_date")).withColumn("before", before)
        .withColumn("rise", rise).where(F.col("rise") > 0)
        .withColumn("trend_rank", F.row_number().over(best)).where(F.col("trend_rank") <= k)
        .groupBy("watch_date").agg(F.sort_array(F.collect_list(entry)).alias("videos"))
    )


def _revise(df: DataFrame, batch_id: int, out: str, k: int) -> None:
    """Take in a micro-batch (``watch_date``, ``video_id``, ``user_id``) and renew the lists it can change."""
    spark = df.sparkSession
    first, last = df.agg(F.min("watch_date"), F.max("watch_date")).first()
    if first is None:
        return
    known = stored_batches(spark, f"{out}/audience", AUDIENCE).where(
        (F.col("batch_id") != batch_id) & F.col("watch_date").between(first, last)
    )
    write_batch(df.distinct().join(known, ["watch_date", "video_id", "user_id"], "left_anti"), batch_id, f"{out}/audience")
    added = stored_batches(spark, f"{out}/audience", AUDIENCE).where(F.col("batch_id") == batch_id)
    write_batch(added.groupBy("watch_date", "video_id").agg(F.count(F.lit(1)).alias("viewers")), batch_id, f"{out}/viewers")

    counts = stored_batches(spark, f"{out}/viewers", VIEWERS)
    changed = counts.where(F.col("batch_id") == batch_id).select(
        F.explode(F.sequence("watch_date", F.date_add("watch_date", USUAL_DAYS))).alias("watch_date")
    ).distinct()
    near = F.col("watch_date").between(first - dt.timedelta(USUAL_DAYS), last + dt.timedelta(USUAL_DAYS))
    viewers = counts.where(near).groupBy("watch_date", "video_id").agg(F.sum("viewers").alias("viewers"))
    # A date whose last rise is gone gets no list (null), which replaces the one before.
    lists = changed.join(trending_lists(viewers, k), "watch_date", "left")
    write_batch(lists, batch_id, f"{out}/lists")


def start_trending(
    stream: DataFrame, videos: DataFrame, out: str, checkpoint: str, k: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the ``k`` trending catalogue videos of every date current under ``out``.

    Counts distinct viewers, so records that come again change nothing, and no
    record is too late.  Views without a viewer, a date or a catalogue video are
    left out.  :func:`read_trending` reads the lists.
    """
    seen = stream.where(F.col("user_id").isNotNull() & F.col("watch_date").isNotNull())
    views = catalogue_views(seen, videos).select("watch_date", F.col("catalogue_id").alias("video_id"), "user_id")
    return (
        views.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _revise(df, batch_id, out, k))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_trending(spark: SparkSession, out: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The latest list of each date from ``start`` to ``end``.

    Output: watch_date, trend_rank from 1, video_id, viewers and usual_viewers,
    the mean of the seven dates before.  A date needs those dates in the stream too.
    """
    lists = stored_batches(spark, f"{out}/lists", LISTS)
    dates = F.col("watch_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    # ``max_by`` keeps a null list, so an emptied date stays empty.
    latest = lists.where(dates).groupBy("watch_date").agg(F.max_by("videos", "batch_id").alias("videos"))
    return latest.select("watch_date", F.inline("videos"))
