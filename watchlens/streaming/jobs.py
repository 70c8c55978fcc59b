"""Structured Streaming jobs over the stream of view records.

Each job reads view records with ``readStream`` (any source: files landing in
a folder, or a message bus in production), keeps its progress in a
checkpoint folder, and writes to a sink that tolerates the replay of a
micro-batch after a failure, so a stopped and restarted job neither loses
nor double counts records.

* :func:`start_daily_trends` keeps per-date sums in Spark's state store
  (one entry per calendar date, however late a record arrives) and upserts
  the dates each micro-batch changed.
* :func:`start_hourly_views` counts distinct records per video and hour of
  event time, dropping records received more than a day after their hour
  ends and re-delivered copies of a record.
* :func:`start_enriched_append` scores every record against a stored
  per-video baseline and appends it once to a Parquet table.

Re-delivered copies are recognised against the sink itself: each micro-batch
keeps the record ids it has not stored yet, comparing only within its own id
range (collector ids grow with arrival, so Parquet statistics skip the rest).
No watermark is involved, so a copy or a record arriving in any order is
handled the same way and nothing is dropped for being late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchlens.columns import STORED_SCHEMA
from watchlens.functions import hour_start, replay_score
from watchlens.plans.incremental import trend_sums, trends_from_sums

# Allowed lateness of a record for hourly counts: the hour itself plus a day.
HOUR_CLOSES_AFTER = "25 hours"


def view_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """View records as a stream of Parquet files landing in ``folder``.

    ``file_glob`` limits the files read (for example one table's file name);
    ``max_files`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(STORED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, batch_id: int, folder: str) -> None:
    """Write a micro-batch's rows as ``batch_id=N`` under ``folder``.

    A micro-batch replayed after a failure replaces whatever the first try
    left, which makes the sink exactly-once together with the checkpoint.
    """
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def stored_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all micro-batches wrote under ``folder``, with their ``batch_id``; no rows before the first one.

    Any other failure to read the table is raised: taken for an empty table, it
    would let records in again.
    """
    columns = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(columns).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def _write_new_records(df: DataFrame, batch_id: int, folder: str) -> None:
    """Write the micro-batch's records whose log_id no other batch in ``folder`` holds.

    Copies of a record are identical, so one row per log_id is kept.  The
    stored ids are read only within the batch's id range.
    """
    fresh = df.dropDuplicates(["log_id"])
    lo, hi = df.agg(F.min("log_id"), F.max("log_id")).first()
    if lo is not None:
        stored = stored_batches(df.sparkSession, folder, "log_id bigint")
        others = stored.where((F.col("batch_id") != batch_id) & F.col("log_id").between(lo, hi))
        fresh = fresh.join(others.select("log_id"), "log_id", "left_anti")
    write_batch(fresh, batch_id, folder)


# --- daily trends ---------------------------------------------------------------


def start_daily_trends(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-date sums of the stream in the state store and upsert changed dates.

    Output mode ``update`` emits, per micro-batch, the new totals of the dates
    it touched; they are written under ``out`` keyed by micro-batch id, and
    :func:`read_daily_trends` takes the latest totals per date.
    """
    sums = trend_sums(stream)
    return (
        sums.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_daily_trends(spark: SparkSession, out: str) -> DataFrame:
    """watch_date, views and the three means from the latest totals per date."""
    cols = ["views", "sum_watch", "n_watch", "sum_skip", "n_skip", "sum_eng", "n_eng"]
    rows = stored_batches(spark, out, "watch_date date, " + ", ".join(f"{c} bigint" for c in cols))
    latest = rows.groupBy("watch_date").agg(*[F.max_by(c, "batch_id").alias(c) for c in cols])
    return trends_from_sums(latest)


# --- hourly views per video -----------------------------------------------------


def counted_hourly(stream: DataFrame) -> DataFrame:
    """Records that count for their video and event hour: log_id, video_id, window_start.

    A record counts only if it was received within a day of its hour's end;
    the rule depends on the record alone, so it holds whatever order records
    arrive in.
    """
    return (
        stream.where(F.col("event_ts").isNotNull())
        .withColumn("window_start", hour_start("event_ts"))
        .where(F.col("received_ts") <= F.col("window_start") + F.expr(f"INTERVAL {HOUR_CLOSES_AFTER}"))
        .select("log_id", "video_id", "window_start")
    )


def start_hourly_views(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct records per (video_id, hour of event_ts) as they stream in.

    Counting records are stored once per log_id under ``out``;
    :func:`read_hourly_views` counts them per video and hour.
    """
    return (
        counted_hourly(stream)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _write_new_records(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_hourly_views(spark: SparkSession, out: str) -> DataFrame:
    """video_id, window_start and views: the stored records counted per key."""
    rows = stored_batches(spark, out, "log_id bigint, video_id string, window_start timestamp_ntz")
    return rows.groupBy("video_id", "window_start").agg(F.count(F.lit(1)).alias("views"))


# --- enrichment against a stored baseline --------------------------------------


def store_baseline(log: DataFrame, before, path: str) -> DataFrame:
    """Store once, at ``path``, the mean watch time per video over records received before ``before``.

    An existing baseline is reused, so later records never change it.
    """
    spark = log.sparkSession
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        pass
    (
        log.where(F.col("received_ts") < F.lit(before))
        .groupBy("video_id")
        .agg(F.avg("watch_time_sec").alias("baseline_avg_watch"))
        .write.mode("error")
        .parquet(path)
    )
    return spark.read.parquet(path)


def start_enriched_append(
    stream: DataFrame, baseline: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each record once, with its replay score against the stored baseline.

    The baseline is a stored per-video table; its size in bytes decides
    between a broadcast and a shuffle.  Records are stored under ``out`` once
    per log_id, and a replayed micro-batch replaces what it wrote.
    """
    scored = stream.join(baseline, "video_id", "left").select(
        "log_id",
        "video_id",
        "watch_time_sec",
        "baseline_avg_watch",
        replay_score("watch_time_sec", "baseline_avg_watch").alias("replay_score"),
    )
    return (
        scored.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _write_new_records(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """The appended records: log_id, video_id, watch_time_sec, baseline_avg_watch, replay_score."""
    return spark.read.parquet(out).select("log_id", "video_id", "watch_time_sec", "baseline_avg_watch", "replay_score")
