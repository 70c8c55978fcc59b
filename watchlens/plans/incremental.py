"""Incremental table maintenance in batches of received records.

Two stored tables are kept current as records arrive, one batch (one
``received_ts`` calendar day) at a time, oldest first:

* :class:`DailyTrendsStore` holds per-date running sums and counts, so a late
  record revises its date by addition; each batch upserts the dates it
  touches with their new totals, and the table is the latest row per date.
* :class:`LogIdStore` holds one row per record id; each batch inserts only the
  ids not stored yet, so re-deliveries never add rows.

Each store is one Parquet table whose rows carry their ``batch`` (the
batch's day).  A batch is written by one Spark job that appends to the table;
Spark's output committer makes the new files visible only when the job
commits, so the batches present are exactly the completed ones.  That is the
record of progress: a rerun after a stop resumes after the latest batch, and
rerunning a completed batch adds nothing.

Catching up over many pending batches (a backfill, or the whole history) is
one job that writes every pending batch, with the same contents as
applying the batches one by one: a running sum over batches for the trends,
and a single anti-join for the record ids.  Per-batch jobs would each pay a
job's fixed cost for one day's data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlens.columns import STORED_COLUMNS, STORED_SCHEMA
from watchlens.functions import engagement_score
from watchlens.session import store


def received_days(log: DataFrame) -> list[dt.date]:
    """The batch keys: distinct received_ts calendar days, oldest first.

    One value per calendar day, so the list stays short however large the log.
    """
    days = log.select(F.to_date("received_ts").alias("d")).where(F.col("d").isNotNull()).distinct()
    return [r["d"] for r in days.orderBy("d").collect()]


def batch_of_day(log: DataFrame, day: dt.date) -> DataFrame:
    """The records received on ``day``: a range predicate on literals, which the
    Parquet reader uses to skip row groups."""
    start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return log.where((F.col("received_ts") >= start) & (F.col("received_ts") < end))


class _BatchTable:
    """A Parquet table of batches.

    With ``partitioned`` each batch is a ``batch=<day>`` folder under ``rows``,
    and ``done`` lists the completed batches.  It is written after their rows,
    so a batch of which a stopped run left only some files is not listed, not
    read, and written again by the next run.  Otherwise each commit is one
    file, there in full or not at all, and the batches present are complete:
    ``batch`` is an ordinary column and each commit adds one file, which suits
    a small table (one row per calendar date) better than a folder per day.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, partitioned: bool):
        self.spark = spark
        self.folder = f"{folder}/rows" if partitioned else folder
        self.done_folder = f"{folder}/done"
        self.schema = schema
        self.partitioned = partitioned
        self._done = self._completed()

    def _completed(self) -> list[dt.date]:
        try:
            stored = self.spark.read.parquet(self.done_folder if self.partitioned else self.folder)
        except AnalysisException:
            return []
        return sorted(r["batch"] for r in stored.select("batch").distinct().collect())

    @property
    def completed(self) -> list[dt.date]:
        return list(self._done)

    def last(self) -> dt.date | None:
        return self._done[-1] if self._done else None

    def rows(self) -> DataFrame:
        """Every stored row with its ``batch`` (a batch that added no rows has none)."""
        empty = self.spark.createDataFrame([], self.schema + ", batch DATE")
        if not self._done:
            return empty
        try:
            rows = self.spark.read.schema(self.schema + ", batch DATE").parquet(self.folder)
        except AnalysisException:
            return empty
        return rows.where(F.col("batch").isin(self._done)) if self.partitioned else rows

    def append(self, batch: dt.date, rows: DataFrame) -> None:
        """Write ``rows`` as batch ``batch``: one job, committed at its end."""
        self.append_many(rows.withColumn("batch", F.lit(batch)), [batch])

    def append_many(self, rows: DataFrame, batches: list[dt.date], laid_out: bool = False) -> None:
        """Write ``rows`` (with a ``batch`` column) for many batches in one job.

        A partitioned table rebalances rows by batch first, so each batch's
        folder gets a few files of a sensible size: adaptive execution splits
        a large batch over several tasks and packs small ones together.
        ``laid_out`` rows are already partitioned by batch and are written as
        they are.
        """
        if not self.partitioned:
            writer = rows.coalesce(1).write
        elif laid_out:
            writer = rows.write.partitionBy("batch")
        else:
            writer = rows.hint("rebalance", "batch").write.partitionBy("batch")
        if self.partitioned:
            # Replaces what a stopped run left of these batches, and nothing else.
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.folder)
            done = self.spark.createDataFrame([(b,) for b in batches if b not in self._done], "batch DATE")
            done.coalesce(1).write.mode("append").parquet(self.done_folder)
        else:
            writer.mode("append").parquet(self.folder)
        self._done = sorted(set(self._done) | set(batches))


# --- daily trends ---------------------------------------------------------------

_SUM_COLUMNS = ["views", "sum_watch", "n_watch", "sum_skip", "n_skip", "sum_eng", "n_eng"]
STATE_SCHEMA = "watch_date DATE, " + ", ".join(f"{c} BIGINT" for c in _SUM_COLUMNS)


def trend_sums(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Per-date sums and counts of a batch of log rows (summable across batches)."""
    keys = (extra_keys or []) + ["watch_date"]
    eng = engagement_score("watch_time_sec", "skip_rate_pct")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("watch_time_sec").alias("sum_watch"),
        F.count("watch_time_sec").alias("n_watch"),
        F.sum("skip_rate_pct").alias("sum_skip"),
        F.count("skip_rate_pct").alias("n_skip"),
        F.sum(eng).alias("sum_eng"),
        F.count(eng).alias("n_eng"),
    )


def trends_from_sums(state: DataFrame) -> DataFrame:
    """watch_date, views and the three means from stored sums."""
    return state.select(
        "watch_date",
        F.col("views").cast("bigint"),
        F.try_divide(F.col("sum_watch"), F.col("n_watch")).cast("double").alias("avg_watch"),
        F.try_divide(F.col("sum_skip"), F.col("n_skip")).cast("double").alias("avg_skip"),
        F.try_divide(F.col("sum_eng"), F.col("n_eng")).cast("double").alias("avg_engagement"),
    )


def _plus(left: str, right: str) -> list[Column]:
    return [
        (F.coalesce(F.col(f"{left}.{c}"), F.lit(0)) + F.coalesce(F.col(f"{right}.{c}"), F.lit(0))).alias(c)
        for c in _SUM_COLUMNS
    ]


class DailyTrendsStore:
    """A stored daily-trends table kept as per-date sums.

    Each batch's partition holds the new totals of the dates it touched; the
    table is the latest row per date.  It has one row per calendar date seen,
    so it stays small however large the log grows, and is broadcast when
    batches are added to it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table_ = _BatchTable(spark, folder, STATE_SCHEMA, partitioned=False)

    def last_batch(self) -> dt.date | None:
        return self.table_.last()

    def state(self) -> DataFrame:
        """The current totals: per date, the row of the latest batch that touched it."""
        rows = self.table_.rows()
        return rows.groupBy("watch_date").agg(*[F.max_by(c, "batch").alias(c) for c in _SUM_COLUMNS])

    def _add_to_state(self, new: DataFrame, keep: list[str]) -> DataFrame:
        n, o = new.alias("n"), F.broadcast(self.state()).alias("o")
        return n.join(o, F.col("n.watch_date").eqNullSafe(F.col("o.watch_date")), "left").select(
            F.col("n.watch_date").alias("watch_date"), *_plus("o", "n"), *[F.col(f"n.{c}") for c in keep]
        )

    def upsert(self, batch: dt.date, sums: DataFrame) -> None:
        """Add one batch's per-date sums to the stored totals of those dates."""
        self.table_.append(batch, self._add_to_state(sums.select("watch_date", *_SUM_COLUMNS), []))

    def catch_up(self, sums: DataFrame, batches: list[dt.date]) -> None:
        """Apply many batches at once; ``sums`` holds sums per (batch, watch_date).

        Each batch's totals are the stored totals plus a running sum over the
        pending batches of that date; all partitions are written by one job.
        The running sum is windowed by date, a few rows per calendar day.
        """
        if not batches:
            return
        w = Window.partitionBy("watch_date").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
        running = sums.where(F.col("batch").isin(batches)).select(
            "batch", "watch_date", *[F.sum(c).over(w).alias(c) for c in _SUM_COLUMNS]
        )
        self.table_.append_many(self._add_to_state(running, ["batch"]), batches)

    def table(self) -> DataFrame:
        return trends_from_sums(self.state())


def run_daily_trends(
    spark: SparkSession,
    log: DataFrame,
    folder: str,
    stop_after: int | None = None,
    one_by_one: bool = False,
) -> DataFrame:
    """Process ``log`` in received-day batches into the store at ``folder``.

    Completed batches are skipped, so a rerun resumes where a stopped run
    ended; ``stop_after`` ends the run after that many new batches.  The log
    is summarised per (received day, watch date) in one pass and stored.
    Pending batches are then applied together (or, with ``one_by_one``, each
    by its own job); the stored table is the same either way.
    """
    trends = DailyTrendsStore(spark, folder)
    done = trends.last_batch()
    if done is not None:
        # Days received before are complete; the reader skips their row groups.
        log = log.where(F.col("received_ts") >= F.lit(f"{done + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz"))
    sums = store(
        trend_sums(log.withColumn("batch", F.to_date("received_ts")), ["batch"]).where(F.col("batch").isNotNull())
    )
    days = [r["batch"] for r in sums.select("batch").distinct().orderBy("batch").collect()]
    pending = [d for d in days if done is None or d > done][:stop_after]
    if one_by_one:
        for day in pending:
            trends.upsert(day, sums.where(F.col("batch") == F.lit(day)).drop("batch"))
    else:
        trends.catch_up(sums, pending)
    return trends.table()


# --- one row per record id ------------------------------------------------------


class LogIdStore:
    """A log table with one row per log_id, grown by merging batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table_ = _BatchTable(spark, folder, STORED_SCHEMA, partitioned=True)

    @property
    def completed(self) -> list[dt.date]:
        return self.table_.completed

    def table(self) -> DataFrame:
        return self.table_.rows().select(*STORED_COLUMNS)

    def _new_ids(self, rows: DataFrame, batches: list[dt.date]) -> DataFrame:
        """``rows`` (with their ``batch``) less the log_ids stored in other batches, one row per log_id.

        Stored ids are compared only within the rows' log_id range (collector
        ids grow with arrival), which the Parquet reader narrows with
        row-group statistics.  The rows are then range-partitioned by (batch,
        log_id): duplicates meet in one task without another shuffle, since
        copies of a record share its received_ts and so its batch; each task
        writes one or two batches; and every file is sorted by log_id, which
        keeps later range lookups narrow.  Which of identical copies is kept
        does not matter.
        """
        if self.table_.completed:
            lo, hi = rows.agg(F.min("log_id"), F.max("log_id")).first()
            if lo is not None:
                stored = self.table_.rows().where(~F.col("batch").isin(batches) & F.col("log_id").between(lo, hi)).select("log_id")
                rows = rows.join(stored, "log_id", "left_anti")
        return rows.repartitionByRange("batch", "log_id").dropDuplicates(["batch", "log_id"])

    def merge(self, batch: dt.date, rows: DataFrame) -> None:
        """Insert one batch's records whose log_id is not stored yet."""
        fresh = self._new_ids(rows.select(*STORED_COLUMNS).withColumn("batch", F.lit(batch)), [batch])
        self.table_.append_many(fresh, [batch], laid_out=True)

    def catch_up(self, rows: DataFrame, batches: list[dt.date]) -> None:
        """Merge many received-day batches in one job, one partition each.

        Keeping one row per new log_id is what merging the batches in order
        would keep.
        """
        if not batches:
            return
        first, last = F.lit(f"{min(batches)} 00:00:00"), F.lit(f"{max(batches) + dt.timedelta(days=1)} 00:00:00")
        received = F.col("received_ts")
        pending = (
            rows.where((received >= first.cast("timestamp_ntz")) & (received < last.cast("timestamp_ntz")))
            .select(*STORED_COLUMNS)
            .withColumn("batch", F.to_date("received_ts"))
            .where(F.col("batch").isin(batches))
        )
        self.table_.append_many(self._new_ids(pending, batches), batches, laid_out=True)


def run_merge_by_log_id(
    spark: SparkSession,
    log: DataFrame,
    folder: str,
    stop_after: int | None = None,
    rerun: list[dt.date] | None = None,
    one_by_one: bool = False,
) -> DataFrame:
    """Merge ``log`` into the store at ``folder`` by received day, oldest first.

    Completed batches are skipped unless listed in ``rerun``; a rerun batch
    finds its ids stored and adds nothing.  Pending batches are merged
    together, or each by its own job with ``one_by_one``.
    """
    merged = LogIdStore(spark, folder)
    done = set(merged.completed)
    again = set(rerun or [])
    pending = [d for d in received_days(log) if d not in done or d in again][:stop_after]
    if one_by_one:
        for day in pending:
            merged.merge(day, batch_of_day(log, day))
    else:
        merged.catch_up(log, pending)
    return merged.table()
