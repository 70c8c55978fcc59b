"""The dashboard's tables, kept current and clean while records arrive.

Records come in batches of one ``received_ts`` day.  Each step takes in one
batch, or all that wait, and renews the eight tables of
:mod:`watchlens.plans.report` for the cleaned views received so far.

A view is counted when it first arrives and known from then on, so one that
comes again adds nothing.  Every mean is kept as a sum and a count.  A view's
replay score is its watch time over its video's mean, so a cell's mean score
follows from the sums, and a late record revises all scores of its video
without reading old views.

Every step has a number, and its files replace what a stopped run left under
that number.  The list of completed batches is written last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.columns import INPUT_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from watchlens.functions import replay_score
from watchlens.operators.aggregates import grouped_by_sets
from watchlens.operators.cleaning import clean_log
from watchlens.operators.enrich import enrich, with_features
from watchlens.plans.incremental import batch_of_day, received_days
from watchlens.plans.report import preview, report_of_groups
from watchlens.session import store, write_counted
from watchlens.streaming.jobs import stored_batches, write_batch

# The sums that are kept, by their keys.
KEYS = {
    "watch_cell": {"video_id": "string", "watch_segment": "int"},
    "skip_cell": {"video_id": "string", "skip_segment": "int"},
    "user": {"user_id": "bigint"},
    "date": {"watch_date": "date"},
}
SUMS = ["views", "sum_watch", "sum_skip", "sum_engagement"]
SUMS_SCHEMA = ", ".join(f"{c} bigint" for c in [*SUMS, "min_watch", "max_watch"])
CELLS = "video_id string, watch_segment int, views bigint, avg_watch double, avg_replay double"


def _added_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.min("min_watch").alias("min_watch"), F.max("max_watch").alias("max_watch")
    )


def _with_means(sums: DataFrame) -> DataFrame:
    means = {"avg_watch": "sum_watch", "avg_skip": "sum_skip", "avg_engagement": "sum_engagement"}
    return sums.withColumns({name: F.col(total) / F.col("views") for name, total in means.items()})


class Dashboard:
    """The stored tables under ``folder``: top lists of ``k`` rows and a preview of ``n``."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 5, n: int = 5):
        self.spark, self.folder, self.k, self.n = spark, folder, k, n
        done = stored_batches(spark, f"{folder}/done", "day date").collect()  # one row for each day
        self.completed = {r["day"] for r in done}
        self.step = max((r["batch_id"] for r in done), default=-1)

    def _latest(self, name: str, schema: str) -> DataFrame:
        return stored_batches(self.spark, f"{self.folder}/{name}", schema).where(F.col("batch_id") == self.step).drop("batch_id")

    def table(self, name: str) -> DataFrame:
        """One of the eight tables of a report as of the last completed batch."""
        return self.spark.read.parquet(f"{self.folder}/tables/{name}/batch_id={self.step}")

    def cells(self) -> DataFrame:
        """The heatmap: views, avg_watch and avg_replay for each video_id and watch_segment."""
        return self._latest("tables/cells", CELLS)

    def take_in(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Add the records received on ``days`` and renew all tables."""
        step = self.step + 1
        put = lambda df, name: write_batch(df, step, f"{self.folder}/{name}")
        at = lambda name, schema: stored_batches(self.spark, f"{self.folder}/{name}", schema).where(F.col("batch_id") == step).drop("batch_id")

        # Stored views are compared only within the dates of the new ones.
        views = store(clean_log(rows.select(*STORED_COLUMNS)), "arrived-views")
        first, last = views.agg(F.min("watch_date"), F.max("watch_date")).first()
        known = stored_batches(self.spark, f"{self.folder}/views", STORED_SCHEMA).where(
            (F.col("batch_id") < step) & F.col("watch_date").between(F.lit(first), F.lit(last))
        )
        put(views.join(known, INPUT_COLUMNS, "left_anti"), "views")
        # A copy that comes later can have a smaller log_id, which decides the preview.
        put(preview(clean_log(self._latest("first", STORED_SCHEMA).unionByName(preview(views, self.n))), self.n), "first")

        watch = F.col("watch_time_sec")
        added = grouped_by_sets(with_features(at("views", STORED_SCHEMA)), {name: list(keys) for name, keys in KEYS.items()}, [
            F.count(F.lit(1)).alias("views"), F.sum(watch).alias("sum_watch"), F.sum("skip_rate_pct").alias("sum_skip"),
            F.sum("engagement_score").alias("sum_engagement"), F.min(watch).alias("min_watch"), F.max(watch).alias("max_watch"),
        ])
        schemas = {name: ", ".join(f"{c} {kind}" for c, kind in keys.items()) + f", {SUMS_SCHEMA}" for name, keys in KEYS.items()}
        sums = {name: _added_up(self._latest(name, schemas[name]).unionByName(new), list(KEYS[name])) for name, new in added.items()}
        write_counted(sums, lambda name, df: put(df, name))

        parts = {name: _with_means(at(name, schema)) for name, schema in schemas.items()}
        videos = _with_means(_added_up(parts["watch_cell"], ["video_id"]))
        parts["video"] = videos.withColumn("avg_replay", replay_score("avg_watch", "avg_watch"))
        baseline = videos.select("video_id", F.col("avg_watch").alias("video_avg_watch"))
        cells = parts["watch_cell"].join(baseline, "video_id").withColumn("avg_replay", replay_score("avg_watch"))
        parts["watch_cell"] = cells
        report = report_of_groups(parts, enrich(at("first", STORED_SCHEMA), baseline).orderBy("log_id"), self.k)
        tables = report.tables() | {"cells": cells.select("video_id", "watch_segment", "views", "avg_watch", "avg_replay")}
        write_counted(tables, lambda name, df: put(df, f"tables/{name}"))

        put(self.spark.createDataFrame([(d,) for d in days], "day date").coalesce(1), "done")
        self.completed |= set(days)
        self.step = step


def refresh_dashboard(
    spark: SparkSession, log: DataFrame, folder: str, stop_after: int | None = None, rerun: list[dt.date] | None = None, one_by_one: bool = False
) -> Dashboard:
    """Bring the dashboard at ``folder`` up to date with ``log``, oldest received day first.

    Completed days are skipped unless listed in ``rerun``, which changes nothing.
    The days that wait are taken in together, or each by itself with ``one_by_one``; the tables end up the same.
    """
    board = Dashboard(spark, folder)
    again = set(rerun or [])
    pending = [d for d in received_days(log) if d not in board.completed or d in again][:stop_after]
    if one_by_one:
        for day in pending:
            board.take_in(batch_of_day(log, day), [day])
    elif pending:
        board.take_in(log.where(F.to_date("received_ts").isin(pending)), pending)
    return board
