"""The dashboard kept current: after every batch its tables equal a report over the cleaned views so far."""

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from watchlens.operators.cleaning import clean_log
from watchlens.plans.dashboard import refresh_dashboard
from watchlens.plans.incremental import received_days
from watchlens.plans.report import SECTIONS, report_for
from watchlens.sources.tables import read_view_log


@pytest.fixture(scope="module")
def monthly(spark, odd_dir):
    # Whole months as batches; every fifth view comes again a month later under a smaller id (made up for the test).
    log = read_view_log(spark, odd_dir).withColumn("received_ts", F.date_trunc("month", "received_ts").cast("timestamp_ntz"))
    again = log.where("log_id % 5 = 0").withColumns(
        {"log_id": -F.col("log_id"), "received_ts": F.col("received_ts") + F.expr("INTERVAL 1 MONTH")}
    )
    return log.unionByName(again).cache()


def check(board, log):
    want = report_for(clean_log(log)).tables()
    for name in SECTIONS:
        got = board.table(name).select(want[name].columns)
        assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want[name].collect()]) is None, name


def test_tables_after_each_batch_a_stop_and_a_rerun(spark, tmp_path, monthly):
    folder, days = str(tmp_path / "board"), received_days(monthly)
    for n, day in enumerate(days[:3]):
        board = refresh_dashboard(spark, monthly, folder, stop_after=1, one_by_one=True)
        assert board.completed == set(days[: n + 1])
        check(board, monthly.where(F.to_date("received_ts") <= F.lit(day)))
    # A run that stopped before it was complete leaves files of the next step.
    monthly.limit(3).write.parquet(f"{folder}/views/batch_id={board.step + 1}")
    board = refresh_dashboard(spark, monthly, folder, rerun=days[:1])
    check(board, monthly.where(F.col("received_ts").isNotNull()))


def test_an_empty_log_gives_no_cells(spark, tmp_path, monthly):
    assert refresh_dashboard(spark, monthly.limit(0), str(tmp_path / "board")).cells().collect() == []
