"""Readers of the stored tables.

Each table is a Parquet dataset ``<base_dir>/<name>.parquet``.  Readers return
lazy scans; the optimizer prunes the columns a query does not use and pushes
its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlens.columns import STORED_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A lazy scan of table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_view_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored view log with its eight columns in their usual order."""
    return read_table(spark, base_dir, "view_log").select(*STORED_COLUMNS)
