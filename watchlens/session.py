"""Session-level helpers: the shared work folder and materialisation.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session that has no
such folder gets a fresh temporary one, which is what tests run on.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import is_remote

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without that setting keeps its work folder; Spark does
# not allow its own setting to change while a session runs.
WORK_CONF = "watchlens.work.dir"

# The tables that ``store`` wrote so far within the innermost ``settled`` function.
_tables_made: ContextVar[list[str] | None] = ContextVar("tables_made", default=None)

# Rows of a log that one task sorts.
ROWS_EACH_TASK = 1_000_000

# Settings a cluster session should carry for these jobs.  Adaptive execution
# re-plans joins and coalesces partitions from runtime sizes and splits skewed
# join partitions; 256 MB input splits and shuffle partitions keep the task
# count of a very large scan manageable while a task's data still fits in
# executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended runtime settings on ``spark`` (all are runtime-settable)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:  # Spark Connect has no SparkContext
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session.

    It is the value of ``spark.checkpoint.dir``.  When that is unset on a local
    session, a new temporary folder is made once and used from then on; on a
    cluster an unset folder is an error, because a machine-local folder is not
    visible to the executors.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(WORK_CONF, None)
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder on shared storage for this session"
        )
    folder = tempfile.mkdtemp(prefix="watchlens-")
    spark.conf.set(WORK_CONF, folder)
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/watchlens/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used for intermediate tables that several later steps read: each reader
    prunes columns and pushes filters into the stored files, Spark knows their
    size in bytes when it chooses a join, and a lost executor does not force a
    recomputation from the source tables.  Zstandard keeps the shared folder small.
    """
    path = new_work_path(df.sparkSession, name)
    if (made := _tables_made.get()) is not None:
        made.append(path)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables of this run by Hadoop's file system, which knows every kind of shared folder.

    A Spark Connect client cannot reach that file system, so there they stay.
    """
    if is_remote():
        return
    context = spark.sparkContext
    for path in paths:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``store`` writes within the block when it ends; nothing may read them later."""
    made: list[str] = []
    around = _tables_made.set(made)
    try:
        yield
    finally:
        _tables_made.reset(around)
        _delete_tables(spark, made)


def settled(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``build`` return a stored table, and delete the tables that it stored on the way.

    For functions whose result is small beside their intermediate tables.  These
    are deleted also when ``build`` fails.  Only tables that ``store`` wrote during the call go.
    """

    @functools.wraps(build)
    def run(*args, **kwargs) -> DataFrame:
        around, made = _tables_made.get(), []
        inner = _tables_made.set(made)
        try:
            result = store(build(*args, **kwargs), build.__name__.strip("_").replace("_", "-"))
            kept = made.pop()
            if around is not None:
                around.append(kept)
            return result
        finally:
            _tables_made.reset(inner)
            if made:
                _delete_tables(SparkSession.active(), made)

    return run


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly to as many tasks as the session gives a shuffle.

    For few small rows that each stand for much work, which adaptive execution
    would put into one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def deal_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to as many tasks as ``rows`` need, and no fewer than the session gives a shuffle.

    A session's number of shuffle partitions is fixed, so with it alone a task's
    share, and the memory to sort it, would grow with the table.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, ceil(rows / ROWS_EACH_TASK)), *keys)


def write_counted(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], None], at_once: int = 4) -> dict[str, int]:
    """Write each table with ``write(name, df)``, a few at a time, and return their numbers of rows.

    Rows are counted while they are written, so nothing is read back.  Small
    tables leave most of a cluster idle, which is why several are written at once.
    """

    def counted(name: str, df: DataFrame) -> int:
        seen = Observation()
        write(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        return seen.get["rows"]

    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(at_once) as pool:
        jobs = {name: pool.submit(inheritable_thread_target(spark)(counted), name, df) for name, df in tables.items()}
        return {name: job.result() for name, job in jobs.items()}
