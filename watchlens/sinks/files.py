"""CSV and JSON Lines export with exact round trips.

Spark's defaults lose information on the way out and back in: CSV trims
leading and trailing spaces when writing, and both formats drop sub-second
digits of timestamps.  The options here keep every value: white space and
empty strings survive, nulls stay null, line breaks inside values are quoted,
and timestamps keep their microseconds.  Writing into an existing folder
fails unless another ``mode`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
NULL_MARKER = "\u0000"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "quoteAll": "false",
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def export(df: DataFrame, path: str, fmt: str = "csv", mode: str = "error", compression: str = "none") -> None:
    """Write ``df`` to a new folder ``path`` as CSV with a header or as JSON Lines.

    ``compression`` is a codec of Spark's text files, such as gzip; readers
    recognise it by the files' names.
    """
    if fmt == "csv":
        df.write.mode(mode).options(**CSV_OPTIONS, compression=compression).csv(path)
    elif fmt == "json":
        df.write.mode(mode).options(**JSON_OPTIONS, compression=compression).json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use csv or json")


def read_export(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "csv") -> DataFrame:
    """Read a folder written by :func:`export` back with the given schema."""
    if fmt == "csv":
        # Nulls were written as unquoted empty fields and empty strings as "".
        # The reader maps an unquoted empty field to ``nullValue`` and then
        # every value equal to ``nullValue`` to null, so a marker that never
        # occurs in data keeps "" apart from null.
        opts = dict(
            CSV_OPTIONS,
            multiLine="true",
            emptyValue="",
            nullValue=NULL_MARKER,
            enforceSchema="false",
            mode="FAILFAST",
        )
        return spark.read.options(**opts).schema(schema).csv(path)
    if fmt == "json":
        return spark.read.options(**JSON_OPTIONS, mode="FAILFAST").schema(schema).json(path)
    raise ValueError(f"unknown export format {fmt!r}; use csv or json")
