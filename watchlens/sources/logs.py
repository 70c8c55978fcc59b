"""Watch logs from CSV or JSON Lines files, and admission of any table as a log.

A log file names its columns ``UserID``, ``VideoID``, ``WatchTime_sec``,
``SkipRate_pct`` and ``Date`` (case-sensitive, any order, extra columns
allowed).  :func:`conform_log` binds them by name, casts them to declared
types and renames them to ``user_id``, ``video_id``, ``watch_time_sec``,
``skip_rate_pct`` and ``watch_date``; other columns pass through.  A table
that already uses our names is accepted as it is.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlens.columns import INPUT_COLUMNS, UPLOAD_NAMES


class MissingColumns(ValueError):
    """A table lacks required log columns; ``missing`` lists them in sorted order."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"missing columns: {', '.join(self.missing)}")


def _typed(c: Column, target: str, strict: bool) -> Column:
    return c.cast(target) if strict else c.try_cast(target)


def conform_log(
    df: DataFrame,
    measure_type: str = "long",
    date_format: str = "yyyy-MM-dd",
    on_bad_value: str = "error",
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Admit ``df`` as a watch log, or raise :class:`MissingColumns`.

    The five columns are bound by name (the file names above, or ours;
    ``columns`` maps other names to these where they are missing) and
    cast: ids and measures to ``bigint`` (``double`` with
    ``measure_type="double"``), video ids to string, dates parsed with
    ``date_format``.  With ``on_bad_value="error"`` a value that does not parse
    fails the job (under ANSI mode); with ``"null"`` it becomes null.  Extra
    columns follow the five, unchanged.
    """
    if on_bad_value not in ("error", "null"):
        raise ValueError("on_bad_value is 'error' or 'null'")
    strict = on_bad_value == "error"
    for other, target in (columns or {}).items():
        if target not in df.columns:
            df = df.withColumnRenamed(other, target)
    present = set(df.columns)
    if set(INPUT_COLUMNS) <= present:
        source = {c: c for c in INPUT_COLUMNS}
    else:
        missing = [name for name in UPLOAD_NAMES if name not in present]
        if missing:
            raise MissingColumns(missing)
        source = {ours: theirs for theirs, ours in UPLOAD_NAMES.items()}
    measure = "bigint" if measure_type == "long" else "double"
    date_col = F.col(f"`{source['watch_date']}`")
    if dict(df.dtypes)[source["watch_date"]] == "date":
        date = date_col
    else:
        text = date_col.cast("string")
        date = F.to_date(text, date_format) if strict else F.try_to_date(text, date_format)
    typed = {
        "user_id": _typed(F.col(f"`{source['user_id']}`"), "bigint", strict),
        "video_id": F.col(f"`{source['video_id']}`").cast("string"),
        "watch_time_sec": _typed(F.col(f"`{source['watch_time_sec']}`"), measure, strict),
        "skip_rate_pct": _typed(F.col(f"`{source['skip_rate_pct']}`"), measure, strict),
        "watch_date": date,
    }
    rest = [F.col(f"`{c}`") for c in df.columns if c not in source.values()]
    return df.select(*[typed[c].alias(c) for c in INPUT_COLUMNS], *rest)


def read_log(
    spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = False, schema: str | None = None, **conform
) -> DataFrame:
    """Read CSV files with a header, or JSON Lines, and conform them as a log.

    CSV fields are read as text and bound by header name.  Files whose
    headers differ from each other are an error rather than silently mixed.
    JSON values are read as text, so numbers and numeric strings type alike.

    Large files are read by many tasks.  ``multi_line`` is for CSV files with
    line breaks inside quoted fields, each of which one task must read.  With
    ``schema`` (names and types of the JSON keys) the files are not read an
    extra time to find their keys.
    """
    if fmt == "csv":
        raw = spark.read.options(header="true", inferSchema="false", enforceSchema="false", multiLine=str(multi_line).lower()).csv(path)
    elif fmt == "json":
        reader = spark.read.options(primitivesAsString="true")
        raw = (reader.schema(schema) if schema else reader).json(path)
    else:
        raise ValueError(f"unknown log format {fmt!r}; use csv or json")
    return conform_log(raw, **conform)


def load_log(spark: SparkSession, path: str | None = None, fmt: str = "csv", fallback: bool = False, **conform) -> DataFrame:
    """The log at ``path``, or the generated sample log.

    Without a path the sample is returned.  When the file lacks required
    columns, ``fallback=True`` returns the sample with a warning naming them;
    otherwise :class:`MissingColumns` is raised.
    """
    from watchlens.sources.sample import sample_log

    if path is None:
        return sample_log(spark)
    try:
        return read_log(spark, path, fmt, **conform)
    except MissingColumns as err:
        if not fallback:
            raise
        warnings.warn(f"{err}; using the generated sample log instead", stacklevel=2)
        return sample_log(spark)
