"""Row filters over an enriched log.

Filters run after enrichment, so a row's baseline and replay score are the
same whether or not it is filtered.  They are plain predicates that the
optimizer pushes below the baseline join into the log's scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_user(en: DataFrame, user_id: int | None = None) -> DataFrame:
    """Keep one viewer's rows, or every row when ``user_id`` is None."""
    if user_id is None:
        return en
    return en.where(F.col("user_id") == F.lit(user_id))


def _as_date(d: str | dt.date) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def date_between(col: str, start: str | dt.date | None, end: str | dt.date | None) -> Column | None:
    """Both bounds inclusive; a null date never matches a bound."""
    cond = None
    if start is not None:
        cond = F.col(col) >= _as_date(start)
    if end is not None:
        c = F.col(col) <= _as_date(end)
        cond = c if cond is None else cond & c
    return cond


def _member(col: str, values: Iterable | None) -> Column | None:
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def filter_log(
    en: DataFrame,
    users: Iterable[int] | None = None,
    videos: Iterable[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    watch_segments: Iterable[int] | None = None,
    skip_segments: Iterable[int] | None = None,
) -> DataFrame:
    """Filter on any of viewer, video, date range, watch and skip segment.

    Any listed value matches within one dimension, every limited dimension must
    match, ``None`` means no limit and an empty list matches nothing.  Null
    values never match a limit.  Video ids compare exactly.
    """
    conds = [
        _member("user_id", users),
        _member("video_id", videos),
        date_between("watch_date", start, end),
        _member("watch_segment", watch_segments),
        _member("skip_segment", skip_segments),
    ]
    cond = None
    for c in conds:
        if c is not None:
            cond = c if cond is None else cond & c
    return en if cond is None else en.where(cond)
