"""Scalar and aggregate column expressions of the watch-log data model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def watch_segment(watch: ColumnOrName = "watch_time_sec", width: int = 60, cycle: int = 10) -> Column:
    """Whole minutes watched, modulo ``cycle``: 59 s -> 0, 599 s -> 9, 600 s -> 0.

    The remainder keeps the sign of the dividend and is taken before the floor,
    so -30 s -> -1 and -570 s -> -10.  It is a duration bucket, not a position
    in the video: the log carries no playback position.
    """
    return F.floor((_col(watch) / F.lit(width)) % F.lit(cycle)).cast("int")


def skip_segment(skip: ColumnOrName = "skip_rate_pct", width: int = 10) -> Column:
    """Ten-point band of the skip rate; 100 % gets a band of its own (10)."""
    return F.floor(_col(skip) / F.lit(width)).cast("int")


def engagement_score(
    watch: ColumnOrName = "watch_time_sec", skip: ColumnOrName = "skip_rate_pct", penalty: int = 2
) -> Column:
    """Seconds watched less ``penalty`` times the skip percentage; may be negative."""
    return _col(watch) - F.lit(penalty) * _col(skip)


def replay_score(watch: ColumnOrName = "watch_time_sec", mean: ColumnOrName = "video_avg_watch") -> Column:
    """Watch time relative to the video's mean watch time.

    0.0 unless the mean is positive; null when the watch time is null and the
    mean positive.
    """
    return F.when(_col(mean) > 0, _col(watch) / _col(mean)).otherwise(F.lit(0.0))


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty string or one made only of spaces, tabs, CR and LF."""
    return F.regexp_like(_col(c), F.lit(r"^[ \t\r\n]*$"))


def tidy_video_id(c: ColumnOrName = "video_id") -> Column:
    """A video id with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))


def normalized_variant(c: ColumnOrName = "variant") -> Column:
    """An A/B variant name compared without case and surrounding white space."""
    return F.lower(F.btrim(_col(c), F.lit(" \t\r\n")))


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before date ``d`` (date arithmetic, no time zone involved)."""
    return F.date_sub(_col(d), F.weekday(_col(d)))


def hour_start(ts: ColumnOrName) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, built from its own fields.

    ``date_trunc`` would pass through the session time zone, where a wall-clock
    hour skipped by a daylight-saving change does not exist and would move.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def metric_aggs(names: list[str] | None = None) -> list[Column]:
    """Aggregate expressions of the standard metrics over enriched rows.

    ``views`` counts rows; the means skip nulls and are null when nothing is
    left.  All are declarative aggregates, so Spark computes a partial result
    per map task before the shuffle and a hot key costs no more than any other.
    """
    exprs = {
        "views": F.count(F.lit(1)).alias("views"),
        "avg_watch": F.avg("watch_time_sec").alias("avg_watch"),
        "avg_skip": F.avg("skip_rate_pct").alias("avg_skip"),
        "avg_engagement": F.avg("engagement_score").alias("avg_engagement"),
        "avg_replay": F.avg("replay_score").alias("avg_replay"),
        "replay_freq": F.avg("replay_score").alias("replay_freq"),
        "min_watch": F.min("watch_time_sec").alias("min_watch"),
        "max_watch": F.max("watch_time_sec").alias("max_watch"),
    }
    if names is None:
        names = ["views", "avg_watch", "avg_skip", "avg_engagement", "avg_replay"]
    return [exprs[n] for n in names]
