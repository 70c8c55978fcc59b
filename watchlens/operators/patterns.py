"""Patterns over time: trend turning points, weekly retention cohorts, viewing sessions, returns and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions import hour_start, week_start
from watchlens.operators.aggregates import group_metrics
from watchlens.operators.catalogue import catalogue_views
from watchlens.operators.cleaning import clean_log
from watchlens.session import deal_by, store


def turning_points(trends: DataFrame, metric: str, by: list[str] | None = None) -> DataFrame:
    """Dates whose ``metric`` is strictly above (peak) or below (dip) both neighbours.

    ``trends`` holds one row per observed date (and per ``by`` group);
    neighbours are the previous and next observed dates, gaps ignored.  The
    first and last dates and dates next to a null value are neither.  Output:
    the ``by`` columns, watch_date, value and kind.

    The window is partitioned by ``by``; without it the table is one row per
    calendar date, which stays small however large the log grows.
    """
    by = by or []
    rows = trends.where(F.col("watch_date").isNotNull()).select(*by, "watch_date", F.col(metric).alias("value"))
    w = Window.partitionBy(*by).orderBy("watch_date")
    prev, nxt = F.lag("value").over(w), F.lead("value").over(w)
    kind = (
        F.when((F.col("value") > F.col("_prev")) & (F.col("value") > F.col("_next")), F.lit("peak"))
        .when((F.col("value") < F.col("_prev")) & (F.col("value") < F.col("_next")), F.lit("dip"))
    )
    return (
        rows.select("*", prev.alias("_prev"), nxt.alias("_next"))
        .select(*by, "watch_date", "value", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def daily_turning_points(en: DataFrame, metric: str = "avg_engagement") -> DataFrame:
    """Peaks and dips of a daily-trend metric over non-null dates."""
    trends = group_metrics(en.where(F.col("watch_date").isNotNull()), ["watch_date"], [metric])
    return turning_points(trends, metric)


def retention_cohorts(log: DataFrame) -> DataFrame:
    """Weekly retention: viewers by first viewing week, active in each later week.

    Weeks start on Monday.  The log is first reduced to distinct (viewer, week)
    pairs with a map-side partial aggregation, so a very active viewer is a
    few rows per week before anything is windowed; the cohort week is then the
    minimum over a viewer's handful of weeks.  Output: cohort_week, week_offset,
    cohort_users and active_users.
    """
    weeks = (
        log.where(F.col("user_id").isNotNull() & F.col("watch_date").isNotNull())
        .select("user_id", week_start("watch_date").alias("week"))
        .distinct()
    )
    w = Window.partitionBy("user_id")
    active = weeks.select(
        "user_id",
        F.min("week").over(w).alias("cohort_week"),
        "week",
    ).select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("active_users").alias("cohort_users")
    )
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        F.col("cohort_users").cast("bigint"),
        F.col("active_users").cast("bigint"),
    )


def _joined_sessions(parts: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Merge a group's sessions that no pause longer than the gap separates."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    paused = F.col("session_start") - F.lag("session_end").over(order) > F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = parts.withColumn("_new", F.when(paused, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("views").alias("views"),
        F.sum("watch_time_sec").alias("watch_time_sec"),
    )


def session_lengths(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions: a viewer's views without a pause of more than ``gap_minutes``.

    Copies of a record count once; rows without a viewer or event time are left
    out.  Output: user_id, session_start, session_end, views and watch_time_sec
    (null if no view has a watch time).

    Sessions are found within each hour of a viewer and then merged across
    hours, so a very active viewer's views are spread over many groups and the
    second step sees at most a few rows per viewer and hour.

    Views are dealt out once by viewer and hour, to more tasks the longer the
    log is.  Copies are dropped and sessions found where the views then are, so
    the memory of a task stays the same.
    """
    rows = log.count()
    known = log.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    views = (
        deal_by(known.select("log_id", "user_id", "event_ts", "watch_time_sec", hour_start("event_ts").alias("_hour")), rows, "user_id", "_hour")
        .groupBy("user_id", "_hour", "log_id", "event_ts")
        .agg(F.max("watch_time_sec").alias("watch_time_sec"))
        .select(
            "user_id",
            "_hour",
            F.col("event_ts").alias("session_start"),
            F.col("event_ts").alias("session_end"),
            F.lit(1).cast("bigint").alias("views"),
            "watch_time_sec",
        )
    )
    hourly = _joined_sessions(views, ["user_id", "_hour"], gap_minutes).drop("_hour", "_session")
    return _joined_sessions(deal_by(hourly, rows, "user_id"), ["user_id"], gap_minutes).drop("_session")


def _medians(values: DataFrame, key: str) -> DataFrame:
    """``key`` and ``median``, the exact median of each key's ``seconds``, of which each row holds ``n``.

    Values are first counted by the hour.  Only the hours that hold the middle
    values are put in order, so a very large group is never sorted whole.
    """
    hour = F.floor(F.col("seconds") / 3600)
    counted = store(values.groupBy(key, "seconds", hour.alias("hour")).agg(F.sum("n").alias("n")), "counted-gaps")
    upto = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key)
    hours = counted.groupBy(key, "hour").agg(F.sum("n").alias("n")).select(
        key, "hour", (F.sum("n").over(upto(key).orderBy("hour")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total"), "n"
    )
    # With an even number, the two middle values stand at total / 2 and the next place.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = hours.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    place = F.col("before") + F.sum("n").over(upto(key, "hour").orderBy("seconds"))
    placed = counted.join(middle, [key, "hour"]).withColumn("place", place)
    at = lambda wanted: F.min(F.when(F.col("place") >= wanted, F.col("seconds")))
    return placed.groupBy(key).agg(((at(low) + at(high)) / 2).alias("median"))


def returns_to_a_video(log: DataFrame, videos: DataFrame) -> DataFrame:
    """Per catalogue video: how often viewers came back to it, and after how long.

    Counts the cleaned log's views with an ``event_ts``.  A view is a return if
    its viewer has an earlier one of the same video; its gap runs from the latest
    of those.  Output: video_id, views, returns, returning_viewers and
    median_gap_sec (null without returns).
    """
    views = catalogue_views(clean_log(log).where(F.col("event_ts").isNotNull()), videos)
    moments = views.groupBy("catalogue_id", "user_id", "event_ts").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("event_ts").over(Window.partitionBy("catalogue_id", "user_id").orderBy("event_ts"))
    micros = lambda ts: F.unix_micros(ts.cast("timestamp"))
    with_gaps = store(
        moments.select("catalogue_id", "user_id", "n", ((micros(F.col("event_ts")) - micros(before)) / 1_000_000).alias("seconds")), "returns"
    )
    back = F.col("seconds").isNotNull()
    per_viewer = with_gaps.groupBy("catalogue_id", "user_id").agg(F.sum("n").alias("views"), F.sum(F.when(back, F.col("n")).otherwise(0)).alias("returns"))
    counts = per_viewer.groupBy("catalogue_id").agg(
        F.sum("views").alias("views"), F.sum("returns").alias("returns"), F.count_if(F.col("returns") > 0).alias("returning_viewers")
    )
    return counts.join(_medians(with_gaps.where(back), "catalogue_id"), "catalogue_id", "left").select(
        F.col("catalogue_id").alias("video_id"), "views", "returns", "returning_viewers", F.col("median").alias("median_gap_sec")
    )


def _by_hour(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by viewer and hour, alike for all who read them, so that they are shuffled once.

    Without the filter, joins would add a different one for each reader.
    """
    return rows.where(F.col("user_id").isNotNull() & F.col("hour").isNotNull()).repartition("user_id", "hour")


def _before(rows: DataFrame, value: Column) -> DataFrame:
    """``rows`` with ``before``: the value of the viewer's row before, by time and record.

    Rows look back within their hour.  Its first one takes the last of the
    viewer's hour before, so a very active viewer is spread over many groups.
    """
    order = ["event_ts", "log_id"]
    rows = _by_hour(rows)
    hours = rows.groupBy("user_id", "hour").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    earlier = hours.select("user_id", "hour", F.lag("_last").over(Window.partitionBy("user_id").orderBy("hour")).alias("_earlier"))
    within = F.lag(value).over(Window.partitionBy("user_id", "hour").orderBy(*order))
    return rows.withColumn("_within", within).join(earlier, ["user_id", "hour"]).withColumn(
        "before", F.coalesce("_within", "_earlier")
    ).drop("_within", "_earlier")


def _video_changes(views: DataFrame, gap_minutes: int) -> DataFrame:
    """Views that start a session or go on to another video, with their session and the view before.

    Output: log_id, user_id, session (its first moment), video, and ``came_from``
    (log_id and video), null at a session's start.
    """
    rows = views.select("log_id", "user_id", "event_ts", hour_start("event_ts").alias("hour"), F.col("catalogue_id").alias("video"))
    seen = _before(rows, F.struct("event_ts", "video"))
    starts = F.col("before").isNull() | (F.col("event_ts") - F.col("before.event_ts") > F.make_dt_interval(mins=F.lit(gap_minutes)))
    changes = store(
        seen.withColumn("start", F.when(starts, F.col("event_ts"))).where(F.col("start").isNotNull() | (F.col("video") != F.col("before.video"))).drop("before"),
        "video-changes",
    )
    # A session's start is the latest one up to the view.  It and the view before are
    # looked for within the hour first, then in earlier hours.
    changes = _by_hour(changes)
    view = F.struct("log_id", "video")
    hours = changes.groupBy("user_id", "hour").agg(F.max("start").alias("_start"), F.max_by(view, F.struct("event_ts", "log_id")).alias("_last"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    earlier = hours.select(
        "user_id", "hour",
        F.max("_start").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
        F.lag("_last").over(by_hour).alias("_earlier"),
    )
    within = Window.partitionBy("user_id", "hour").orderBy("event_ts", "log_id")
    so_far = F.max("start").over(within.rowsBetween(Window.unboundedPreceding, 0))
    linked = changes.select("*", so_far.alias("_session"), F.lag(view).over(within).alias("_within")).join(earlier, ["user_id", "hour"])
    return linked.select(
        "log_id", "user_id", F.coalesce("_session", "_carried").alias("session"), "video",
        F.when(F.col("start").isNull(), F.coalesce("_within", "_earlier")).alias("came_from"),
    )


def viewing_paths(log: DataFrame, videos: DataFrame, gap_minutes: int = 30, least_share: float = 0.0001, least_sessions: int = 2) -> DataFrame:
    """Paths from video to video that viewers often take within a session.

    Counts the cleaned log's views of catalogue videos with an ``event_ts``; a
    pause of more than ``gap_minutes`` ends a session, and neighbouring views of
    one video count as one.  Output: path (catalogue ids), sessions that hold it,
    and share, their part of all sessions with a path.

    A path can only be frequent if its beginning and its end are, so paths grow
    by one video at a time from the places where both were found.
    """
    views = catalogue_views(clean_log(log).where(F.col("event_ts").isNotNull()), videos)
    steps = store(_video_changes(views, gap_minutes).where(F.col("came_from").isNotNull()), "video-steps")
    session = ["user_id", "session"]
    total = steps.select(*session).distinct().count()
    needed = max(least_sessions, least_share * total)
    places = steps.select("log_id", F.col("came_from.log_id").alias("from_id"), *session, F.array("came_from.video", "video").alias("path"))
    found = None
    while True:
        counts = places.select("path", *session).distinct().groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
        frequent = store(counts.where(F.col("sessions") >= needed), "frequent-paths")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found.withColumn("share", F.col("sessions") / F.lit(total))
        kept = store(places.join(frequent, "path", "left_semi"), "path-places")
        # A path that ends at a view follows on the one that ends at the view before.
        first = kept.select(F.col("log_id").alias("from_id"), F.col("path").alias("_first"))
        places = kept.join(first, "from_id").select(
            "log_id", "from_id", *session, F.concat("_first", F.array(F.element_at("path", -1))).alias("path")
        )
