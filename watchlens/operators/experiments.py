"""A/B experiments: assignment conflicts, per-arm summaries, Welch's t test and early stopping.

Assignments are first reduced to one row per (experiment, viewer), carrying
the viewer's arm and first assignment date; viewers assigned to both arms are
excluded.  Views are then attached by viewer with a measured join: broadcast
while that table is small, otherwise a shuffle join in which adaptive
execution splits a hot viewer's partition.  Every statistic is a declarative
aggregate (count, avg, var_samp) with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlens.functions import engagement_score, normalized_variant
from watchlens.functions.statistics import student_p_value
from watchlens.operators.joins import join_stored

ARMS = ["control", "treatment"]


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """(experiment, viewer) pairs whose assignments name more than one variant.

    Variants compare without case and surrounding white space.  Output:
    experiment_id, user_id, assignments (rows), first_assigned_ts and
    last_assigned_ts.
    """
    v = normalized_variant("variant")
    return (
        assignments.groupBy("experiment_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("assignments"),
            F.min("assigned_ts").alias("first_assigned_ts"),
            F.max("assigned_ts").alias("last_assigned_ts"),
            # A hash of the normalised name, so the aggregate keeps fixed-width
            # buffers (a hash aggregate) rather than sorting by string.
            F.min(F.xxhash64(v)).alias("_v_lo"),
            F.max(F.xxhash64(v)).alias("_v_hi"),
        )
        .where(F.col("_v_lo") != F.col("_v_hi"))
        .drop("_v_lo", "_v_hi")
    )


def clean_assignments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per (experiment, viewer) with a single arm.

    Columns: experiment_id, user_id, variant (control or treatment), from_date
    (date of the first assignment) and end_date (the experiment's last day).
    Repeated assignments are harmless; viewers naming both arms are dropped.
    """
    v = normalized_variant("variant")
    # Which arms a viewer's assignments name, as integer flags, so the
    # aggregate keeps fixed-width buffers (a hash aggregate, not a sort).
    per_user = (
        assignments.groupBy("experiment_id", "user_id")
        .agg(
            F.max((v == "control").cast("int")).alias("_control"),
            F.max((v == "treatment").cast("int")).alias("_treatment"),
            F.max((~v.isin(ARMS)).cast("int")).alias("_other"),
            F.min("assigned_ts").alias("first_ts"),
        )
        .where((F.col("_control") + F.col("_treatment") == 1) & (F.col("_other") == 0))
        .withColumn("variant", F.when(F.col("_control") == 1, F.lit("control")).otherwise(F.lit("treatment")))
    )
    # The experiment table has one row per experiment: a handful of rows.
    ends = F.broadcast(experiments.select("experiment_id", "end_date"))
    return per_user.join(ends, "experiment_id").select(
        "experiment_id",
        "user_id",
        "variant",
        F.to_date("first_ts").alias("from_date"),
        "end_date",
    )


def counted_views(log: DataFrame, arms: DataFrame) -> DataFrame:
    """Views that count for an experiment: the viewer's rows from their first
    assignment date to the experiment's end, inclusive; repeated rows count."""
    views = log.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "watch_date",
        "watch_time_sec",
        engagement_score("watch_time_sec", "skip_rate_pct").alias("engagement_score"),
    )
    joined = join_stored(views, arms, ["user_id"], how="inner")
    return joined.where(
        (F.col("watch_date") >= F.col("from_date")) & (F.col("watch_date") <= F.col("end_date"))
    )


def variant_summary(log: DataFrame, assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment and arm: users, viewers, views, avg_watch and avg_engagement.

    users are the arm's non-excluded viewers, viewers those with at least one
    counted view, views the counted rows.
    """
    arms = clean_assignments(assignments, experiments)
    per_viewer = (
        counted_views(log, arms)
        .groupBy("experiment_id", "variant", "user_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.sum("watch_time_sec").alias("sum_watch"),
            F.count("watch_time_sec").alias("n_watch"),
            F.sum("engagement_score").alias("sum_eng"),
            F.count("engagement_score").alias("n_eng"),
        )
    )
    per_arm = per_viewer.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum("views").alias("views"),
        F.try_divide(F.sum("sum_watch"), F.sum("n_watch")).alias("avg_watch"),
        F.try_divide(F.sum("sum_eng"), F.sum("n_eng")).alias("avg_engagement"),
    )
    users = arms.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("users"))
    # Both sides hold a row per experiment and arm.
    return users.join(F.broadcast(per_arm), ["experiment_id", "variant"], "left").select(
        "experiment_id",
        "variant",
        F.col("users").cast("bigint"),
        F.coalesce(F.col("viewers"), F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.col("avg_watch").cast("double"),
        F.col("avg_engagement").cast("double"),
    )


def _welch() -> tuple[Column, Column]:
    """Welch's t and its degrees of freedom from n, mean and s2 of both arms; null where undefined."""
    nc, nt = F.col("n_control"), F.col("n_treatment")
    qc = F.col("s2_control") / nc
    qt = F.col("s2_treatment") / nt
    valid = (nc >= 2) & (nt >= 2) & ~((F.col("s2_control") == 0) & (F.col("s2_treatment") == 0))
    t = (F.col("mean_treatment") - F.col("mean_control")) / F.sqrt(qc + qt)
    dof = F.pow(qc + qt, 2) / (F.pow(qc, 2) / (nc - 1) + F.pow(qt, 2) / (nt - 1))
    return tuple(F.when(F.coalesce(valid, F.lit(False)), x).cast("double") for x in (t, dof))


def welch_t_test(log: DataFrame, assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch's t test of treatment against control on per-view engagement score.

    One row per experiment: n, mean of each arm, t_stat and the
    Welch-Satterthwaite degrees of freedom dof; both null when an arm has
    fewer than two scores or both variances are 0.
    """
    arms = clean_assignments(assignments, experiments)
    scores = counted_views(log, arms).where(F.col("engagement_score").isNotNull())
    stats = scores.groupBy("experiment_id").agg(
        *[
            F.count_if(F.col("variant") == arm).alias(f"n_{arm}")
            for arm in ARMS
        ],
        *[F.avg(F.when(F.col("variant") == arm, F.col("engagement_score"))).alias(f"mean_{arm}") for arm in ARMS],
        *[F.var_samp(F.when(F.col("variant") == arm, F.col("engagement_score"))).alias(f"s2_{arm}") for arm in ARMS],
    )
    stats = experiments.select("experiment_id").join(stats, "experiment_id", "left")
    t, dof = _welch()
    return stats.select(
        "experiment_id",
        F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control"),
        F.coalesce("n_treatment", F.lit(0)).cast("bigint").alias("n_treatment"),
        F.col("mean_control").cast("double"),
        F.col("mean_treatment").cast("double"),
        t.alias("t_stat"),
        dof.alias("dof"),
    )


def early_stopping(log: DataFrame, assignments: DataFrame, experiments: DataFrame, error: float = 0.05) -> DataFrame:
    """A look at every experiment on each of its dates, and whether it may have stopped by then.

    A look takes the views counted so far and compares the arms' viewers by
    their mean engagement.  Each look may err with an equal part of ``error``, so
    all of them together find a difference that isn't there no more often than
    that.  Output: experiment_id, look_date, viewers and difference of the arms,
    p_value and may_stop.

    Views are first reduced to sums per viewer and date.  A viewer's mean holds
    until their next date with views; it is repeated for the looks between, and
    counted before anything is shuffled.
    """
    daily = counted_views(log, clean_assignments(assignments, experiments)).where(F.col("engagement_score").isNotNull()).groupBy(
        "experiment_id", "variant", "user_id", "watch_date", "end_date"
    ).agg(F.sum("engagement_score").alias("sum"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("experiment_id", "user_id").orderBy("watch_date")
    value = F.sum("sum").over(order) / F.sum("n").over(order)
    until = F.coalesce(F.date_sub(F.lead("watch_date").over(order), 1), "end_date")
    values = daily.select("experiment_id", "variant", value.alias("value"), F.sequence("watch_date", until).alias("looks"))
    looks = experiments.select("experiment_id", F.explode(F.sequence("start_date", "end_date")).alias("look_date")).distinct()
    of = lambda arm: F.when(F.col("variant") == arm, F.col("value"))
    stats = values.select("experiment_id", "variant", "value", F.explode("looks").alias("look_date")).groupBy("experiment_id", "look_date").agg(
        *[f(of(arm)).alias(f"{name}_{arm}") for arm in ARMS for name, f in (("n", F.count), ("mean", F.avg), ("s2", F.var_samp))]
    )
    t, dof = _welch()
    tested = looks.join(stats, ["experiment_id", "look_date"], "left").withColumn("p_value", student_p_value(t, dof))
    whole = Window.partitionBy("experiment_id")
    found = F.coalesce(F.col("p_value") <= F.lit(error) / F.count(F.lit(1)).over(whole), F.lit(False))
    return tested.withColumn("found", found).select(
        "experiment_id",
        "look_date",
        *[F.coalesce(f"n_{arm}", F.lit(0)).cast("bigint").alias(f"viewers_{arm}") for arm in ARMS],
        (F.col("mean_treatment") - F.col("mean_control")).alias("difference"),
        "p_value",
        F.max("found").over(whole.orderBy("look_date")).alias("may_stop"),
    )
