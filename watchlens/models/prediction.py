"""Return and engagement prediction with pyspark.ml.

Both models learn from an earlier period and are applied to a later one, so
no feature ever sees the period being predicted:

* trained with features as of ``train_cutoff`` against what viewers did in
  the month after it;
* applied with features as of ``score_cutoff`` to predict the month after
  that.

Fitting and scoring are distributed pyspark.ml pipelines (assembler, scaler,
learner) over one row per viewer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.functions import engagement_score
from watchlens.models.features import FEATURES, active_between, history_features
from watchlens.session import new_work_path, store


def _month_after(d: dt.date) -> dt.date:
    return (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _features(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """The features, one stored row per viewer: fitting and scoring reread them instead of the log."""
    return store(history_features(log, cutoff).na.fill(0.0, subset=FEATURES), "viewer-features")


def _assembler() -> list:
    return [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def _without_summary(model: PipelineModel, df: DataFrame) -> PipelineModel:
    """The fitted ``model`` saved and loaded again, which leaves out its training summary.

    A logistic model's summary holds the session, which cannot be sent to tasks
    once the session has observed a metric.
    """
    path = new_work_path(df.sparkSession, "return-model")
    model.write().save(path)
    return PipelineModel.load(path)


def return_probability(
    log: DataFrame,
    score_cutoff: str | dt.date = "2024-03-01",
    train_cutoff: str | dt.date = "2024-02-01",
) -> DataFrame:
    """P(viewer watches again in the month from ``score_cutoff``) for the month's active viewers.

    Scored: viewers with a row in the month before ``score_cutoff``.  The
    logistic model is fitted on viewers active in the month before
    ``train_cutoff``, labelled by whether they came back in the month after
    it.  Output: user_id, p_return.
    """
    score_cutoff, train_cutoff = _as_date(score_cutoff), _as_date(train_cutoff)
    train_start = (train_cutoff - dt.timedelta(days=1)).replace(day=1)
    train_users = active_between(log, train_start, train_cutoff)
    came_back = active_between(log, train_cutoff, _month_after(train_cutoff)).withColumn("label", F.lit(1.0))
    train = (
        _features(log, train_cutoff)
        .join(train_users, "user_id", "left_semi")
        .join(came_back, "user_id", "left")
        .na.fill(0.0, subset=["label"])
    )
    model = Pipeline(stages=[*_assembler(), LogisticRegression(regParam=0.01, maxIter=50)]).fit(store(train, "training"))

    score_start = (score_cutoff - dt.timedelta(days=1)).replace(day=1)
    scored_users = active_between(log, score_start, score_cutoff)
    scored = _features(log, score_cutoff).join(scored_users, "user_id", "left_semi")
    return _without_summary(model, scored).transform(scored).select(
        "user_id", vector_to_array("probability")[1].alias("p_return")
    )


def _next_month_engagement(log: DataFrame, start: dt.date) -> DataFrame:
    eng = engagement_score("watch_time_sec", "skip_rate_pct")
    end = _month_after(start)
    return (
        log.where(
            F.col("user_id").isNotNull()
            & (F.col("watch_date") >= F.lit(start))
            & (F.col("watch_date") < F.lit(end))
            & eng.isNotNull()
        )
        .groupBy("user_id")
        .agg(F.avg(eng).alias("label"))
    )


def _with_engagement_history(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Viewers with a non-null engagement score before ``cutoff``."""
    eng = engagement_score("watch_time_sec", "skip_rate_pct")
    return (
        log.where(F.col("user_id").isNotNull() & (F.col("watch_date") < F.lit(cutoff)) & eng.isNotNull())
        .select("user_id")
        .distinct()
    )


def predicted_engagement(
    log: DataFrame,
    score_cutoff: str | dt.date = "2024-03-01",
    train_cutoff: str | dt.date = "2024-02-01",
) -> DataFrame:
    """Predicted mean engagement score of each viewer in the month from ``score_cutoff``.

    Scored: viewers with an engagement score both before ``score_cutoff`` and
    in that month.  A linear model with Huber loss (squared near the fit,
    absolute far from it, so a month with an absurd watch time does not drag
    the fit) is fitted on the previous month.  Output: user_id,
    predicted_engagement.
    """
    score_cutoff, train_cutoff = _as_date(score_cutoff), _as_date(train_cutoff)
    train = (
        _features(log, train_cutoff)
        .join(_with_engagement_history(log, train_cutoff), "user_id", "left_semi")
        .join(_next_month_engagement(log, train_cutoff), "user_id")
    )
    huber = LinearRegression(loss="huber", maxIter=100, regParam=0.0)
    model = Pipeline(stages=[*_assembler(), huber]).fit(store(train, "training"))

    targets = _next_month_engagement(log, score_cutoff).select("user_id")
    scored = (
        _features(log, score_cutoff)
        .join(_with_engagement_history(log, score_cutoff), "user_id", "left_semi")
        .join(targets, "user_id", "left_semi")
    )
    return model.transform(scored).select("user_id", F.col("prediction").alias("predicted_engagement"))
