"""Viewer segments by behaviour: k-means over per-viewer profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.operators.aggregates import user_profile
from watchlens.session import store

PROFILE = ["views", "avg_watch", "avg_skip", "avg_engagement", "avg_replay"]
SHAPED = ["f_views", "f_watch", "f_skip", "f_engagement", "f_replay"]


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def viewer_segments(en: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign every non-null viewer of an enriched log to one of ``k`` behaviour segments.

    The profile is the standard metrics per viewer: views and mean watch,
    skip, engagement and replay.  Heavy-tailed measures are log-scaled with
    their sign kept, all are standardised, and k-means (k-means|| start) groups
    them.  Output: user_id, segment and the profile columns.
    """
    profile = store(user_profile(en.where(F.col("user_id").isNotNull())), "viewer-profile")
    shaped = profile.select(
        "*",
        F.log1p("views").alias("f_views"),
        _signed_log(F.col("avg_watch")).alias("f_watch"),
        F.col("avg_skip").cast("double").alias("f_skip"),
        _signed_log(F.col("avg_engagement")).alias("f_engagement"),
        _signed_log(F.col("avg_replay")).alias("f_replay"),
    ).na.fill(0.0, subset=SHAPED)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SHAPED, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, predictionCol="segment"),
        ]
    )
    model = pipeline.fit(shaped)
    return model.transform(shaped).select("user_id", F.col("segment").cast("int"), *PROFILE)
