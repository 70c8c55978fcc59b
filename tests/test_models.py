"""Models meet their acceptance tests; sketches stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from watchlens import queries
from watchlens.functions import engagement_score
from watchlens.sources.tables import read_view_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _march(log):
    return (F.col("watch_date") >= "2024-03-01") & (F.col("watch_date") < "2024-04-01")


def test_return_prediction_auc(spark, base):
    log = read_view_log(spark, base)
    scored = queries.retention_prediction(spark, base)
    feb = log.where((F.col("watch_date") >= "2024-02-01") & (F.col("watch_date") < "2024-03-01"))
    expected_users = feb.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    assert scored.count() == expected_users.count() == scored.select("user_id").distinct().count()
    back = log.where(_march(log)).select("user_id").distinct().withColumn("label", F.lit(1.0))
    labelled = scored.join(back, "user_id", "left").na.fill(0.0, ["label"])
    assert labelled.where((F.col("p_return") < 0) | (F.col("p_return") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_return_prediction_after_an_observation(spark, tiny_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    assert queries.retention_prediction(spark, tiny_dir).where("p_return BETWEEN 0 AND 1").count() > 0


def test_engagement_prediction_beats_the_constant(spark, base):
    log = read_view_log(spark, base)
    eng = engagement_score()
    got = queries.engagement_prediction(spark, base)
    target = (
        log.where(_march(log) & eng.isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.avg(eng).alias("y"))
    )
    history = log.where((F.col("watch_date") < "2024-03-01") & eng.isNotNull() & F.col("user_id").isNotNull())
    scored = target.join(history.select("user_id").distinct(), "user_id", "left_semi")
    assert got.count() == scored.count()
    constant = history.agg(F.avg(eng)).first()[0]
    joined = got.join(scored, "user_id")
    mae, base_mae = joined.agg(
        F.avg(F.abs(F.col("predicted_engagement") - F.col("y"))), F.avg(F.abs(F.lit(constant) - F.col("y")))
    ).first()
    assert mae <= base_mae


def test_recommendations_are_unwatched_and_ranked(spark, tiny_dir):
    log = read_view_log(spark, tiny_dir)
    recs = queries.video_recommendations(spark, tiny_dir)
    watched = log.select("user_id", "video_id").distinct()
    assert recs.join(watched, ["user_id", "video_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert per_user.where("n != top OR n > 10").count() == 0
    viewers = log.where("user_id IS NOT NULL AND video_id IS NOT NULL").select("user_id").distinct().count()
    assert per_user.count() == viewers


def test_viewer_segments_cover_every_viewer(spark, tiny_dir):
    segs = queries.viewer_clusters(spark, tiny_dir)
    log = read_view_log(spark, tiny_dir)
    assert segs.count() == log.where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert {r["segment"] for r in segs.select("segment").distinct().collect()} <= set(range(5))


def test_distinct_count_sketches_within_five_percent(spark, base):
    log = read_view_log(spark, base)
    for name, key in [("approx_distinct_viewers_per_video", "video_id"), ("approx_daily_distinct_viewers", "watch_date")]:
        est = getattr(queries, name)(spark, base)
        exact = log.groupBy(key).agg(F.count_distinct("user_id").alias("exact"))
        a, b = est.alias("a"), exact.alias("b")
        joined = a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
        assert joined.where(F.col("viewers").isNull() | F.col("exact").isNull()).count() == 0
        bad = joined.where(F.abs(F.col("viewers") - F.col("exact")) > 0.05 * F.col("exact"))
        assert bad.count() == 0


def test_median_sketch_rank_error_within_one_percent(spark, base):
    log = read_view_log(spark, base)
    est = queries.approx_watch_median_per_video(spark, base).alias("m")
    rows = log.alias("l").join(est, F.col("l.video_id").eqNullSafe(F.col("m.video_id")))
    ranks = rows.where(F.col("watch_time_sec").isNotNull()).groupBy(F.col("m.video_id")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("watch_time_sec") <= F.col("approx_median")).alias("le"),
        F.count_if(F.col("watch_time_sec") >= F.col("approx_median")).alias("ge"),
    )
    slack = F.col("n") / 2 - 0.01 * F.col("n")
    assert ranks.where((F.col("le") < slack) | (F.col("ge") < slack)).count() == 0
    assert est.count() == log.select("video_id").distinct().count()


def test_recommendation_top_k_is_exact_for_light_and_heavy_viewers(spark, tiny_dir):
    from watchlens.models.recommend import recommend_videos

    log = read_view_log(spark, tiny_dir)
    # Every viewer scored against all videos, against the bounded candidate lists.
    everyone_heavy = recommend_videos(log, k=5, light_limit=0).collect()
    bounded = recommend_videos(log, k=5, light_limit=50).collect()

    def table(rows):
        return sorted((r["user_id"], r["rank"], r["video_id"], round(r["score"], 5)) for r in rows)

    assert table(everyone_heavy) == table(bounded)


def test_best_unwatched_equals_scoring_everything(monkeypatch):
    from watchlens.models import recommend

    monkeypatch.setattr(recommend, "SCORED_USERS", 7)
    monkeypatch.setattr(recommend, "SCORED_VIDEOS", 16)
    random = np.random.default_rng(3)
    # Made-up factors of small whole numbers, so that many scores are equal.
    users, videos = (random.integers(-2, 3, (n, 4)).astype(np.float32) for n in (30, 90))
    ids = np.arange(1, 91)
    watched = random.random((30, 90)) < 0.3
    watched[0] = True
    watched[1, 2:] = True
    scores, found = recommend.best_unwatched(users, videos, ids, (np.nonzero(watched)[0], ids[np.nonzero(watched)[1]]), 5)
    for u in range(30):
        expected = sorted((-float(users[u] @ videos[i]), int(ids[i])) for i in np.flatnonzero(~watched[u]))[:5]
        assert sorted((-float(x), int(i)) for x, i in zip(scores[u], found[u]) if x > -np.inf) == expected
