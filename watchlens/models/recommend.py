"""Video recommendations from similar viewers' behaviour (implicit-feedback ALS).

Views per (viewer, video) are the implicit feedback; alternating least
squares learns viewer and video factors so that viewers who watch alike get
alike factors, and a viewer's score for a video is the dot product.  Fitting
and scoring are distributed in pyspark.ml; ids are mapped to the dense
integers ALS needs by numbering the distinct ids in a distributed sort.

The top-k unwatched videos are exact.  Blocks of viewers meet blocks of videos,
and only each viewer's best unwatched ones leave a block.  Within a block, videos
with long factors come first, and a viewer is done as soon as no shorter one can
reach their k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.operators.joins import join_stored
from watchlens.operators.ranking import with_position

USER_BLOCK = 8192
VIDEO_BLOCK = 65_536
# Viewers and videos whose scores are held at once.
SCORED_USERS, SCORED_VIDEOS = 1024, 4096


def _numbered(ids: DataFrame, key: str, name: str) -> DataFrame:
    """Each distinct ``key`` with a dense integer ``name`` from 1."""
    return with_position(ids.select(key).distinct(), [F.col(key).asc()], name).select(
        key, F.col(name).cast("int").alias(name)
    )


def best_unwatched(users: np.ndarray, videos: np.ndarray, ids: np.ndarray, watched: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each user's ``k`` best scores and the ids of those videos, in no fixed order.

    ``watched`` holds pairs of a user's position and a video id, which are left
    out.  Of equal scores, smaller ids are kept.  Missing places score -inf.
    """
    length = np.linalg.norm(videos, axis=1)
    order = np.argsort(-length, kind="stable")
    videos, ids, length = videos[order], ids[order], length[order]
    by_id = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids[by_id], watched[1]), len(ids) - 1)
    here = ids[by_id[at]] == watched[1]
    who, place = watched[0][here], by_id[at[here]]
    by_user = np.argsort(who, kind="stable")
    who, place = who[by_user], place[by_user]
    scores = np.full((len(users), k), -np.inf, np.float32)
    best = np.zeros((len(users), k), np.int64)
    for a in range(0, len(users), SCORED_USERS):
        part = slice(a, min(a + SCORED_USERS, len(users)))
        own = slice(*np.searchsorted(who, [part.start, part.stop]))
        reach = np.linalg.norm(users[part], axis=1) * 1.0001
        for b in range(0, len(videos), SCORED_VIDEOS):
            # Rounding aside, a score is at most the product of both lengths.
            open_ = a + np.flatnonzero(reach * length[b] + 1e-6 >= scores[part].min(1))
            if not len(open_):
                break
            new = users[open_] @ videos[b:b + SCORED_VIDEOS].T
            row = np.full(part.stop - a, -1)
            row[open_ - a] = np.arange(len(open_))
            seen = (place[own] >= b) & (place[own] < b + SCORED_VIDEOS) & (row[who[own] - a] >= 0)
            new[row[who[own][seen] - a], place[own][seen] - b] = -np.inf
            every = np.hstack([scores[open_], new])
            least = np.partition(every, every.shape[1] - k, axis=1)[:, -k]
            r, c = np.nonzero((every >= least[:, None]) & (every > -np.inf))
            found = np.where(c < k, best[open_][r, np.minimum(c, k - 1)], ids[np.maximum(c - k, 0) + b])
            value = every[r, c]
            sort = np.lexsort((found, -value, r))
            r, found, value = r[sort], found[sort], value[sort]
            rank = np.arange(len(r)) - np.searchsorted(r, r)
            kept = rank < k
            scores[open_], best[open_] = -np.inf, 0
            scores[open_[r[kept]], rank[kept]], best[open_[r[kept]], rank[kept]] = value[kept], found[kept]
    return scores, best


def _best_of_blocks(users: DataFrame, videos: DataFrame, k: int) -> DataFrame:
    """``u``, ``i`` and ``score`` of each viewer's ``k`` best unwatched videos in each block of videos.

    ``users`` has ``id``, ``features`` and the watched videos ``own``; ``videos`` has ``id`` and ``features``.
    Ids count from 1.
    """
    user_block, video_block = (F.floor(F.col("id") / size).cast("int") for size in (USER_BLOCK, VIDEO_BLOCK))
    last = lambda df, block: df.agg(F.max(block)).first()[0] or 0
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n)))
    left = users.select("*", user_block.alias("ub"), to_all(last(videos, video_block)).alias("vb"))
    right = videos.select("*", to_all(last(users, user_block)).alias("ub"), video_block.alias("vb"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("features").combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def best(viewers: pa.Table, others: pa.Table) -> pa.Table:
        if not len(viewers) or not len(others):
            return pa.table({"u": pa.array([], pa.int32()), "i": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})
        own = viewers.column("own").combine_chunks()
        who = np.repeat(np.arange(len(viewers)), own.value_lengths().to_numpy())
        scores, found = best_unwatched(
            matrix(viewers), matrix(others), others.column("id").to_numpy().astype(np.int64), (who, own.flatten().to_numpy()), k
        )
        row, place = np.nonzero(scores > -np.inf)
        return pa.table({
            "u": viewers.column("id").to_numpy()[row].astype(np.int32), "i": found[row, place].astype(np.int32), "score": scores[row, place]
        })

    return left.groupBy("ub", "vb").cogroup(right.groupBy("ub", "vb")).applyInArrow(best, "u int, i int, score float")


def recommend_videos(
    log: DataFrame,
    k: int = 10,
    light_limit: int = 50,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.05,
    alpha: float = 10.0,
    seed: int = 7,
) -> DataFrame:
    """Per viewer, the ``k`` best-scored videos they have not watched.

    Output: user_id, video_id, rank (1 = best) and score.  Viewers and videos
    come from the log's rows with both ids present.  ``light_limit`` has no effect any
    more: viewers of few and of many videos are scored alike.
    """
    pairs = (
        log.where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull())
        .groupBy("user_id", "video_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    users = _numbered(pairs, "user_id", "u")
    items = _numbered(pairs, "video_id", "i")
    with_u = join_stored(pairs, users, ["user_id"], how="inner")
    ratings = join_stored(with_u, items, ["video_id"], how="inner")
    ratings = ratings.select("u", "i", "user_id", "video_id", F.log1p("views").alias("rating"))

    als = ALS(
        userCol="u",
        itemCol="i",
        ratingCol="rating",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(ratings)

    watched = ratings.groupBy(F.col("u").alias("id")).agg(F.collect_list("i").alias("own"))
    unseen = _best_of_blocks(model.userFactors.join(watched, "id"), model.itemFactors, k)
    w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("i").asc())
    top = unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    named_u = join_stored(top, users, ["u"], how="inner")
    named = join_stored(named_u, items, ["i"], how="inner")
    return named.select("user_id", "video_id", "rank", F.col("score").cast("double"))
