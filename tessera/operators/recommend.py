"""Recommendations with Spark ML's alternating least squares (ALS).

Training rows come from a key-hash split, so the same (user, movie) pair
always lands on the same side whatever the partitioning, and repeated
ratings of a pair stay together.  Model fitting, cross-validation and top-N
scoring all run inside Spark ML; only the 16 grid scores (one number per
setting) come back to the driver.
"""

from __future__ import annotations

import math
from functools import partial
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tessera.operators.rows import numbered, rows_where
from tessera.operators.top_scores import top_scores
from tessera.session import ensure_checkpoint_dir, join_path, saved

# Tuning grid: latent ranks and regularisation strengths, 10 iterations each.
GRID_RANKS = [10, 50, 100, 150]
GRID_REG_PARAMS = [0.01, 0.05, 0.1, 0.15]
MAX_ITER = 10
SPLIT_SEED = 1234
MODEL_SEED = 42
TRAIN_SHARE = 0.8
NUM_FOLDS = 5
# ALS factor lineage is cut by a checkpoint to the work folder this often, so
# a lost executor recomputes at most this many iterations.
CHECKPOINT_INTERVAL = 5


def key_hash(seed: int | str, *parts: Column) -> Column:
    """Uniform value in [0, 1): first 8 hex digits of md5('seed:part:...') over 2^32."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def usable_for_training(ratings: DataFrame) -> DataFrame:
    """Typed ratings without NULL user, movie or rating (repeats kept)."""
    keep = F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull()
    return rows_where(ratings, keep, [F.col("userId"), F.col("movieId"), F.col("rating")])


def train_test_split(ratings: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``split`` (``train``/``test``) from a hash of '<seed>:<userId>:<movieId>'."""
    h = key_hash(seed, F.col("userId"), F.col("movieId"))
    return usable_for_training(ratings).withColumn(
        "split", F.when(h < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def split_sides(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = train_test_split(ratings)
    keep = [F.col("userId"), F.col("movieId"), F.col("rating")]
    return rows_where(s, F.col("split") == "train", keep), rows_where(s, F.col("split") == "test", keep)


#: Movie blocks of a fit.  Recommending for everyone runs one task per pair of user and
#: movie blocks, so only the user blocks grow with the shuffle partitions.
ITEM_BLOCKS = 10
#: Where many fits run at once, a smaller block costs more in tasks and copied factors than it gains.
RATINGS_PER_BLOCK = 25_000


def _blocks(spark: SparkSession, ratings: int | None) -> int:
    """User blocks: one for each shuffle partition, or fewer if so few ``ratings`` are known to come."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, most if ratings is None else min(most, math.ceil(ratings / RATINGS_PER_BLOCK)))


def als_estimator(
    spark: SparkSession,
    rank: int = 10,
    max_iter: int = MAX_ITER,
    reg_param: float = 0.1,
    seed: int = MODEL_SEED,
    ratings: int | None = None,
) -> ALS:
    """Explicit, non-negative ALS on ``userId, movieId, rating``; cold-start rows dropped.

    With the number of ``ratings``, a small table is fitted in few blocks.
    """
    ensure_checkpoint_dir(spark)
    blocks = _blocks(spark, ratings)
    return ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="userId",
        itemCol="movieId",
        ratingCol="rating",
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=min(blocks, ITEM_BLOCKS),
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


def als_fit(train: DataFrame, rank: int = 10, max_iter: int = MAX_ITER, reg_param: float = 0.1, seed: int = MODEL_SEED) -> ALSModel:
    return als_estimator(train.sparkSession, rank, max_iter, reg_param, seed).fit(train)


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor matrices as one table: ``side ('user'/'item'), id, features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int"), "features")
    return users.unionByName(items)


class TuningResult(NamedTuple):
    scores: DataFrame  # rank, reg_param, avg_rmse
    best_rank: int
    best_reg_param: float
    best_rmse: float


def cross_validate(
    train: DataFrame,
    ranks: list[int] = GRID_RANKS,
    reg_params: list[float] = GRID_REG_PARAMS,
    folds: int = NUM_FOLDS,
    max_iter: int = MAX_ITER,
    seed: int = MODEL_SEED,
    parallelism: int | None = None,
) -> TuningResult:
    """K-fold cross-validated RMSE of every (rank, reg_param) pair.

    Folds come from a hash of the key, so repeated pairs share a fold and the
    assignment is reproducible.  Rows whose user or movie is missing from
    the fitting folds are dropped before scoring.  Ties on the best score go
    to the smaller rank, then the smaller reg_param.  No model is kept: fit the
    winner with :func:`als_fit` where one is needed.

    ``parallelism`` fits run at once; by default so many that their blocks
    keep all cores busy.
    """
    spark = train.sparkSession
    fold = F.floor(key_hash(seed, F.lit("fold"), F.col("userId"), F.col("movieId")) * F.lit(folds)).cast("int")
    data = saved(train.withColumn("fold", fold), "tuning-rows")
    als = als_estimator(spark, max_iter=max_iter, seed=seed, ratings=data.count())
    grid = ParamGridBuilder().addGrid(als.rank, ranks).addGrid(als.regParam, reg_params).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")

    def fit(params: dict, k: int) -> float:
        return evaluator.evaluate(als.fit(data.where(F.col("fold") != k), params).transform(data.where(F.col("fold") == k)))

    # The slowest fits go first, so that none is left to run alone.  Each has its own copy of the
    # session's local properties: Spark changes them during a query.
    order = sorted(((i, k) for i in range(len(grid)) for k in range(folds)), key=lambda ik: -grid[ik[0]][als.rank])
    fits = [inheritable_thread_target(spark)(partial(fit, grid[i], k)) for i, k in order]
    with ThreadPool(parallelism or max(4, 2 * spark.sparkContext.defaultParallelism // als.getNumUserBlocks())) as threads:
        found = dict(zip(order, threads.map(lambda run: run(), fits, chunksize=1)))
    errors = [sum(found[i, k] for k in range(folds)) for i in range(len(grid))]
    scores = [(int(pm[als.rank]), float(pm[als.regParam]), error / folds) for pm, error in zip(grid, errors)]
    best = min(scores, key=lambda s: (s[2], s[0], s[1]))
    return TuningResult(spark.createDataFrame(scores, "rank INT, reg_param DOUBLE, avg_rmse DOUBLE"), *best)


def predict_seen(model: ALSModel, test: DataFrame) -> DataFrame:
    """Predictions for test rows whose user and movie were trained: ``userId, movieId, rating, prediction``."""
    return model.transform(test.select("userId", "movieId", "rating")).select(
        "userId", "movieId", "rating", F.col("prediction").cast("float")
    )


def rmse_eval(predictions: DataFrame, train_mean: float | None) -> DataFrame:
    """``n, rmse, baseline_rmse``; the baseline predicts the training mean rating."""
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    base = F.col("rating").cast("double") - F.lit(train_mean).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def training_mean(train: DataFrame) -> float | None:
    v = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    return None if v is None else float(v)


def recommend_top_n(model: ALSModel, n: int = 10) -> DataFrame:
    """Top ``n`` movies per trained user: ``userId, recommendations ARRAY<STRUCT<movieId, rating>>``."""
    best = top_scores(model.userFactors.withColumn("wanted", F.lit(n)), model.itemFactors)
    lists = best.groupBy("userId").agg(F.sort_array(F.collect_list(F.struct("rating", "movieId")), asc=False).alias("best"))
    return lists.select("userId", F.transform("best", lambda x: F.struct(x.movieId.alias("movieId"), x.rating.alias("rating"))).alias("recommendations"))


def flatten_recommendations(recs: DataFrame) -> DataFrame:
    """One row per (user, recommended movie): ``userId, movieId, rating``."""
    return recs.select("userId", F.inline("recommendations")).select("userId", "movieId", "rating")


def with_titles(recs_flat: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendations of catalogued movies with title and genres: ``movieId, userId, rating, title, genres``."""
    return recs_flat.join(movies, "movieId").select("movieId", "userId", "rating", "title", "genres")


# --------------------------------------------------------------------------- users the model has not seen


@F.pandas_udf(ArrayType(FloatType()))
def _best_factors(products: pd.Series, targets: pd.Series) -> pd.Series:
    """The non-negative x that minimises x'Ax / 2 - b'x, for each row's A and b."""
    b = np.stack(targets)
    a = np.stack(products).reshape(len(b), b.shape[1], b.shape[1])
    x = np.zeros_like(b)
    moved = np.inf
    # One coordinate after the other takes its best value; as A is positive definite, this ends at the optimum.
    while moved > 1e-9 * (1 + x.max()):
        before = x.copy()
        for i in range(b.shape[1]):
            x[:, i] = np.maximum(0, x[:, i] + (b[:, i] - (a[:, i] * x).sum(axis=1)) / a[:, i, i])
        moved = np.abs(x - before).max()
    return pd.Series(list(x.astype("float32")))


def fold_in(model: ALSModel, ratings: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Factors of users from their own ``ratings``, with the model's movie factors as they are: ``id, features``.

    They minimise the error that the fit itself minimises for each user, with
    ``reg_param`` as in the fit.  Movies that the model lacks don't count, and
    users without others get no row.  What each user's ratings add to the
    equations is summed by Spark, so a very active user is no large group.
    """
    rank = model.rank
    f = [F.get("features", F.lit(i)).cast("double") for i in range(rank)]
    movies = model.itemFactors.withColumnRenamed("id", "movieId")
    sums = ratings.join(movies, "movieId").groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(f[i] * f[j]).alias(f"a{i}_{j}") for i in range(rank) for j in range(i, rank)),
        *(F.sum(f[i] * F.col("rating")).alias(f"b{i}") for i in range(rank)),
    )
    penalty = F.col("n") * F.lit(reg_param)
    products = [F.col(f"a{min(i, j)}_{max(i, j)}") + (penalty if i == j else 0) for i in range(rank) for j in range(rank)]
    factors = _best_factors(F.array(*products), F.array(*(F.col(f"b{i}") for i in range(rank))))
    return sums.select(F.col("userId").alias("id"), factors.alias("features"))


def model_for_new_users(model: ALSModel, ratings: DataFrame, folder: str, reg_param: float = 0.1) -> ALSModel:
    """``model`` with the users of ``ratings`` in place of its own, saved in the new ``folder``."""
    model.save(folder)
    fold_in(model, ratings, reg_param).write.mode("overwrite").parquet(join_path(folder, "userFactors"))
    return ALSModel.load(folder)


# --------------------------------------------------------------------------- lists of unseen movies


def unseen_top_n(model: ALSModel, history: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best movies for each of ``users`` that are not in the user's ``history``: ``userId, movieId, rating``.

    ``history`` holds distinct ``userId, movieId``.  A user with h movies finds
    their list among the best n + h, from which what they have is removed.
    """
    had = history.join(users.select("userId"), "userId", "left_semi")
    sizes = users.select("userId").join(had.groupBy("userId").agg(F.count(F.lit(1)).alias("h")), "userId", "left").na.fill(0)
    wanted = sizes.select(F.col("userId").alias("id"), (F.col("h") + n).cast("int").alias("wanted"))
    lists = top_scores(model.userFactors.join(wanted, "id"), model.itemFactors)
    order = Window.partitionBy("userId").orderBy(F.desc("rating"), "movieId")
    unseen = lists.join(had, ["userId", "movieId"], "left_anti").withColumn("place", F.row_number().over(order))
    return unseen.where(F.col("place") <= n).drop("place")


def ranking_eval(model: ALSModel, train: DataFrame, test: DataFrame, n: int = 10) -> DataFrame:
    """How many of the listed movies the users went on to rate: ``method, users, listed, hits, precision``.

    Judged are the users with rows in both ``train`` and ``test``.  Each gets up
    to ``n`` movies that they have no training row for: by predicted score
    ("model"), and by number of training rows, ties to the smaller id
    ("popular").  A hit is a listed movie with a test row of the user.

    The popular lists are never written out.  With all movies in order of
    popularity, a user's list ends n places on, and one more for each of their
    own movies passed on the way; a test movie is listed if it stands before that.
    """
    history = saved(train.select("userId", "movieId").distinct(), "ranking-history")
    wanted = saved(test.select("userId", "movieId").distinct().join(history, ["userId", "movieId"], "left_anti"), "ranking-wanted")
    judged = saved(test.select("userId").distinct().join(history, "userId", "left_semi"), "ranking-users")
    counts = train.groupBy("movieId").agg(F.count(F.lit(1)).alias("count"))
    places = saved(numbered(counts, [F.desc("count"), F.asc("movieId")], "place").select("movieId", "place"), "ranking-places")

    own = history.join(judged, "userId", "left_semi").join(places, "movieId")
    passed = F.col("place") < n + F.row_number().over(Window.partitionBy("userId").orderBy("place"))
    ends = own.select("userId", passed.alias("passed")).groupBy("userId").agg((n + F.count_if("passed")).alias("end"), F.count(F.lit(1)).alias("h"))
    movies = places.count()
    popular_hits = wanted.join(places, "movieId").join(ends, "userId").where(F.col("place") <= F.col("end")).agg(F.count(F.lit(1)).alias("hits"))
    popular = ends.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum(F.least(F.lit(n), movies - F.col("h"))), F.lit(0)).alias("listed")).join(popular_hits)

    lists = saved(unseen_top_n(model, history, judged, n), "ranking-lists")
    model_hits = lists.join(wanted, ["userId", "movieId"], "left_semi").agg(F.count(F.lit(1)).alias("hits"))
    learned = judged.agg(F.count(F.lit(1)).alias("users")).join(lists.agg(F.count(F.lit(1)).alias("listed"))).join(model_hits)
    both = learned.select(F.lit("model").alias("method"), "*").unionByName(popular.select(F.lit("popular").alias("method"), "*"))
    return both.withColumn("precision", F.try_divide(F.col("hits").cast("double"), F.col("listed")))
