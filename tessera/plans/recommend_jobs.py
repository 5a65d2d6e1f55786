"""Recommendation jobs: split, fit, tune, evaluate and recommend from ``ratings_raw``."""

from __future__ import annotations

import sys
from typing import NamedTuple

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as r
from tessera.operators import recommend as rec
from tessera.operators.together import rated_together
from tessera.session import join_path, new_work_dir, saved
from tessera.sources.csv import csv_scan
from tessera.plans.ratings_jobs import (
    PREPARED_SQL,
    movie_catalog_prepare,
    most_active_user,
    prepared,
    read_raw,
    user_top_rated,
)

#: Deliveries whose users count as active unless files are named.
RECENT_FILES = 30


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return rec.split_sides(prepared(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.train_test_split(prepared(spark, tables_dir))


def _fit_default(spark: SparkSession, tables_dir: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    train, test = _sides(spark, tables_dir)
    train = saved(train, "training-rows")
    return rec.als_fit(train), train, test


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of the rank-10 model: ``side, id, features``."""
    model, _, _ = _fit_default(spark, tables_dir)
    return rec.factor_table(model)


def als_cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated RMSE of every grid point: ``rank, reg_param, avg_rmse``."""
    train, _ = _sides(spark, tables_dir)
    return rec.cross_validate(train).scores


def als_best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid point with the lowest cross-validated RMSE: ``rank, max_iter, reg_param, avg_rmse``."""
    train, _ = _sides(spark, tables_dir)
    t = rec.cross_validate(train)
    return spark.createDataFrame(
        [(t.best_rank, rec.MAX_ITER, t.best_reg_param, t.best_rmse)],
        "rank INT, max_iter INT, reg_param DOUBLE, avg_rmse DOUBLE",
    )


def als_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, test = _fit_default(spark, tables_dir)
    return rec.predict_seen(model, test)


def rmse_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, train, test = _fit_default(spark, tables_dir)
    return rec.rmse_eval(rec.predict_seen(model, test), rec.training_mean(train))


def recommend_ranking_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether users rate the movies that the model lists more often than simply the most rated ones."""
    model, train, test = _fit_default(spark, tables_dir)
    return rec.ranking_eval(model, train, test)


def movies_rated_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """"Also watched": the ten movies that share the most raters with each movie."""
    return rated_together(prepared(spark, tables_dir))


def recommend_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = _fit_default(spark, tables_dir)
    return rec.recommend_top_n(model, 10)


def active_user_picks_job(
    spark: SparkSession,
    tables_dir: str,
    source_files: list[str] | None = None,
    previous: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ten movies for each user who appears in the deliveries ``source_files``: ``userId, movieId, rating``.

    By default these are the RECENT_FILES last files by name.  Only the
    active users are scored.  With ``output``, the recommendations table at
    ``previous`` (if given) is written there with the active users' rows
    replaced and all others unchanged.
    """
    raw = read_raw(spark, tables_dir)
    if source_files is None:
        last = raw.select("source_file").where("source_file is not null").distinct().orderBy(F.desc("source_file")).limit(RECENT_FILES)
        source_files = [r.source_file for r in last.collect()]
    active = r.ratings_prepare(raw.where(F.col("source_file").isin(source_files))).select("userId").where("userId is not null").distinct()
    model, _, _ = _fit_default(spark, tables_dir)
    picks = rec.flatten_recommendations(model.recommendForUserSubset(active, 10))
    if output:
        kept = spark.read.parquet(previous).join(active, "userId", "left_anti") if previous else picks.limit(0)
        kept.select(picks.columns).unionByName(picks).write.mode("errorifexists").parquet(output)
    return picks


def new_user_picks_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Ten movies for each user who joined after the model was trained, from their own ratings: ``userId, movieId, rating``.

    A hash of the user id picks the fifth of the users who count as new.  The
    model of the others is saved in ``output/model`` and recommends from there,
    so later users need no new training; ``output`` is a new work folder by default.
    """
    output = output or new_work_dir(spark, "new-users")
    is_new = rec.key_hash(rec.SPLIT_SEED, F.col("userId")) >= rec.TRAIN_SHARE
    train = saved(_sides(spark, tables_dir)[0].withColumn("is_new", is_new), "training-rows")
    rec.als_fit(train.where("not is_new")).save(join_path(output, "model"))
    model = rec.model_for_new_users(ALSModel.load(join_path(output, "model")), train.where("is_new"), join_path(output, "new-users"))
    return rec.flatten_recommendations(rec.recommend_top_n(model, 10))


class TrainReport(NamedTuple):
    best_rank: int
    best_max_iter: int
    best_reg_param: float
    test_rmse: DataFrame
    recommendations: DataFrame  # userId, movieId, rating
    model: ALSModel


def recommend_train(spark: SparkSession, tables_dir: str) -> TrainReport:
    """Tune on the training rows, refit the winner, evaluate on the test rows, recommend ten per user."""
    return train_report(prepared(spark, tables_dir))


def train_report(ratings: DataFrame) -> TrainReport:
    """:func:`recommend_train` over typed ratings ``userId, movieId, rating``."""
    train, test = rec.split_sides(ratings)
    train = train.persist()
    tuned = rec.cross_validate(train)
    model = rec.als_fit(train, tuned.best_rank, reg_param=tuned.best_reg_param)
    rmse = rec.rmse_eval(rec.predict_seen(model, test), rec.training_mean(train))
    train.unpersist()
    recs = rec.flatten_recommendations(rec.recommend_top_n(model, 10))
    return TrainReport(tuned.best_rank, rec.MAX_ITER, tuned.best_reg_param, rmse, recs, model)


def recommend_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned settings with the held-out error: ``rank, max_iter, reg_param, n, rmse, baseline_rmse``."""
    report = recommend_train(spark, tables_dir)
    settings = (report.best_rank, "rank"), (report.best_max_iter, "max_iter"), (report.best_reg_param, "reg_param")
    return report.test_rmse.select(*(F.lit(v).alias(c) for v, c in settings), "n", "rmse", "baseline_rmse")


def recommend_train_job(spark: SparkSession, tables_dir: str, show: bool = False) -> DataFrame:
    """Ten recommendations per trained user from the tuned model: ``userId, movieId, rating``.

    With ``show``, prints the chosen settings, the held-out RMSE and ten
    recommendation rows.
    """
    report = recommend_train(spark, tables_dir)
    if show:
        print(f"best rank={report.best_rank} maxIter={report.best_max_iter} regParam={report.best_reg_param}")
        report.test_rmse.show()
        report.recommendations.orderBy("userId", F.desc("rating"), "movieId").show(10)
    return report.recommendations


def recommendations_with_titles(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every user's recommendations with catalogue fields; written as a table to ``output`` if given."""
    recs = recommend_train(spark, tables_dir).recommendations
    # Written first, so that the join can split a movie that very many users are recommended.
    table = rec.with_titles(recs, saved(movie_catalog_prepare(spark, tables_dir), "movies"))
    if output:
        table.write.mode("errorifexists").parquet(output)
    return table


class UserPicks(NamedTuple):
    picks: DataFrame
    top_rated: DataFrame


def user_picks(spark: SparkSession, tables_dir: str, user: int | None = None) -> UserPicks:
    """A user's recommended movies with titles, beside the movies they rated highest."""
    if user is None:
        user = most_active_user(spark, tables_dir)
    # From the published lists: scoring the user anew can round the scores otherwise.
    recs = recommend_train(spark, tables_dir).recommendations.where(F.col("userId") == user)
    picks = rec.with_titles(recs, movie_catalog_prepare(spark, tables_dir))
    return UserPicks(picks, user_top_rated(spark, tables_dir, user))


def user_picks_report(spark: SparkSession, tables_dir: str, user: int | None = None) -> DataFrame:
    """The most active user's (or ``user``'s) ten recommendations with titles and genres."""
    return user_picks(spark, tables_dir, user).picks


def recommend_from_csv(
    spark: SparkSession, ratings_csv: str, movies_csv: str, output: str | None = None, show: bool = False
) -> DataFrame:
    """Tuned recommendations with titles from CSV files of ratings and movies.

    Both files have a header; every column is read as text and cast
    leniently, exactly as the ratings table is.  Returns (and writes to
    ``output`` if given) ``movieId, userId, rating, title, genres``; with
    ``show``, prints the chosen settings and the held-out RMSE.
    """
    report = train_report(r.ratings_prepare(csv_scan(spark, ratings_csv)))
    if show:
        print(f"best rank={report.best_rank} maxIter={report.best_max_iter} regParam={report.best_reg_param}")
        report.test_rmse.show()
    table = rec.with_titles(report.recommendations, r.movie_catalog_prepare(csv_scan(spark, movies_csv)))
    if output:
        table.write.mode("errorifexists").parquet(output)
    return table


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        raise SystemExit("usage: recommend_jobs RATINGS_CSV MOVIES_CSV OUTPUT_FOLDER")
    spark = SparkSession.builder.appName("recommend").getOrCreate()
    recommend_from_csv(spark, args[0], args[1], args[2], show=True)


if __name__ == "__main__":
    main()


# --------------------------------------------------------------------------- SQL statements of the results
# DuckDB statement over the tables that states the key-hash split.

SPLIT_SQL = f"""
SELECT userId, movieId, rating,
       CASE WHEN ('0x' || substr(md5('1234:' || userId || ':' || movieId), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM ({PREPARED_SQL}) WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
"""

TOGETHER_SQL = f"""
WITH rated AS (SELECT DISTINCT userId, movieId FROM ({PREPARED_SQL}) WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL),
shared AS (SELECT a.movieId, b.movieId AS other_movieId, count(*) AS users FROM rated a JOIN rated b USING (userId) WHERE a.movieId <> b.movieId GROUP BY ALL),
listed AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY users DESC, other_movieId) AS position FROM shared)
SELECT movieId, CAST(position AS INTEGER) AS position, other_movieId, users FROM listed WHERE position <= 10
"""

#: Of the ranking evaluation the row that does not depend on the model.
POPULAR_RANKING_SQL = f"""
WITH split AS ({SPLIT_SQL}),
train AS (SELECT DISTINCT userId, movieId FROM split WHERE split = 'train'),
test AS (SELECT DISTINCT userId, movieId FROM split WHERE split = 'test'),
judged AS (SELECT DISTINCT userId FROM test WHERE userId IN (SELECT userId FROM train)),
places AS (SELECT movieId, row_number() OVER (ORDER BY count(*) DESC, movieId) AS place FROM split WHERE split = 'train' GROUP BY movieId),
unseen AS (SELECT userId, movieId, row_number() OVER (PARTITION BY userId ORDER BY place) AS n
           FROM judged CROSS JOIN places ANTI JOIN train USING (userId, movieId)),
listed AS (SELECT l.*, t.movieId IS NOT NULL AS hit FROM unseen l LEFT JOIN test t USING (userId, movieId) WHERE n <= 10)
SELECT 'popular' AS method, (SELECT count(*) FROM judged) AS users, count(*) AS listed, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit)::DOUBLE / nullif(count(*), 0) AS precision
FROM listed
"""
