"""Ratings jobs over the ``ratings_raw`` and ``movie_catalog`` tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as r
from tessera.operators.recommend import usable_for_training
from tessera.plans import sql_text as q
from tessera.session import join_path, new_work_dir, saved
from tessera.sources import fs
from tessera.sources.tables import read_table

CATALOG_COLUMNS = ["movieId", "title", "genres"]


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings_raw", r.RAW_COLUMNS)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_catalog", CATALOG_COLUMNS)


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ratings_prepare(read_raw(spark, tables_dir))


def ratings_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings, every raw row kept."""
    return prepared(spark, tables_dir)


def ratings_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Raw rows failing validation with the first failed check; written to ``output`` if given."""
    bad = r.ratings_quarantine(read_raw(spark, tables_dir))
    if output:
        bad.write.mode("overwrite").parquet(output)
    return bad


def movie_catalog_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.movie_catalog_prepare(read_catalog(spark, tables_dir))


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.count_by(prepared(spark, tables_dir), "userId")


def ratings_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.count_by(prepared(spark, tables_dir), "movieId")


def most_rated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.most_rated(ratings_per_user(spark, tables_dir), "userId", 20)


def most_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.most_rated(ratings_per_item(spark, tables_dir), "movieId", 20)


class RatingsProfile(NamedTuple):
    profile: DataFrame
    most_active_users: DataFrame
    most_rated_items: DataFrame


def ratings_profile_report(spark: SparkSession, tables_dir: str) -> RatingsProfile:
    """Profile row plus the 20 most active users and the 20 most rated movies."""
    ratings = prepared(spark, tables_dir)
    return RatingsProfile(
        r.ratings_profile(ratings),
        r.most_rated(r.count_by(ratings, "userId"), "userId", 20),
        r.most_rated(r.count_by(ratings, "movieId"), "movieId", 20),
    )


def ratings_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct users and movies, and sparsity of the rating matrix."""
    return ratings_profile_report(spark, tables_dir).profile


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating of a catalogued movie with its title and genres."""
    movies = saved(movie_catalog_prepare(spark, tables_dir), "movies")
    return r.ratings_with_titles(prepared(spark, tables_dir), movies)


def ratings_per_item_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean rating of each movie over the rows a model would learn from: ``movieId, count, mean_rating``."""
    usable = usable_for_training(prepared(spark, tables_dir))
    return usable.groupBy("movieId").agg(F.count(F.lit(1)).alias("count"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))


def trending_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each week the ten movies whose number of raters rose most, with titles, as for a front page."""
    return r.trending_movies(r.usable_ratings(read_raw(spark, tables_dir)), movie_catalog_prepare(spark, tables_dir))


def most_active_user(spark: SparkSession, tables_dir: str) -> int | None:
    """The user id with the most raw rows (ties: smallest id)."""
    counts = ratings_per_user(spark, tables_dir).where(F.col("userId").isNotNull())
    top = counts.orderBy(F.desc("count"), F.asc("userId")).first()
    return None if top is None else int(top["userId"])


def user_top_rated(spark: SparkSession, tables_dir: str, user: int | None = None) -> DataFrame:
    """A user's ten highest-rated catalogued movies (default: the most active user)."""
    if user is None:
        user = most_active_user(spark, tables_dir)
    return r.user_top_rated(prepared(spark, tables_dir), movie_catalog_prepare(spark, tables_dir), user)


def approx_distinct_users_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_distinct_users_items(prepared(spark, tables_dir))


def approx_ratings_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_ratings_sparsity(prepared(spark, tables_dir))


def approx_most_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_most_rated_items(prepared(spark, tables_dir))


# --------------------------------------------------------------------------- file merges


class RatingsTable:
    """A versioned ratings table fed by whole source files.

    Layout under ``root``::

        v=<n>/ratings        the table after merge n
        v=<n>/merged_files   every source file merged up to n (written last)
        quarantine/v=<n>     rows of the files of merge n that failed validation

    Version n exists once ``v=<n>/merged_files`` is committed, so a merge
    that stops half-way leaves the previous version in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, n: int, part: str) -> str:
        return join_path(self.root, f"v={n:08d}", part)

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_subfolders(self.spark, self.root):
            if name.startswith("v=") and fs.is_committed(self.spark, self._version_path(int(name[2:]), "merged_files")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(self._version_path(v[-1], "ratings")) if v else None

    def merged_files(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(self._version_path(v[-1], "merged_files")) if v else None

    def merge(self, raw: DataFrame) -> DataFrame:
        """Merge the source files of ``raw`` not merged before; return the current table.

        Rows of new files are validated, invalid rows quarantined and the
        usable ones folded into the table by latest rating time.  Files
        already recorded are skipped, so a rerun is a no-op.
        """
        spark = self.spark
        v = self.versions()
        n = (v[-1] + 1) if v else 1
        old_files = self.merged_files()
        new_raw = raw if old_files is None else raw.join(old_files, "source_file", "left_anti")
        new_files = new_raw.select("source_file").distinct()
        if new_files.isEmpty():
            return self.current() if v else spark.createDataFrame(
                [], "userId INT, movieId INT, rating FLOAT, rated_at TIMESTAMP"
            )
        r.ratings_quarantine(new_raw).write.mode("overwrite").parquet(
            join_path(self.root, "quarantine", f"v={n:08d}")
        )
        rows = r.usable_ratings(new_raw).drop("source_file")
        current = self.current()
        if current is not None:
            rows = rows.unionByName(current)
        r.latest_ratings(rows).write.mode("overwrite").parquet(self._version_path(n, "ratings"))
        files = new_files if old_files is None else new_files.unionByName(old_files)
        files.write.mode("overwrite").parquet(self._version_path(n, "merged_files"))
        return spark.read.parquet(self._version_path(n, "ratings"))


def ratings_upsert_latest(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The latest usable rating of each (user, movie), after merging every file not merged before.

    The table, the quarantined rows and the names of the merged files are kept
    at ``table_root``, so a rerun there merges nothing; by default a new table
    starts in the work folder.
    """
    return RatingsTable(spark, table_root or new_work_dir(spark, "ratings")).merge(read_raw(spark, tables_dir))


# --------------------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the tables that state what the jobs above return.

PREPARED_SQL = f"""
SELECT {q.lenient_int('userId')} AS userId, {q.lenient_int('movieId')} AS movieId,
       {q.decimal_float('rating')} AS rating
FROM ratings_raw
"""

_CHECKED_SQL = f"""
SELECT *, CASE WHEN u IS NULL THEN 'bad_user' WHEN m IS NULL THEN 'bad_movie'
               WHEN r IS NULL THEN 'bad_rating' WHEN r < 0.5 OR r > 5.0 THEN 'rating_out_of_range'
               WHEN s IS NULL THEN 'bad_timestamp' END AS reason
FROM (SELECT source_file, userId, movieId, rating, timestamp,
             {q.lenient_int('userId')} AS u, {q.lenient_int('movieId')} AS m,
             {q.decimal_float('rating')} AS r, CASE WHEN regexp_full_match({q.trim('timestamp')}, '[0-9]+')
                  THEN least(coalesce({q.digit_run('timestamp')}, 9223372036854), 9223372036854) END AS s
      FROM ratings_raw)
"""

QUARANTINE_SQL = f"""
SELECT source_file, userId, movieId, rating, timestamp, reason FROM ({_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

LATEST_SQL = f"""
SELECT userId, movieId, rating, rated_at FROM (
  SELECT u AS userId, m AS movieId, r AS rating, to_timestamp(s) AS rated_at,
         row_number() OVER (PARTITION BY u, m ORDER BY s DESC, r DESC) AS rn
  FROM ({_CHECKED_SQL}) WHERE reason IS NULL)
WHERE rn = 1
"""

CATALOG_SQL = f"""
SELECT movieId, title, genres FROM (
  SELECT {q.lenient_int('movieId')} AS movieId, title, genres,
         row_number() OVER (PARTITION BY {q.lenient_int('movieId')}
                            ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
  FROM movie_catalog)
WHERE rn = 1 AND movieId IS NOT NULL
"""

PER_USER_SQL = f"SELECT userId, count(*) AS count FROM ({PREPARED_SQL}) GROUP BY userId"
PER_ITEM_SQL = f"SELECT movieId, count(*) AS count FROM ({PREPARED_SQL}) GROUP BY movieId"

ITEM_MEANS_SQL = f"""
SELECT movieId, count(*) AS count, avg(rating::DOUBLE) AS mean_rating
FROM ({PREPARED_SQL}) WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId
"""

MOST_RATED_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, userId ASC NULLS FIRST) AS INTEGER) AS position, userId, count
FROM ({PER_USER_SQL}) ORDER BY count DESC, userId ASC NULLS FIRST LIMIT 20
"""

MOST_RATED_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, movieId ASC NULLS FIRST) AS INTEGER) AS position, movieId, count
FROM ({PER_ITEM_SQL}) ORDER BY count DESC, movieId ASC NULLS FIRST LIMIT 20
"""

PROFILE_SQL = f"""
WITH p AS ({PREPARED_SQL}),
c AS (SELECT count(*) AS n_ratings,
             count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS n_users,
             count(DISTINCT movieId) + max(CASE WHEN movieId IS NULL THEN 1 ELSE 0 END) AS n_items
      FROM p)
SELECT n_ratings, n_users, n_items, s AS sparsity_pct, printf('%.2f', round(s, 2)) AS sparsity_text
FROM (SELECT *, CASE WHEN n_users * n_items > 0
                     THEN (1 - n_ratings::DOUBLE / (n_users::DOUBLE * n_items::DOUBLE)) * 100 END AS s FROM c)
"""

WITH_TITLES_SQL = f"""
SELECT p.movieId, p.userId, p.rating, c.title, c.genres
FROM ({PREPARED_SQL}) p JOIN ({CATALOG_SQL}) c ON p.movieId = c.movieId
"""

USER_TOP_RATED_SQL = f"""
WITH top_user AS (SELECT userId FROM ({PER_USER_SQL}) WHERE userId IS NOT NULL
                  ORDER BY count DESC, userId LIMIT 1),
mine AS (SELECT * FROM ({WITH_TITLES_SQL}) WHERE userId = (SELECT userId FROM top_user) AND rating IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rating DESC, movieId) AS INTEGER) AS position,
       movieId, userId, rating, title, genres
FROM mine ORDER BY rating DESC, movieId LIMIT 10
"""

TRENDING_SQL = f"""
WITH weekly AS (
  SELECT date_trunc('week', DATE '1970-01-01' + CAST(s // 86400 AS INTEGER))::DATE AS week, m AS movieId, count(DISTINCT u) AS users
  FROM ({_CHECKED_SQL}) WHERE reason IS NULL AND s < 253402300800 GROUP BY ALL),
rising AS (
  SELECT w.week, w.movieId, c.title, w.users, w.users - coalesce(b.users, 0) AS rise
  FROM weekly w JOIN ({CATALOG_SQL}) c USING (movieId) LEFT JOIN weekly b ON b.movieId = w.movieId AND b.week + 7 = w.week)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY rise DESC, users DESC, movieId) AS INTEGER) AS position,
       movieId, title, users, rise
FROM rising WHERE rise > 0 QUALIFY position <= 10
"""
