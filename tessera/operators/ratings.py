"""Movie ratings: lenient casts, validation, upserts, catalogue and profiles.

Raw ratings arrive as text fields ``(source_file, userId, movieId, rating,
timestamp)`` from daily CSV files.  Casting never fails a job: an unreadable
field becomes NULL, and :func:`ratings_checked` names the first check a row
fails so that quarantine and the usable rows are two views of one pass.

Counts and profiles are grouped aggregations with map-side partial
aggregation, so a very active user or a very popular movie only adds one
partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.casts import decimal_float, digit_run, lenient_int
from tessera.operators.rows import rows_where

RAW_COLUMNS = ["source_file", "userId", "movieId", "rating", "timestamp"]
# Largest epoch second whose microsecond value still fits a TIMESTAMP.
_MAX_EPOCH_SECONDS = 9_223_372_036_854
_DAY_SECONDS = 86_400
_YEAR_10000_SECONDS = 253_402_300_800


def ratings_prepare(raw: DataFrame) -> DataFrame:
    """Typed ratings, one row per raw row: ``userId INT, movieId INT, rating FLOAT``."""
    return raw.select(
        lenient_int(F.col("userId")).alias("userId"),
        lenient_int(F.col("movieId")).alias("movieId"),
        decimal_float(F.col("rating")).alias("rating"),
    )


def ratings_checked(raw: DataFrame) -> DataFrame:
    """Raw columns plus typed ones and ``reason``, the first failed check (NULL if usable).

    Checks in order: ``bad_user``, ``bad_movie``, ``bad_rating``,
    ``rating_out_of_range`` (outside 0.5..5.0) and ``bad_timestamp`` (not a
    run of digits after trimming).
    """
    user = lenient_int(F.col("userId"))
    movie = lenient_int(F.col("movieId"))
    rating = decimal_float(F.col("rating"))
    # Longer runs of digits are valid too; a TIMESTAMP then holds its greatest whole second.
    digits = digit_run(F.col("timestamp"), "string")
    latest = F.lit(_MAX_EPOCH_SECONDS)
    seconds = F.when(digits.isNotNull(), F.least(F.coalesce(digits.try_cast("bigint"), latest), latest))
    typed = raw.select(
        *RAW_COLUMNS,
        user.alias("_user"),
        movie.alias("_movie"),
        rating.alias("_rating"),
        seconds.alias("_seconds"),
    )
    reason = (
        F.when(F.col("_user").isNull(), F.lit("bad_user"))
        .when(F.col("_movie").isNull(), F.lit("bad_movie"))
        .when(F.col("_rating").isNull(), F.lit("bad_rating"))
        .when(~F.col("_rating").between(0.5, 5.0), F.lit("rating_out_of_range"))
        .when(F.col("_seconds").isNull(), F.lit("bad_timestamp"))
    )
    return typed.withColumn("reason", reason)


def ratings_quarantine(raw: DataFrame) -> DataFrame:
    """Rows failing validation, raw fields unchanged, with ``reason``."""
    return rows_where(
        ratings_checked(raw), F.col("reason").isNotNull(), [*map(F.col, RAW_COLUMNS), F.col("reason")]
    )


def usable_ratings(raw: DataFrame) -> DataFrame:
    """Rows passing every check: ``userId, movieId, rating, rated_at`` (plus ``source_file``)."""
    return rows_where(
        ratings_checked(raw),
        F.col("reason").isNull(),
        [
            F.col("source_file"),
            F.col("_user").alias("userId"),
            F.col("_movie").alias("movieId"),
            F.col("_rating").alias("rating"),
            F.timestamp_seconds(F.col("_seconds")).alias("rated_at"),
        ],
    )


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Latest rating of each (userId, movieId): greatest ``rated_at``, then greatest rating.

    The result does not depend on row order or on repeated rows, so merging
    the same file twice or in any order gives the same table.
    """
    return (
        rows.groupBy("userId", "movieId")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_m"))
        .select("userId", "movieId", F.col("_m.rating").alias("rating"), F.col("_m.rated_at").alias("rated_at"))
    )


def movie_catalog_prepare(catalog: DataFrame) -> DataFrame:
    """One row per integer movie id: ``movieId, title, genres``.

    Ids are cast like rating ids and unreadable ones dropped.  A repeated id
    keeps the greatest title, then the greatest genres (NULL lowest).
    """
    return (
        rows_where(
            catalog.select(lenient_int(F.col("movieId")).alias("movieId"), "title", "genres"),
            F.col("movieId").isNotNull(),
            [F.col("movieId"), F.col("title"), F.col("genres")],
        )
        .groupBy("movieId")
        .agg(F.max(F.struct("title", "genres")).alias("_m"))
        .select("movieId", F.col("_m.title").alias("title"), F.col("_m.genres").alias("genres"))
    )


def count_by(ratings: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key`` (NULL is its own group): ``key, count``."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def most_rated(counts: DataFrame, key: str, n: int = 20) -> DataFrame:
    """First ``n`` groups by count descending, then key ascending (NULL first).

    Output ``position, key, count``; a distributed top-k, then numbering of
    the ``n`` survivors.
    """
    order = [F.desc("count"), F.asc_nulls_first(key)]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), key, "count"
    )


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """One row: ``n_ratings, n_users, n_items, sparsity_pct, sparsity_text``.

    Each rating is read once and fanned out to a (kind, key) pair for its
    user and for its movie; one grouped count over those pairs (NULL counted
    as a value, partial counts before the shuffle) gives the distinct users,
    the distinct movies and the row total in a single pass.  A very active
    user or very popular movie adds one partial row per task.
    """
    keys = ratings.select(
        F.explode(
            F.array(
                F.struct(F.lit("u").alias("kind"), F.col("userId").alias("key")),
                F.struct(F.lit("i").alias("kind"), F.col("movieId").alias("key")),
            )
        ).alias("k")
    ).select("k.*")
    counts = keys.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("count"))
    stats = counts.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "u", F.col("count"))), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.count_if(F.col("kind") == "u").alias("n_users"),
        F.count_if(F.col("kind") == "i").alias("n_items"),
    )
    return stats.select("n_ratings", "n_users", "n_items", *_sparsity(
        F.col("n_ratings"), F.col("n_users"), F.col("n_items")
    ))


def _sparsity(n: Column, users: Column, items: Column) -> list[Column]:
    cells = users.cast("double") * items.cast("double")
    pct = F.when(cells > 0, (F.lit(1.0) - n.cast("double") / cells) * F.lit(100.0))
    return [
        pct.alias("sparsity_pct"),
        F.when(pct.isNotNull(), F.format_string("%.2f", F.round(pct, 2))).alias("sparsity_text"),
    ]


def trending_movies(usable: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC week the ``k`` movies that gained most raters over the week before.

    Input is :func:`usable_ratings` and the prepared catalogue; movies without
    an entry there are left out.  Output ``week`` (its Monday), ``position,
    movieId, title, users, rise``: ``users`` counts the movie's distinct raters
    of the week and ``rise``, at least 1, how many more they are than a week
    earlier.  Ties go to more users, then to the smaller id.  Ratings dated
    after the year 9999 are left out.
    """
    seconds = F.unix_seconds("rated_at")
    day = F.floor(seconds / _DAY_SECONDS).cast("int")
    # Day 0 was a Thursday, three days after its Monday.
    monday = F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))
    dated = rows_where(usable, seconds < _YEAR_10000_SECONDS, [monday.alias("week"), F.col("movieId"), F.col("userId")])
    weekly = dated.distinct().groupBy("week", "movieId").agg(F.count(F.lit(1)).alias("users"))
    movie = Window.partitionBy("movieId").orderBy("week")
    before = F.when(F.lag("week").over(movie) == F.date_sub("week", 7), F.lag("users").over(movie))
    rising = weekly.withColumn("rise", F.col("users") - F.coalesce(before, F.lit(0))).where(F.col("rise") > 0)
    order = Window.partitionBy("week").orderBy(F.desc("rise"), F.desc("users"), "movieId")
    listed = rising.join(movies, "movieId").withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return listed.select("week", "position", "movieId", "title", "users", "rise")


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with a catalogued movie, plus its title and genres.

    Output ``movieId, userId, rating, title, genres``.  The join is left to
    adaptive execution: a small catalogue is broadcast at run time, and a
    popular movie's ratings are split over tasks if ``movies`` was read from
    files (see :func:`tessera.session.saved`).
    """
    return ratings.join(movies, "movieId").select("movieId", "userId", "rating", "title", "genres")


def user_top_rated(ratings: DataFrame, movies: DataFrame, user: int, k: int = 10) -> DataFrame:
    """One user's ``k`` highest-rated catalogued movies: ``position, movieId, userId, rating, title, genres``."""
    mine = ratings.where((F.col("userId") == F.lit(user)) & F.col("rating").isNotNull())
    order = [F.desc("rating"), F.asc("movieId")]
    top = ratings_with_titles(mine, movies).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "movieId", "userId", "rating", "title", "genres",
    )


def approx_distinct_users_items(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct non-NULL users and movies."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("userId", rsd).alias("n_users"),
        F.approx_count_distinct("movieId", rsd).alias("n_items"),
    )


def approx_ratings_sparsity(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sparsity percentage from approximate distinct counts; NULL without rows."""

    def distinct(key: str) -> Column:
        """Unreadable ids count as one more value, as in the exact profile."""
        unreadable = F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))
        return F.approx_count_distinct(key, rsd) + unreadable

    est = ratings.agg(F.count(F.lit(1)).alias("n"), distinct("userId").alias("users"), distinct("movieId").alias("items"))
    return est.select(_sparsity(F.col("n"), F.col("users"), F.col("items"))[0])


def approx_most_rated_items(ratings: DataFrame, n: int = 20, tracked: int = 10000) -> DataFrame:
    """Top ``n`` movies by approximate count from a frequent-items sketch.

    One pass with a fixed-size sketch per task; the count error is about
    ``3.5 / tracked`` of the rows.  Output ``position, movieId, count``.
    """
    top = ratings.where(F.col("movieId").isNotNull()).agg(
        F.expr(f"approx_top_k(movieId, {int(n)}, {int(tracked)})").alias("top")
    )
    return top.select(F.posexplode("top").alias("_p", "_t")).select(
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_t.item").cast("int").alias("movieId"),
        F.col("_t.count").cast("bigint").alias("count"),
    )
