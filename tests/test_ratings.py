"""Casts, validation order, upsert laws, catalogue duplicates, profile and approximate answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.casts import decimal_float, lenient_int
from tessera.operators import ratings as r
from tessera.plans import ratings_jobs
from tessera.plans.ratings_jobs import RatingsTable

RAW = "source_file STRING, userId STRING, movieId STRING, rating STRING, timestamp STRING"


def test_lenient_int_cases(spark):
    vals = ["1.5", " 7 ", "-2.9", "2016904.0", "x12", "1e2", "3000000000", "", None, "+4", "5."]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [x[0] for x in df.select(lenient_int(F.col("v"))).collect()]
    assert got == [1, 7, -2, 2016904, None, None, None, None, None, 4, 5]


def test_decimal_float_cases(spark):
    vals = ["4", " 4.5 ", "five", "6.0", "1e0", ".5", "", None, "4.0x"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [x[0] for x in df.select(decimal_float(F.col("v"))).collect()]
    assert got == [4.0, 4.5, None, 6.0, 1.0, 0.5, None, None, None]


def test_quarantine_first_failed_check(spark):
    rows = [
        ("f", "u", "1", "4.0", "10"),
        ("f", "1", None, "x", "10"),
        ("f", "1", "1", "five", "10"),
        ("f", "1", "1", "6.0", "10"),
        ("f", "1", "1", "0.0", "10"),
        ("f", "1", "1", "4.0", ""),
        ("f", "1", "1", "4.0", " 12 "),
    ]
    df = spark.createDataFrame(rows, RAW)
    got = [x["reason"] for x in r.ratings_checked(df).collect()]
    assert got == ["bad_user", "bad_movie", "bad_rating", "rating_out_of_range", "rating_out_of_range", "bad_timestamp", None]


def test_latest_rating_rules(spark):
    rows = [
        ("d1", "1", "10", "3.0", "100"),
        ("d2", "1", "10", "4.0", "200"),
        ("d9", "1", "10", "2.0", "150"),  # late file with an older time
        ("d3", "1", "20", "2.0", "300"),
        ("d3", "1", "20", "5.0", "300"),  # same time: greatest rating wins
    ]
    df = spark.createDataFrame(rows, RAW)
    got = {(x["userId"], x["movieId"]): x["rating"] for x in r.latest_ratings(r.usable_ratings(df)).collect()}
    assert got == {(1, 10): 4.0, (1, 20): 5.0}


def test_ratings_table_merge_is_idempotent_and_order_free(spark, scratch_dir):
    day1 = [("d1", "1", "10", "3.0", "100"), ("d1", "2", "10", "bad", "100")]
    day2 = [("d2", "1", "10", "4.0", "200"), ("d2", "1", "30", "1.0", "50")]
    t1 = RatingsTable(spark, scratch_dir + "/a")
    t1.merge(spark.createDataFrame(day1, RAW))
    first = t1.merge(spark.createDataFrame(day1 + day2, RAW))
    again = t1.merge(spark.createDataFrame(day1 + day2, RAW))
    t2 = RatingsTable(spark, scratch_dir + "/b")
    t2.merge(spark.createDataFrame(day2, RAW))
    other = t2.merge(spark.createDataFrame(day2 + day1, RAW))

    def rows(df):
        return sorted((x["userId"], x["movieId"], x["rating"]) for x in df.collect())

    assert rows(first) == rows(again) == rows(other) == [(1, 10, 4.0), (1, 30, 1.0)]
    assert len(t1.versions()) == 2
    q = spark.read.parquet(scratch_dir + "/a/quarantine")
    assert [x["reason"] for x in q.collect()] == ["bad_rating"]


def test_catalog_keeps_greatest_title(spark):
    cat = spark.createDataFrame(
        [(" 5", "B title", "x"), ("5", "A title", "y"), ("6", None, "z"), ("6", None, None), ("x", "t", "g")],
        "movieId STRING, title STRING, genres STRING",
    )
    got = {x["movieId"]: (x["title"], x["genres"]) for x in r.movie_catalog_prepare(cat).collect()}
    assert got == {5: ("B title", "x"), 6: (None, "z")}


def test_sparsity_counts_null_as_a_value(spark):
    base = [(1, 10, 4.0), (1, 20, 3.0), (2, 10, 5.0)]
    df = spark.createDataFrame(base, "userId INT, movieId INT, rating FLOAT")
    row = r.ratings_profile(df).collect()[0]
    assert (row["n_ratings"], row["n_users"], row["n_items"], row["sparsity_text"]) == (3, 2, 2, "25.00")
    df2 = spark.createDataFrame(base + [(None, 10, 1.0)], "userId INT, movieId INT, rating FLOAT")
    row2 = r.ratings_profile(df2).collect()[0]
    assert row2["n_users"] == 3 and row2["sparsity_text"] == "33.33"
    empty = spark.createDataFrame([], "userId INT, movieId INT, rating FLOAT")
    row3 = r.ratings_profile(empty).collect()[0]
    assert row3["n_ratings"] == 0 and row3["sparsity_pct"] is None


def test_most_rated_ties_and_nulls(spark):
    counts = spark.createDataFrame([(None, 5), (3, 5), (1, 5), (2, 9)], "userId INT, count BIGINT")
    got = [(x["position"], x["userId"]) for x in r.most_rated(counts, "userId", 3).collect()]
    assert got == [(1, 2), (2, None), (3, 1)]


def test_counts_sum_to_rows(spark, sf01):
    raw_rows = ratings_jobs.read_raw(spark, sf01).count()
    for job in (ratings_jobs.ratings_per_user, ratings_jobs.ratings_per_item):
        assert job(spark, sf01).agg(F.sum("count")).collect()[0][0] == raw_rows
    assert ratings_jobs.ratings_prepare(spark, sf01).count() == raw_rows


def test_approximate_answers_within_bounds(spark, sf01):
    exact = ratings_jobs.ratings_profile_job(spark, sf01).collect()[0]
    prepared = ratings_jobs.ratings_prepare(spark, sf01)
    nn_users = prepared.where("userId IS NOT NULL").select("userId").distinct().count()
    nn_items = prepared.where("movieId IS NOT NULL").select("movieId").distinct().count()
    approx = ratings_jobs.approx_distinct_users_items(spark, sf01).collect()[0]
    assert approx["n_ratings"] == exact["n_ratings"]
    assert abs(approx["n_users"] - nn_users) <= 0.03 * nn_users
    assert abs(approx["n_items"] - nn_items) <= 0.03 * nn_items
    sp = ratings_jobs.approx_ratings_sparsity(spark, sf01).collect()[0]["sparsity_pct"]
    assert abs(sp - exact["sparsity_pct"]) <= 0.07 * (100 - exact["sparsity_pct"])

    counts = {x["movieId"]: x["count"] for x in ratings_jobs.ratings_per_item(spark, sf01).collect() if x["movieId"] is not None}
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    top = ratings_jobs.approx_most_rated_items(spark, sf01).collect()
    assert [x["position"] for x in top] == list(range(1, len(top) + 1))
    assert len({x["movieId"] for x in top}) == len(top) == 20
    for x in top:
        assert abs(x["count"] - counts[x["movieId"]]) <= 0.001 * n
        assert counts[x["movieId"]] >= twentieth - 0.002 * n


def test_user_top_rated_defaults_to_most_active(spark, sf01):
    user = ratings_jobs.most_active_user(spark, sf01)
    rows = ratings_jobs.user_top_rated(spark, sf01).collect()
    assert rows and all(x["userId"] == user for x in rows)
    assert [x["position"] for x in rows] == list(range(1, len(rows) + 1))
    ratings = [x["rating"] for x in rows]
    assert ratings == sorted(ratings, reverse=True)


@pytest.mark.parametrize("value,expected", [("5.0", None), ("0.5", None), ("5.01", "rating_out_of_range")])
def test_rating_range_edges(spark, value, expected):
    df = spark.createDataFrame([("f", "1", "1", value, "1")], RAW)
    assert r.ratings_checked(df).collect()[0]["reason"] == expected
