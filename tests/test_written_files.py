"""Files that the library writes or receives come back with every value unchanged."""

from __future__ import annotations

import math
import os

from tessera.plans import graph_jobs, ratings_jobs, recommend_jobs
from tessera.session import join_path
from tessera.sources.csv import csv_scan_exact


def test_written_ranks_equal_the_last_round(spark, sf001):
    back = {x["node"]: x["rank"] for x in graph_jobs.pagerank_ranks_roundtrip(spark, sf001).collect()}
    want = {x["node"]: x["rank"] for x in graph_jobs.pagerank_strict_trace(spark, sf001).where("iteration = 10").collect()}
    assert back.keys() == want.keys() and all(math.isclose(back[n], want[n], rel_tol=1e-9) for n in want)


def test_csv_values_stay_as_they_are(spark, scratch_dir):
    os.makedirs(scratch_dir + "/csv")
    with open(scratch_dir + "/csv/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,title\n1," a ""b"", c "\n2,\n3,""\n4,"x\r\ny"\n5,back\\slash\n')
    got = {x["id"]: x["title"] for x in csv_scan_exact(spark, scratch_dir + "/csv").collect()}
    assert got == {"1": ' a "b", c ', "2": None, "3": "", "4": "x\r\ny", "5": "back\\slash"}


def test_merging_the_same_ratings_files_again_changes_nothing(spark, sf001, scratch_dir):
    first = ratings_jobs.ratings_upsert_latest(spark, sf001, scratch_dir + "/t").collect()
    again = ratings_jobs.ratings_upsert_latest(spark, sf001, scratch_dir + "/t").collect()
    table = ratings_jobs.RatingsTable(spark, scratch_dir + "/t")
    assert sorted(first) == sorted(again) and len(table.versions()) == 1


def test_only_active_users_are_refreshed(spark, sf001, scratch_dir):
    raw = ratings_jobs.read_raw(spark, sf001)
    name = raw.where("source_file is not null").first()["source_file"]
    old = spark.createDataFrame([(-5, 1, 1.0)], "userId INT, movieId INT, rating FLOAT")
    old.write.parquet(scratch_dir + "/old")
    picks = recommend_jobs.active_user_picks_job(spark, sf001, [name], scratch_dir + "/old", join_path(scratch_dir, "new")).collect()
    users = {x["userId"] for x in picks}
    listed = {x["userId"] for x in ratings_jobs.prepared(spark, sf001).collect()}
    assert users and users < listed
    written = spark.read.parquet(scratch_dir + "/new").collect()
    assert {x["userId"] for x in written} == users | {-5} and len(written) == len(picks) + 1
    everyone = {(x["userId"], m["movieId"]): m["rating"] for x in recommend_jobs.recommend_top_n(spark, sf001).collect() for m in x["recommendations"]}
    assert all(math.isclose(everyone.get((x["userId"], x["movieId"]), x["rating"]), x["rating"], rel_tol=1e-3) for x in picks)
