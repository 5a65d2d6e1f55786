"""Runs that stop and go on, inputs at the edge of their types, and places of phrases."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from tessera.operators import graph as g
from tessera.operators import ratings as r
from tessera.plans import graph_jobs
from tessera.streaming import jobs


def hub_edges(spark):
    edges = [("hub", f"p{k}") for k in range(120)] + [(f"p{k}", "hub") for k in range(120)] + [(f"p{k}", f"p{k // 2}") for k in range(120)]
    return spark.createDataFrame(edges, "src STRING, dst STRING")


@pytest.mark.parametrize("later", [2, 32])
def test_resuming_with_other_bucket_counts_equals_a_straight_run(spark, scratch_dir, later):
    edges = hub_edges(spark)
    straight = g.pagerank(spark, edges, 4, num_buckets=8)
    state = g.pagerank(spark, edges, 2, state_dir=f"{scratch_dir}/run", num_buckets=8)
    g.pagerank(spark, edges, 4, state_dir=state, num_buckets=later)
    want, got = ({x.node: x.rank for x in g.ranks_after(spark, s, 4).collect()} for s in (straight, state))
    assert got == pytest.approx(want, rel=1e-9)


def test_a_run_over_other_edges_or_factors_is_refused(spark, scratch_dir):
    edges = hub_edges(spark)
    state = g.pagerank(spark, edges, 1, state_dir=f"{scratch_dir}/run")
    with pytest.raises(ValueError, match="other edges"):
        g.pagerank(spark, edges.where("src != 'p7'"), 2, state_dir=state)
    with pytest.raises(ValueError, match="damping"):
        g.pagerank(spark, edges, 2, state_dir=state, damping=0.5)


def test_an_existing_output_is_noticed_before_ranking(spark, scratch_dir):
    lines = spark.createDataFrame([("f", 1, "short")], "file_name STRING, line_no INT, line STRING")
    with pytest.raises(PySparkException, match="exists"):
        graph_jobs.pagerank_strict(spark, lines, 1, output=scratch_dir)


def test_a_restarted_time_stream_keeps_its_run_time(spark, sf001, scratch_dir):
    current = "path = '/api/currenttime' AND status = 200"
    first = jobs.run_time_api_stream(spark, sf001, scratch_dir)
    kept = spark.read.parquet(os.path.join(scratch_dir, "as_of")).collect()
    again = jobs.run_time_api_stream(spark, sf001, scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "as_of")).collect() == kept
    assert again.where(current).count() == first.where(current).count()


def test_long_times_are_valid(spark):
    rows = [("f", "1", str(k), "4.0", t) for k, t in enumerate(["1638580177", "9999999999999", "1" * 25, "", "12x"])]
    raw = spark.createDataFrame(rows, "source_file STRING, userId STRING, movieId STRING, rating STRING, timestamp STRING")
    assert {x.movieId for x in r.ratings_quarantine(raw).collect()} == {"3", "4"}
    assert r.usable_ratings(raw).where("rated_at is not null").count() == 3


def test_profiles_without_rows_and_with_unreadable_ids(spark):
    schema = "userId INT, movieId INT, rating FLOAT"
    assert r.ratings_profile(spark.createDataFrame([], schema)).first().sparsity_text is None
    some = spark.createDataFrame([(1, 10, 4.0), (2, 20, 3.0), (None, 10, 1.0), (2, None, 1.0)], schema)
    assert r.approx_ratings_sparsity(some).first()[0] == pytest.approx(r.ratings_profile(some).first().sparsity_pct)
