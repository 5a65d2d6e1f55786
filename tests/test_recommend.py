"""Invariants of the key-hash split and the ALS models (fitted values have no exact answer)."""

from __future__ import annotations

import math
import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tessera.operators import recommend as rec
from tessera.plans.ratings_jobs import prepared


@pytest.fixture(scope="module")
def sides(spark, sf01):
    train, test = rec.split_sides(prepared(spark, sf01))
    return train.persist(), test.persist()


@pytest.fixture(scope="module")
def model(sides):
    return rec.als_fit(sides[0])


def test_split_is_disjoint_complete_and_keyed(spark, sf01):
    s = rec.train_test_split(prepared(spark, sf01))
    usable = rec.usable_for_training(prepared(spark, sf01)).count()
    assert s.count() == usable
    sides_per_pair = s.groupBy("userId", "movieId").agg(F.countDistinct("split").alias("n"))
    assert sides_per_pair.where("n > 1").count() == 0
    share = s.where("split = 'train'").count() / usable
    assert 0.75 < share < 0.85
    again = rec.train_test_split(prepared(spark, sf01).repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, s.collect()))


def test_factor_table_covers_training_ids(sides, model):
    train, _ = sides
    factors = rec.factor_table(model)
    users = {r[0] for r in train.select("userId").distinct().collect()}
    items = {r[0] for r in train.select("movieId").distinct().collect()}
    got = factors.collect()
    assert {r["id"] for r in got if r["side"] == "user"} == users
    assert {r["id"] for r in got if r["side"] == "item"} == items
    assert len(got) == len(users) + len(items)
    assert all(len(r["features"]) == 10 and all(math.isfinite(v) and v >= 0 for v in r["features"]) for r in got)


def test_predictions_are_dot_products_and_beat_the_mean(sides, model):
    train, test = sides
    preds = rec.predict_seen(model, test)
    u = model.userFactors.select(F.col("id").alias("userId"), F.col("features").alias("uf"))
    i = model.itemFactors.select(F.col("id").alias("movieId"), F.col("features").alias("vf"))
    dot = F.aggregate(F.zip_with("uf", "vf", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    checked = preds.join(u, "userId").join(i, "movieId").select((F.abs(F.col("prediction") - dot)).alias("d"))
    assert checked.agg(F.max("d")).collect()[0][0] < 1e-4
    seen = test.join(train.select("userId").distinct(), "userId").join(train.select("movieId").distinct(), "movieId")
    assert preds.count() == seen.count()
    metrics = rec.rmse_eval(preds, rec.training_mean(train)).collect()[0]
    assert metrics["rmse"] < metrics["baseline_rmse"]
    train_metrics = rec.rmse_eval(rec.predict_seen(model, train), rec.training_mean(train)).collect()[0]
    assert train_metrics["rmse"] < train_metrics["baseline_rmse"]


def test_top_n_matches_brute_force(spark, sides, model):
    train, _ = sides
    recs = rec.recommend_top_n(model, 10)
    n_items = train.select("movieId").distinct().count()
    users = [r[0] for r in train.select("userId").distinct().orderBy("userId").limit(5).collect()]
    items = model.itemFactors.collect()
    lists = {r["userId"]: r["recommendations"] for r in recs.where(F.col("userId").isin(users)).collect()}
    for row in model.userFactors.where(F.col("id").isin(users)).collect():
        scores = sorted((sum(a * b for a, b in zip(row["features"], it["features"])) for it in items), reverse=True)
        got = lists[row["id"]]
        assert len(got) == min(10, n_items)
        assert len({x["movieId"] for x in got}) == len(got)
        assert [x["rating"] for x in got] == pytest.approx(scores[: len(got)], rel=1e-4)
    assert recs.count() == train.select("userId").distinct().count()
    flat = rec.flatten_recommendations(recs)
    assert flat.count() == recs.select(F.size("recommendations")).agg(F.sum(F.col("size(recommendations)"))).collect()[0][0]


def test_cross_validation_picks_lowest(sides):
    train, _ = sides
    tuned = rec.cross_validate(train, ranks=[2, 4], reg_params=[0.05, 0.2], folds=2, max_iter=3, parallelism=2)
    rows = tuned.scores.collect()
    assert len(rows) == 4 and all(math.isfinite(r["avg_rmse"]) and r["avg_rmse"] > 0 for r in rows)
    best = min(rows, key=lambda r: (r["avg_rmse"], r["rank"], r["reg_param"]))
    assert (tuned.best_rank, tuned.best_reg_param) == (best["rank"], best["reg_param"])


def test_blocks_follow_the_ratings(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        blocks = [rec.als_estimator(spark, ratings=n).getNumUserBlocks() for n in (0, 100_000, 10**9, None)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert blocks == [1, 4, 200, 200]


def test_fits_at_once_keep_their_own_local_properties(spark, sides, monkeypatch):
    kept = []

    def evaluate(self, predictions):
        mine = str(threading.get_ident())
        spark.sparkContext.setLocalProperty("tuning.thread", mine)
        time.sleep(0.2)
        kept.append(spark.sparkContext.getLocalProperty("tuning.thread") == mine)
        return 1.0

    monkeypatch.setattr(rec.ALS, "fit", lambda self, rows, params: SimpleNamespace(transform=lambda held: held))
    monkeypatch.setattr(rec.RegressionEvaluator, "evaluate", evaluate)
    rec.cross_validate(sides[0], ranks=[2, 4], reg_params=[0.05, 0.2], folds=2, parallelism=4)
    assert kept == [True] * 8


def test_tuned_jobs_follow_their_laws(spark, sf001, monkeypatch):
    from tessera.plans import recommend_jobs as rj
    from tessera.plans.ratings_jobs import most_active_user, movie_catalog_prepare

    report = rj.recommend_train(spark, sf001)
    assert report.best_rank in rec.GRID_RANKS and report.best_reg_param in rec.GRID_REG_PARAMS
    assert report.best_max_iter == rec.MAX_ITER
    metrics = report.test_rmse.collect()[0]
    assert metrics["rmse"] < metrics["baseline_rmse"]

    recs = report.recommendations.collect()
    train, _ = rec.split_sides(prepared(spark, sf001))
    n_items = train.select("movieId").distinct().count()
    per_user: dict[int, list] = {}
    for r in recs:
        per_user.setdefault(r["userId"], []).append(r)
        assert math.isfinite(r["rating"]) and r["rating"] >= 0
    assert set(per_user) == {r[0] for r in train.select("userId").distinct().collect()}
    for rows in per_user.values():
        assert len(rows) == min(10, n_items)
        assert len({r["movieId"] for r in rows}) == len(rows)

    # The publishing jobs reuse this report instead of tuning again.
    monkeypatch.setattr(rj, "recommend_train", lambda spark, tables_dir: report)
    assert {tuple(r) for r in rj.recommend_train_job(spark, sf001).collect()} == {tuple(r) for r in recs}
    catalog = {r["movieId"]: (r["title"], r["genres"]) for r in movie_catalog_prepare(spark, sf001).collect()}
    want = {
        (r["movieId"], r["userId"], r["rating"], *catalog[r["movieId"]]) for r in recs if r["movieId"] in catalog
    }
    published = rj.recommendations_with_titles(spark, sf001).collect()
    assert {tuple(r) for r in published} == want and len(published) == len(want)
    user = most_active_user(spark, sf001)
    picks = [tuple(r) for r in rj.user_picks_report(spark, sf001).collect()]
    assert len(picks) <= 10 and set(picks) == {w for w in want if w[1] == user}
