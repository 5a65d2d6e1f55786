"""Factors found from a user's ratings alone are those that the fit itself would give."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import recommend as rec
from tessera.plans import recommend_jobs


def test_fold_in_repeats_the_last_step_of_the_fit(spark, sf01):
    # A fit ends by solving for its users with the movie factors that it returns.
    model, train, _ = recommend_jobs._fit_default(spark, sf01)
    trained = {r.id: r.features for r in model.userFactors.collect()}
    found = {r.id: r.features for r in rec.fold_in(model, train).collect()}
    assert found.keys() == trained.keys()
    for user, factors in trained.items():
        assert np.allclose(found[user], factors, atol=2e-3), user


def test_new_users_do_not_affect_each_other(spark, sf01, scratch_dir):
    model, train, _ = recommend_jobs._fit_default(spark, sf01)
    users = [r.userId for r in train.select("userId").distinct().orderBy("userId").limit(2).collect()]
    both = rec.fold_in(model, train.where(train.userId.isin(users)))
    alone = rec.fold_in(model, train.where(train.userId == users[0])).first()
    assert {r.id: r.features for r in both.collect()}[alone.id] == pytest.approx(alone.features, abs=1e-5)
    unknown = spark.createDataFrame([(1, -5, 4.0)], "userId INT, movieId INT, rating FLOAT")
    assert rec.fold_in(model, unknown).count() == 0


def test_job_lists_ten_movies_and_beats_the_mean(spark, sf01, scratch_dir):
    picks = recommend_jobs.new_user_picks_job(spark, sf01, scratch_dir)
    rows = picks.collect()
    users = {r.userId for r in rows}
    assert users and len(rows) == 10 * len(users) == len({(r.userId, r.movieId) for r in rows})
    assert all(0 <= r.rating < 100 for r in rows)
    train, test = recommend_jobs._sides(spark, sf01)
    model = rec.ALSModel.load(f"{scratch_dir}/new-users")
    error = rec.rmse_eval(rec.predict_seen(model, test), rec.training_mean(train)).first()
    assert error.n > 0 and error.rmse < error.baseline_rmse
