"""Bias models on a small hand-computed case, clamping, RMSE and the sweeps."""

from __future__ import annotations

import math

import pytest

from halfstar.functions.ratings import clamp
from halfstar.operators import effects

# Ratings as (user_id, movie_id, rating); mu = 3 on train.
TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 3.0), (3, 30, 1.0)]
TEST = [(1, 30, 2.0), (2, 20, 3.0), (3, 10, 5.0)]
SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.fixture(scope="module")
def test_rows(spark):
    return spark.createDataFrame(TEST, SCHEMA)


def _effects(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_raw_effects(train):
    model = effects.fit(train, 0.0)
    assert model.mu == 3.0
    assert _effects(model.item_effects, "movie_id", "b_i") == pytest.approx(
        {10: 1.5, 20: 0.5, 30: -2.0})
    assert _effects(model.user_effects, "user_id", "b_u") == pytest.approx(
        {1: 0.5, 2: -0.25, 3: -0.25})


def test_regularized_effects(train):
    model = effects.fit(train, 2.0)
    assert _effects(model.item_effects, "movie_id", "b_i") == pytest.approx(
        {10: 0.75, 20: 0.25, 30: -1.0})
    assert _effects(model.user_effects, "user_id", "b_u") == pytest.approx(
        {1: 0.5, 2: -0.1875, 3: -0.3125})


@pytest.mark.parametrize("lam,kwargs,expected", [
    (0.0, {"use_users": False}, 0.707107),
    (0.0, {}, 0.540062),
    (2.0, {}, 0.947859),
    (2.0, {"c": -0.3, "bounds": (0.0, 5.0)}, 0.940742),
])
def test_test_rmse(train, test_rows, lam, kwargs, expected):
    model = effects.fit(train, lam)
    got = effects.rmse_value(effects.predict(test_rows, model, **kwargs))
    assert got == pytest.approx(expected, abs=1e-6)


def test_mean_only_rmse(test_rows):
    from pyspark.sql import functions as F

    scored = test_rows.withColumn("prediction", F.lit(3.0))
    assert effects.rmse_value(scored) == pytest.approx(1.290994, abs=1e-6)


def test_unseen_id_gives_null_prediction_and_null_rmse(spark, train):
    model = effects.fit(train, 0.0)
    rows = spark.createDataFrame([(1, 10, 4.0), (9, 10, 4.0)], SCHEMA)
    scored = effects.predict(rows, model)
    preds = {r["user_id"]: r["prediction"] for r in scored.collect()}
    assert preds[9] is None and preds[1] is not None
    assert effects.rmse_value(scored) is None


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-0.2,), (0.3,), (5.4,), (None,)], "x double")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(clamp(F.col("x"), 0.0, 5.0)).collect()]
    assert got == [0.0, 0.3, 5.0, None]


def test_regularized_effect_never_larger(train):
    raw = _effects(effects.fit(train, 0.0).item_effects, "movie_id", "b_i")
    reg = _effects(effects.fit(train, 4.0).item_effects, "movie_id", "b_i")
    assert all(abs(reg[k]) <= abs(raw[k]) + 1e-12 for k in raw)


def test_model_round_trip(spark, train, test_rows, tmp_path):
    model = effects.fit(train, 2.0).with_scoring(-0.3, (0.0, 5.0))
    effects.save_model(model, str(tmp_path / "m"))
    again = effects.load_model(spark, str(tmp_path / "m"))
    a = effects.rmse_value(effects.predict(test_rows, model))
    b = effects.rmse_value(effects.predict(test_rows, again))
    assert a == b
