"""Dense cores and exact quantiles against brute force."""

from __future__ import annotations

import collections
import random

import numpy as np

from halfstar import jobs
from halfstar.operators.cores import dense_core
from halfstar.operators.quantiles import exact_quantiles


def brute_core(pairs: set[tuple[int, int]], least: int) -> set[tuple[int, int]]:
    while True:
        users, movies = (collections.Counter(p[i] for p in pairs) for i in (0, 1))
        kept = {(u, m) for u, m in pairs if users[u] >= least and movies[m] >= least}
        if kept == pairs:
            return kept
        pairs = kept


def test_core_equals_repeated_dropping(spark):
    rng = random.Random(3)
    pairs = {(int(rng.paretovariate(0.6)) % 90, int(rng.paretovariate(0.5)) % 70) for _ in range(1500)}
    table = spark.createDataFrame([(u, m, 3.0) for u, m in pairs], "user_id long, movie_id long, rating double")
    for least in (1, 6, 9, 80):
        found = dense_core(table, least).collect()
        expected = brute_core(pairs, least)
        assert {(r.user_id, r.movie_id) for r in found} == expected and len(found) == len(expected)
        users, movies = (collections.Counter(p[i] for p in expected) for i in (0, 1))
        assert all((r.n_user, r.n_movie) == (users[r.user_id], movies[r.movie_id]) for r in found)


def test_core_of_the_history(spark, small_dir):
    core = jobs.core_ratings(spark, small_dir)
    expected = brute_core({tuple(r) for r in jobs.current(spark, small_dir).select("user_id", "movie_id").collect()}, 20)
    assert {(r.user_id, r.movie_id) for r in core.collect()} == expected and expected


def test_quantiles_equal_a_sort(spark):
    rng = np.random.default_rng(4)
    groups = {1: rng.normal(size=3000) ** 5, 2: np.array([7.0]), 3: np.repeat([1.0, 2.0, 1e300], [5, 1, 4]),
              None: np.array([-1.0, 3.0]), 4: np.round(rng.normal(size=999), 1)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (5, None)]
    table = spark.createDataFrame(rows, "g int, v double").repartition(6)
    found = {r.g: r for r in exact_quantiles(table, "g", "v", {"low": 0.1, "mid": 0.5, "top": 1.0}).collect()}
    assert found.keys() == groups.keys() - {None}
    for g, r in found.items():
        assert np.allclose([r.low, r.mid, r.top], np.quantile(groups[g], [0.1, 0.5, 1.0]), rtol=1e-12)
