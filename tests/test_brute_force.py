"""Distributed operators against direct single-machine computations on small rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import splits

SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture(scope="module")
def rows(spark):
    # made-up ratings: 40 users, 12 movies, a heavy user 7 and a rarely rated movie 99
    rnd = random.Random(5)
    data = {}
    for u in range(1, 41):
        for m in rnd.sample(range(1, 13), 5):
            data[(u, m)] = rnd.choice([0.5 * k for k in range(1, 11)])
    for m in range(1, 13):
        data[(7, m)] = 4.5
    data[(3, 99)] = 1.0
    return spark.createDataFrame([(u, m, r) for (u, m), r in data.items()], SCHEMA)


def test_stratified_split_equals_ranking_every_stratum(spark, rows):
    for p, seed in [(0.1, 1), (0.2, 2020), (0.5, 7)]:
        strata = splits.quantile_strata(rows)
        got = splits.stratified_split(rows, p, seed, strata=strata)
        hashed = rows.select("user_id", "movie_id", strata.column().alias("s"),
                             F.xxhash64(F.lit(seed), "user_id", "movie_id").alias("h")).collect()
        by_stratum = {}
        for r in hashed:
            by_stratum.setdefault(r["s"], []).append((r["h"], r["user_id"], r["movie_id"]))
        want = set()
        for members in by_stratum.values():
            members.sort()
            quota = math.ceil(len(members) * p - 1e-12)
            want |= {(u, m) for _, u, m in members[:quota]}
        held = {(r["user_id"], r["movie_id"]) for r in got.where("is_holdout").collect()}
        assert held == want


def test_sample_rows_equals_smallest_hashes(spark, rows):
    got = {(r["user_id"], r["movie_id"]) for r in splits.sample_rows(rows, 25, 3).collect()}
    hashed = sorted((r["h"], r["user_id"], r["movie_id"]) for r in rows.select(
        "user_id", "movie_id", F.xxhash64(F.lit(3), "user_id", "movie_id").alias("h")).collect())
    assert got == {(u, m) for _, u, m in hashed[:25]}
