"""Holdout properties: exact quotas, repeatability, repair and cold-start rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from halfstar.operators import splits

SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture(scope="module")
def rows(spark):
    # made-up ratings: 600 pairs over a half-star scale with a skewed user 7
    data = [(u if u % 3 else 7, m, float(1 + (u * 7 + m * 3) % 9) / 2)
            for u in range(1, 61) for m in range(1, 11)]
    return spark.createDataFrame(data, SCHEMA).dropDuplicates(["user_id", "movie_id"])


def _holdout_keys(df):
    return {(r["user_id"], r["movie_id"]) for r in df.where("is_holdout").collect()}


def test_each_stratum_holds_out_its_quota(rows):
    out = splits.stratified_split(rows, 0.1, 1)
    per = {r["stratum"]: (r["n"], r["h"]) for r in out.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_holdout").alias("h")).collect()}
    for n, h in per.values():
        assert h == math.ceil(n * 0.1 - 1e-12)
    assert out.count() == rows.count()


def test_quota_table_matches_split(rows):
    quota = {r["stratum"]: r["quota"] for r in splits.strata_table(rows, 0.1).collect()}
    out = splits.stratified_split(rows, 0.1, 1)
    got = {r["stratum"]: r["h"] for r in
           out.groupBy("stratum").agg(F.count_if("is_holdout").alias("h")).collect()}
    assert got == quota


def test_same_rows_whatever_the_partitioning(rows):
    a = _holdout_keys(splits.stratified_split(rows, 0.2, 2020))
    b = _holdout_keys(splits.stratified_split(rows.repartition(7).orderBy(F.rand(3)), 0.2, 2020))
    assert a == b
    assert a != _holdout_keys(splits.stratified_split(rows, 0.2, 2021))


def test_constant_ratings_make_one_stratum(spark):
    df = spark.createDataFrame([(u, 1, 4.0) for u in range(30)], SCHEMA)
    table = splits.strata_table(df, 0.1).collect()
    assert len(table) == 1 and table[0]["quota"] == 3
    assert table[0]["lower"] == table[0]["upper"] == 4.0


def test_breaks_are_right_closed(spark):
    df = spark.createDataFrame([(u, 1, r) for u, r in enumerate([1.0, 2.0, 3.0, 4.0, 5.0])],
                               SCHEMA)
    strata = splits.quantile_strata(df)
    assert strata.breaks == [1.0, 2.0, 3.0, 4.0, 5.0]
    got = {r["rating"]: r["s"] for r in df.select("rating", strata.column().alias("s")).collect()}
    assert got == {1.0: 0, 2.0: 0, 3.0: 1, 4.0: 2, 5.0: 3}


def test_repair_moves_unseen_and_keeps_every_row(spark):
    train = spark.createDataFrame([(1, 10, 4.0), (2, 20, 3.0)], SCHEMA)
    hold = spark.createDataFrame([(1, 20, 5.0), (3, 10, 2.0), (2, 30, 1.0)], SCHEMA)
    moved = {(r["user_id"], r["movie_id"]): r["moved"]
             for r in splits.repair_holdout(train, hold).collect()}
    assert moved == {(1, 20): False, (3, 10): True, (2, 30): True}
    kept = {(r["user_id"], r["movie_id"]) for r in splits.drop_cold_start(train, hold).collect()}
    assert kept == {(1, 20)}


def test_known_holdout_row_with_null_title_stays(spark):
    train = spark.createDataFrame([(1, 10, 4.0, "A"), (2, 20, 3.0, None)],
                                  SCHEMA + ", title string")
    hold = spark.createDataFrame([(1, 20, 5.0, None)], SCHEMA + ", title string")
    rows = splits.repair_holdout(train, hold).collect()
    assert len(rows) == 1 and rows[0]["moved"] is False


def test_sample_rows_exact_and_repeatable(rows):
    a = splits.sample_rows(rows, 50, 1)
    keys = [(r["user_id"], r["movie_id"]) for r in a.collect()]
    assert len(keys) == len(set(keys)) == 50
    b = splits.sample_rows(rows.repartition(5), 50, 1)
    assert set(keys) == {(r["user_id"], r["movie_id"]) for r in b.collect()}
    assert splits.sample_rows(rows, 10_000, 1).count() == rows.count()
