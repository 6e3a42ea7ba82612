"""Ties, control characters and unfinished fits."""

from __future__ import annotations

import random

import pytest

from halfstar.operators import approx, effects, reports
from halfstar.sources import lines

RATINGS = "user_id long, movie_id long, rating double"


def test_movies_with_equal_means_rank_by_id(spark):
    rng = random.Random(1)
    rows = []
    for movie in range(40):  # the mean is 3.7 for each, over 10 to 60 ratings
        tens = [5.0, 4.5, 4.0, 4.0, 4.0, 3.5, 3.5, 3.0, 3.0, 2.5] * rng.randint(1, 6)
        rows += [(user, movie, r) for user, r in enumerate(rng.sample(tens, len(tens)))]
    rows += [(0, 100 + i, 1.0) for i in range(7)]
    table = spark.createDataFrame(rows, RATINGS).repartition(7)
    movies = spark.createDataFrame([], "movie_id long, title string, genres string")
    for mu in (3.1, 3.512, effects.mean_of(table)):
        top = reports.top_items(effects.item_effects(table, mu, 0.0), movies).orderBy("rank").collect()
        assert [r.movie_id for r in top] == list(range(10))


def test_control_characters_are_not_trimmed_from_numbers(spark):
    texts = ["5\n::1::4::100", "5::1::4::100\r\r", "5::1\x0b::4::100", "5::1::4::100\r", " 5 ::1::4::100"]
    parsed = lines.parse_rating_lines(spark.createDataFrame(
        [(i, 1, t) for i, t in enumerate(texts)], "line_id long, batch_id int, line string"))
    assert sorted(r.line_id for r in parsed.valid.collect()) == [3, 4]


def test_distinct_counts_are_exact_when_small(spark):
    rows = spark.sql("SELECT id AS user_id, id % 50 AS movie_id, timestamp'2005-06-01' AS ts FROM range(9000)")
    found = approx.approx_distinct_per_year(rows).first()
    assert (found.year, found.n_users, found.n_movies, found.n) == (2005, 9000, 50, 9000)
