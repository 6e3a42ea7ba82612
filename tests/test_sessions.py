"""Rating sessions dealt to as many tasks as the ratings need."""

from __future__ import annotations

from pyspark.sql import functions as F

from halfstar.operators import audience


def test_large_histories_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audience, "TASK_RATINGS", 20)
    rows = [(user, movie, 4.0, 86_400 * 9 - 3600 + 1800 * movie) for user in range(40) for movie in (0, 1, 2, 3, 9)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, s long").withColumn(
        "ts", F.timestamp_seconds("s"))
    found = audience.rating_sessions(ratings)
    assert sorted((r.user_id, r.n_ratings, r.duration_seconds) for r in found.collect()) == sorted(
        x for user in range(40) for x in ((user, 4, 5400.0), (user, 1, 0.0)))
    assert found.rdd.getNumPartitions() == 200 // 20 + 1
