"""Laws of the whole-study jobs, the approximate summaries and the learned models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from halfstar import jobs, session
from halfstar.operators import effects, splits


def _steps(df):
    return {r["step"]: r["rmse"] for r in df.collect()}


def test_model_comparison_laws(spark, small_dir):
    r = _steps(jobs.model_comparison(spark, small_dir))
    assert sorted(r) == list(range(1, 9))
    assert r[5] <= r[4] + 1e-12 and r[7] <= r[6] + 1e-12 and r[6] <= r[5] + 1e-12


def test_temporal_comparison_matches_the_single_jobs(spark, tiny_dir):
    r = _steps(jobs.temporal_model_comparison(spark, tiny_dir))
    assert r[7] <= r[6] + 1e-12 <= r[5] + 2e-12 <= r[4] + 3e-12
    best = jobs.best_lambda(spark, tiny_dir).first()
    assert r[5] == pytest.approx(best["rmse"], rel=1e-12)
    inter = jobs.best_interaction(spark, tiny_dir).first()
    assert r[7] == pytest.approx(inter["rmse"], rel=1e-12)
    known = {x["scope"]: x["rmse"] for x in jobs.rmse(spark, tiny_dir).collect()}
    assert r[3] == pytest.approx(known["known"], rel=1e-12)


def test_validation_holdout_laws(spark, tiny_dir):
    out = jobs.validation_holdout(spark, tiny_dir)
    v = jobs.current(spark, tiny_dir)
    assert out.count() == v.count()
    dev = out.where("split = 'dev'")
    val = out.where("split = 'validation'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    quotas = jobs.rating_strata(spark, tiny_dir).agg(F.sum("quota")).first()[0]
    assert val.count() <= quotas


def test_train_test_holdout_laws(spark, tiny_dir):
    out = jobs.train_test_holdout(spark, tiny_dir)
    train = out.where("split = 'train'")
    test = out.where("split = 'test'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    dev = jobs.validation_holdout(spark, tiny_dir).where("split = 'dev'")
    assert out.count() == dev.count()


def test_learned_predictor_not_worse_than_baseline(spark, tiny_dir):
    got = jobs.learned_rating_predictor(spark, tiny_dir)
    ref = jobs.predict_interaction(spark, tiny_dir)
    assert got.count() == ref.count()
    assert got.where("prediction < 0 or prediction > 5").count() == 0
    assert effects.rmse_value(got) <= effects.rmse_value(ref) + 1e-12


def test_approx_summaries_are_within_bounds(spark, tiny_dir):
    exact = {r["year"]: r for r in jobs.ratings_per_year(spark, tiny_dir).collect()}
    for r in jobs.approx_distinct_counts(spark, tiny_dir).collect():
        e = exact[r["year"]]
        assert r["n"] == e["n"]
        assert abs(r["n_users"] - e["n_users"]) <= max(0.02 * e["n_users"], 0)
        assert abs(r["n_movies"] - e["n_movies"]) <= max(0.02 * e["n_movies"], 0)
    v = jobs.current(spark, tiny_dir)
    total = v.count()
    counts = {r["movie_id"]: r["n"] for r in v.groupBy("movie_id").count()
              .withColumnRenamed("count", "n").collect()}
    top = {r["movie_id"]: r["est_n"] for r in jobs.approx_top_movies(spark, tiny_dir).collect()}
    for m, n in counts.items():
        if n >= 0.01 * total:
            assert m in top
    for m, est in top.items():
        assert counts[m] >= 0.005 * total and abs(est - counts[m]) <= 0.001 * total


def test_approx_quantiles_are_ratings_near_their_rank(spark, tiny_dir):
    v = jobs.current(spark, tiny_dir)
    by_movie = {}
    for r in v.select("movie_id", "rating").collect():
        by_movie.setdefault(r["movie_id"], []).append(r["rating"])
    for r in jobs.approx_movie_quantiles(spark, tiny_dir).collect():
        vals = sorted(by_movie[r["movie_id"]])
        n = len(vals)
        assert r["n"] == n
        for p, q in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)


def test_stratified_split_job_quota(spark, tiny_dir):
    out = jobs.stratified_split(spark, tiny_dir)
    quotas = {r["stratum"]: r["quota"] for r in jobs.rating_strata(spark, tiny_dir).collect()}
    got = {r["stratum"]: r["h"] for r in
           out.groupBy("stratum").agg(F.count_if("is_holdout").alias("h")).collect()}
    assert got == quotas


def test_sample_rows_job(spark, tiny_dir):
    a = jobs.sample_rows(spark, tiny_dir)
    assert a.count() == min(1000, jobs.current(spark, tiny_dir).count())
    assert a.join(jobs.current(spark, tiny_dir), ["user_id", "movie_id", "rating", "ts"],
                  "left_anti").count() == 0


def test_final_fit_scores_validation(spark, tiny_dir):
    row = jobs.final_model_fit(spark, tiny_dir).first()
    assert 3.0 <= row["lambda"] <= 6.0 and -1.0 <= row["c"] <= 1.0
    assert row["n_validation"] > 0 and not math.isnan(row["rmse"])
    steps = _steps(jobs.model_comparison(spark, tiny_dir))
    assert steps[8] == pytest.approx(row["rmse"], rel=1e-12)


def test_matrix_factorization_scores_every_known_holdout_row(spark, tiny_dir):
    got = jobs.matrix_factorization(spark, tiny_dir)
    held = jobs.drop_cold_start(spark, tiny_dir)
    assert got.count() == held.count()
    assert got.join(held, ["user_id", "movie_id"], "left_anti").count() == 0
    assert got.where("prediction < 0 or prediction > 5 or prediction is null").count() == 0
    factors = effects.rmse_value(got)
    bias = effects.rmse_value(got.drop("prediction").withColumnRenamed("bias_prediction",
                                                                        "prediction"))
    assert factors <= bias * 1.05


def test_enriched_ratings_lie_in_order_of_users(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ENRICHED_TASK_ROWS", 500, raising=False)
    ts = F.timestamp_seconds(F.col("id") * 7919 % 100_000)
    rows = spark.range(2000).select(
        (F.col("id") * 37 % 40).alias("user_id"), F.floor(F.col("id") / 40).alias("movie_id"),
        F.lit(3.5).alias("rating"), ts.alias("ts"), ts.alias("ingested_at"))
    rows.unionByName(rows).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    (spark.range(49).select(F.col("id").alias("movie_id"), F.lit("A").alias("title"), F.lit("B").alias("genres"))
     .write.parquet(str(tmp_path / "movies.parquet")))
    files = {}
    for r in jobs._enriched(spark, str(tmp_path)).select("*", F.input_file_name().alias("file")).collect():
        files.setdefault(r["file"], []).append(r)
    assert sum(map(len, files.values())) == 2000 and len(files) > 1
    assert sum(r["title"] is None for part in files.values() for r in part) == 40
    users = [[r["user_id"] for r in part] for part in files.values()]
    assert all(u == sorted(u) for u in users)
    assert sum(len(set(u)) for u in users) < 40 + len(users)


def test_draws_count_far_fewer_buckets_than_rows():
    for n in (10**6, 10**8, 10**9):
        assert 2 ** splits.bucket_bits(n) * 1000 < n


def test_only_short_tables_are_marked_for_broadcast(spark, monkeypatch):
    def marked(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    assert marked(session.lookup(spark.range(10))) and not marked(session.lookup(spark.range(11)))
