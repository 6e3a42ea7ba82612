"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

data_dir is a folder with the movie_ratings, movies, movie_lines and rating_lines
Parquet tables. Unless a job says otherwise it works on the *current ratings*:
valid rows (ids and time present, a half-star rating) reduced to the latest
rating of each user and movie. Jobs that score a model use a time holdout: the
model is fitted on ratings before 2008-01-01 UTC and scored on later ratings of
users and movies seen before then.

Intermediate tables and the tables that jobs are asked to write go under the
session's shared checkpoint folder (see halfstar.session.shared_dir).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import log2_bucket
from halfstar.functions.ratings import clamp
from halfstar.operators import (approx, audience, cleaning, cores, effects, factorization, quantiles, recommend, reports,
                                similarity, splits, tuning)
from halfstar.plans import feeds, refits, study
from halfstar.session import COMPACT, lookup, new_run_dir, stage
from halfstar.sources import lines as lines_parser
from halfstar.sources import tables

CUTOFF_YEAR = 2008
LAMBDA = 4.0
INTERACTION = -0.3
BOUNDS = (0.0, 5.0)
MOST_RATED_MIN = 2000
# Ratings that one task sorts together with their titles.
ENRICHED_TASK_ROWS = 500_000


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_movie_ratings(spark, data_dir)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_movies(spark, data_dir)


def current(spark: SparkSession, data_dir: str, staged: bool = False) -> DataFrame:
    """Current ratings of the history; staged=True writes them once for reuse."""
    v = cleaning.current_ratings(_ratings(spark, data_dir))
    if staged:
        v = stage(v, f"{new_run_dir(spark, 'current_ratings')}/ratings")
    return v


def temporal(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, later): current ratings before the cut-off year and from it on."""
    return splits.before(current(spark, data_dir, staged=True), CUTOFF_YEAR)


def _holdout_model(spark: SparkSession, data_dir: str,
                   lam: float) -> tuple[effects.BiasModel, DataFrame]:
    train, later = temporal(spark, data_dir)
    return effects.fit(train, lam), later


# ---------------------------------------------------------------- profiling

def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, zero and missing ratings, distinct movies and users of the raw history."""
    return reports.profile(_ratings(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each defect kind in the raw history."""
    return cleaning.quality_report(_ratings(spark, data_dir), _movies(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per pair with its version count; writes it and the quarantine."""
    result = cleaning.clean_ratings(_ratings(spark, data_dir))
    base = new_run_dir(spark, "clean_ratings")
    result.quarantine.write.parquet(f"{base}/quarantine")
    return stage(result.current.select("user_id", "movie_id", "rating", "ts", "n_versions"),
                 f"{base}/ratings")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and row count: the baseline prediction."""
    return effects.global_mean(current(spark, data_dir))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with their movie's title and genres."""
    return reports.enrich(current(spark, data_dir), _movies(spark, data_dir))


def item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie id to title for every rated movie."""
    return reports.item_titles(current(spark, data_dir), _movies(spark, data_dir))


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-rated movies among those with more than 2000 ratings."""
    return reports.most_rated_items(current(spark, data_dir), _movies(spark, data_dir),
                                    MOST_RATED_MIN, 10)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent rating values."""
    return reports.rating_histogram(current(spark, data_dir), 10)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q data, one row per distinct rating."""
    return reports.qq_points(current(spark, data_dir))


def qq_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q-Q line through the rating quartiles."""
    return reports.qq_line(current(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean, spread, first and last rating time."""
    return reports.user_rating_stats(current(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: title, count, mean and spread."""
    return reports.item_rating_stats(current(spark, data_dir), _movies(spark, data_dir))


def item_support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per powers-of-two bucket of their rating count."""
    return reports.support_distribution(current(spark, data_dir), "movie_id", "n_movies")


def user_support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per powers-of-two bucket of their rating count."""
    return reports.support_distribution(current(spark, data_dir), "user_id", "n_users")


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume, raters, movies and mean rating."""
    return reports.ratings_per_year(current(spark, data_dir))


def half_star_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of half-star ratings per year."""
    return reports.half_star_share_by_year(current(spark, data_dir))


def daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-rated movies of each day."""
    return reports.daily_top_movies(current(spark, data_dir), 5)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalog."""
    return reports.orphan_ratings(current(spark, data_dir), _movies(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows reach the store, per year of the rating (raw rows)."""
    return reports.late_arrival_report(_ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters and movies per year."""
    return approx.approx_distinct_per_year(current(spark, data_dir, staged=True))


def approx_movie_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of each movie's ratings."""
    return approx.approx_quantiles_per_movie(current(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least one percent of all ratings."""
    return approx.heavy_hitters(current(spark, data_dir, staged=True), 0.01)


# ---------------------------------------------------------------- effects

def _movie_stats(spark: SparkSession, data_dir: str) -> tuple[float, DataFrame]:
    """mu and per-movie sums of the current ratings, from one aggregate."""
    stats = stage(effects.item_stats(current(spark, data_dir)),
                  f"{new_run_dir(spark, 'movie_stats')}/stats")
    return effects.mean_from_stats(stats), stats


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized movie effect over the current ratings."""
    mu, stats = _movie_stats(spark, data_dir)
    return effects.effects_from_stats(stats, mu, 0.0)


def item_effects_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie effect shrunk by lambda = 4, with its support."""
    mu, stats = _movie_stats(spark, data_dir)
    return effects.effects_from_stats(stats, mu, LAMBDA)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularized user effect on the movie residual."""
    v = current(spark, data_dir, staged=True)
    model = effects.fit(v, 0.0)
    return model.user_effects


def user_effects_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effect shrunk by lambda = 4 on the regularized movie residual."""
    v = current(spark, data_dir, staged=True)
    return effects.fit(v, LAMBDA).user_effects


def shrinkage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: raw against regularized effect with support."""
    mu, stats = _movie_stats(spark, data_dir)
    return reports.shrinkage_from_stats(stats, mu, LAMBDA)


def top_items_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies with the largest unregularized effect."""
    mu, stats = _movie_stats(spark, data_dir)
    return reports.top_items(effects.effects_from_stats(stats, mu, 0.0), _movies(spark, data_dir))


def top_items_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best movies by the regularized effect."""
    mu, stats = _movie_stats(spark, data_dir)
    return reports.top_items(effects.effects_from_stats(stats, mu, LAMBDA), _movies(spark, data_dir))


# ---------------------------------------------------------------- audience

def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating sessions split by gaps of more than an hour (all valid events)."""
    return audience.rating_sessions(_ratings(spark, data_dir))


def movie_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and year: ratings and mean, to show how its reception changes after release."""
    return audience.popularity_by_year(current(spark, data_dir), _movies(spark, data_dir))


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with what the lambda-4 additive model leaves over."""
    v = current(spark, data_dir, staged=True)
    scored = effects.predict(v, effects.fit(v, LAMBDA), known_only=True)
    return scored.select("user_id", "movie_id", "ts", "rating",
                         (F.col("rating") - F.col("prediction")).alias("residual"))


def user_genre_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: how much more or less the user likes it than the model expects."""
    return audience.genre_taste(_residuals(spark, data_dir), _movies(spark, data_dir), LAMBDA)


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each variable explains of the ratings and of what the model leaves over."""
    scored = stage(_residuals(spark, data_dir), f"{new_run_dir(spark, 'residuals')}/ratings")
    return audience.explained_shares(scored, _movies(spark, data_dir))


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with one id for films listed twice; writes the table of merged ids."""
    v = current(spark, data_dir, staged=True)
    merged = stage(audience.same_films(v, _movies(spark, data_dir)),
                   f"{new_run_dir(spark, 'merge_duplicate_movies')}/merged_ids")
    return audience.merge_films(v, merged)


# ---------------------------------------------------------------- recommendations

def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user the ten catalog movies with the highest predicted rating not rated yet."""
    v = current(spark, data_dir, staged=True)
    model = effects.fit(v, LAMBDA).with_scoring(INTERACTION, BOUNDS)
    return recommend.recommend(model, v, _movies(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie the ten others most alike by how the same users rated them."""
    return similarity.similar_items(current(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies recommended at the start of 2008 users then rated: model and popularity."""
    folder, movies = new_run_dir(spark, "recommendation_backtest"), _movies(spark, data_dir)
    v = current(spark, data_dir, staged=True)
    known = stage(cleaning.current_ratings(splits.before(_ratings(spark, data_dir), CUTOFF_YEAR)[0]),
                  f"{folder}/known")
    model = effects.fit(known, LAMBDA).with_scoring(INTERACTION, BOUNDS)
    later = splits.before(v, CUTOFF_YEAR)[1].select("user_id").distinct()
    users = stage(model.user_effects.join(later, "user_id", "left_semi"), f"{folder}/users")
    model = replace(model, user_effects=users)
    seen = known.join(users, "user_id", "left_semi")
    n_users = F.lit(users.count()).cast("long").alias("n_users")
    return reduce(DataFrame.union, (
        recommend.hits(choose(model, seen, movies), v).select(F.lit(method).alias("method"), n_users, "*")
        for method, choose in (("model", recommend.recommend), ("most rated", recommend.recommend_popular))))


# ---------------------------------------------------------------- time holdout

_SCORED = ["user_id", "movie_id", "rating"]


def predict_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by mu + b_i (lambda 0)."""
    model, later = _holdout_model(spark, data_dir, 0.0)
    known = effects.predict(later, model, known_only=True)
    # the user term is fitted only to define the known holdout
    scored = known.withColumn("prediction", F.lit(model.mu) + F.col("b_i"))
    return scored.select(*_SCORED, "prediction")


def predict_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by mu + b_i + b_u (lambda 4), unclamped."""
    model, later = _holdout_model(spark, data_dir, LAMBDA)
    return effects.predict(later, model, known_only=True).select(*_SCORED, "prediction")


def predict_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive prediction clamped to [0, 5]."""
    model, later = _holdout_model(spark, data_dir, LAMBDA)
    out = effects.predict(later, model, known_only=True, bounds=BOUNDS)
    return out.select(*_SCORED, "raw", "prediction")


def predict_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u - 0.3 * b_u * b_i, clamped to [0, 5]."""
    model, later = _holdout_model(spark, data_dir, LAMBDA)
    out = effects.predict(later, model, known_only=True, c=INTERACTION, bounds=BOUNDS)
    return out.select(*_SCORED, "raw", "prediction")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the lambda-0 additive model on known and on all later ratings."""
    model, later = _holdout_model(spark, data_dir, 0.0)
    scored = effects.predict(later, model)
    known = F.col("b_i").isNotNull() & F.col("b_u").isNotNull()
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    row = scored.agg(
        F.count_if(known).alias("n_known"),
        F.sqrt(F.avg(F.when(known, err))).alias("rmse_known"),
        F.count(F.lit(1)).alias("n_all"),
        F.when(F.count_if(~known) > 0, F.lit(None).cast("double"))
        .otherwise(F.sqrt(F.avg(err))).alias("rmse_all"))
    pairs = F.array(
        F.struct(F.lit("known").alias("scope"), F.col("n_known").alias("n"),
                 F.col("rmse_known").alias("rmse")),
        F.struct(F.lit("all").alias("scope"), F.col("n_all").alias("n"),
                 F.col("rmse_all").alias("rmse")))
    return row.select(F.inline(pairs))


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later ratings whose user and movie both occur before the cut-off."""
    train, later = temporal(spark, data_dir)
    return splits.drop_cold_start(train, later).select("user_id", "movie_id", "rating", "ts")


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current rating with side train/holdout after moving cold holdout rows back."""
    train, later = temporal(spark, data_dir)
    flagged = splits.repair_holdout(train, later)
    hold = flagged.select("user_id", "movie_id", "rating",
                          F.when(F.col("moved"), "train").otherwise("holdout").alias("side"),
                          "moved")
    stay = train.select("user_id", "movie_id", "rating", F.lit("train").alias("side"),
                        F.lit(False).alias("moved"))
    return stay.unionByName(hold)


def residual_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the lambda-4 additive model per log2 bucket of movie support."""
    model, later = _holdout_model(spark, data_dir, LAMBDA)
    scored = effects.predict(later, model, known_only=True)
    support = model.item_effects.select("movie_id", "n_i")
    err = F.col("rating") - F.col("prediction")
    return (scored.join(support, "movie_id")
            .groupBy(log2_bucket(F.col("n_i")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(F.pow(err, 2))).alias("rmse"),
                 F.avg(err).alias("mean_error")))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty held-out ratings the clamped interaction model misses most."""
    model, later = _holdout_model(spark, data_dir, LAMBDA)
    scored = effects.predict(later, model, known_only=True, c=INTERACTION, bounds=BOUNDS)
    order = [F.abs(F.col("rating") - F.col("prediction")).desc(),
             F.col("user_id").asc(), F.col("movie_id").asc()]
    top = scored.select("user_id", "movie_id", "rating", "prediction").orderBy(*order).limit(20)
    titled = reports.with_titles(top, _movies(spark, data_dir), small=True)
    return (reports._ranked(titled, order)
            .select("rank", "user_id", "movie_id", "title", "rating", "prediction"))


def _sweep_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train, later = temporal(spark, data_dir)
    return train, splits.drop_cold_start(train, later)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the additive model for lambda = 3.0, 3.1, ..., 6.0."""
    train, held = _sweep_inputs(spark, data_dir)
    return tuning.lambda_sweep(train, held, tuning.LAMBDA_GRID)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lambda of the sweep with the lowest RMSE."""
    return tuning.best_param(lambda_sweep(spark, data_dir), "lambda")


def _tuned(spark: SparkSession, data_dir: str):
    train, held = _sweep_inputs(spark, data_dir)
    lam, _ = tuning.best_value(tuning.lambda_sweep(train, held), "lambda")
    model = effects.fit(train, lam)
    return lam, model, held


def interaction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the clamped interaction model for c = -1.0, ..., 1.0 at the best lambda."""
    _, model, held = _tuned(spark, data_dir)
    return tuning.interaction_sweep(held, model, tuning.INTERACTION_GRID, BOUNDS)


def best_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best lambda, the best interaction weight at it, and that RMSE."""
    lam, model, held = _tuned(spark, data_dir)
    curve = tuning.interaction_sweep(held, model, tuning.INTERACTION_GRID, BOUNDS)
    return tuning.best_param(curve, "c").select(F.lit(lam).alias("lambda"), "c", "rmse")


# ---------------------------------------------------------------- stratified holdouts

def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile strata of the rating with size and 10% holdout quota."""
    return splits.strata_table(current(spark, data_dir, staged=True), 0.1)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current rating with its stratum and a seeded exact 10% holdout flag."""
    v = current(spark, data_dir, staged=True)
    out = splits.stratified_split(v, 0.1, 1)
    return out.select("user_id", "movie_id", "rating", "stratum", "is_holdout")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 1000 current ratings drawn uniformly for seed 1."""
    return splits.sample_rows(current(spark, data_dir), 1000, 1)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored in order of users, the ratings and all draws from them take far less space,
    # and each task sends one partial sum for a user, not one for almost every rating.
    ratings = _ratings(spark, data_dir)
    v = cleaning.current_ratings(ratings, ranges=ratings.count() // ENRICHED_TASK_ROWS + 1)
    v = reports.enrich(v, lookup(_movies(spark, data_dir))).sortWithinPartitions("user_id", "ts")
    return stage(v.select("user_id", "movie_id", "rating", "ts", "title", "genres"),
                 f"{new_run_dir(spark, 'enriched')}/ratings", **COMPACT)


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev and validation sets: 10% stratified holdout, cold rows moved back to dev.

    The two sets are written as the split=dev and split=validation partitions of
    one table.
    """
    base = new_run_dir(spark, "validation_holdout")
    labelled = study.split_validation(_enriched(spark, data_dir), work=f"{base}/draw")
    return study.write_by_split(labelled, f"{base}/dev_validation")


def train_test_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dev set split 80/20 by strata; test rows unseen in train are dropped.

    train, test and dropped rows are written as partitions of one table.
    """
    base = new_run_dir(spark, "train_test_holdout")
    labelled = study.write_by_split(
        study.split_validation(_enriched(spark, data_dir), work=f"{base}/draw_validation"),
        f"{base}/dev_validation")
    dev = labelled.where(F.col("split") == "dev").drop("split")
    tuned = study.write_by_split(study.split_tuning(dev, work=f"{base}/draw_test"),
                                 f"{base}/train_test")
    return tuned.select("user_id", "movie_id", "rating", "split")


def _study(spark: SparkSession, data_dir: str):
    base = new_run_dir(spark, "model_comparison")
    # Titles, genres and times are stored once; the draws are written four times and need only the ratings.
    rows = _enriched(spark, data_dir).select("user_id", "movie_id", "rating")
    sets = study.make_splits(rows, base)
    cmp = study.compare(sets.train, sets.test, base)
    return base, sets, cmp


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-step RMSE table of the whole study, from the raw tables."""
    base, sets, cmp = _study(spark, data_dir)
    _, r8, _ = study.final_fit(sets.dev, sets.validation, cmp.lam, cmp.c, f"{base}/final")
    results = study.results_table(spark, cmp.rmse + [r8], study.METHODS)
    return stage(results, f"{base}/results")


def final_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tuned model on dev, save it, reload it and score validation once."""
    base, sets, cmp = _study(spark, data_dir)
    model, r8, n = study.final_fit(sets.dev, sets.validation, cmp.lam, cmp.c, f"{base}/final")
    effects.save_model(model, f"{base}/saved_model")
    reloaded = effects.load_model(spark, f"{base}/saved_model")
    pair = ["user_id", "movie_id"]
    scored = effects.predict(sets.validation, model).select(*pair, F.col("prediction").alias("fitted"))
    again = effects.predict(sets.validation, reloaded).select(*pair, "prediction")
    if not scored.join(again, pair).where(~F.col("fitted").eqNullSafe(F.col("prediction"))).isEmpty():
        raise RuntimeError("the reloaded model predicts other ratings than the fitted one")
    row = [(cmp.lam, cmp.c, model.mu, int(n), r8)]
    return spark.createDataFrame(
        row, "lambda double, c double, mu double, n_validation long, rmse double")


TEMPORAL_METHODS = [
    "Just the average",
    "Movie Effect Model",
    "Movie + User Effects Model",
    "Regularized bi + bu Model",
    "Regularized bi + bu, Best lambda",
    "After Filtering Outlayer",
    "After Optimizing mutual weight",
]


def temporal_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps 1-7 of the study fitted before the cut-off year and scored after it."""
    train, held = _sweep_inputs(spark, data_dir)
    base = new_run_dir(spark, "temporal_model_comparison")
    cmp = study.compare(train, held, base)
    return study.results_table(spark, cmp.rmse, TEMPORAL_METHODS)


# ---------------------------------------------------------------- feeds

def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the valid feed lines; writes them and the quarantined lines."""
    parsed = lines_parser.parse_rating_lines(tables.load_rating_lines(spark, data_dir))
    base = new_run_dir(spark, "parse_rating_lines")
    parsed.quarantine.write.parquet(f"{base}/quarantine")
    return stage(parsed.valid, f"{base}/ratings")


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog change lines split by the three-field rule; writes them and the quarantine."""
    parsed = lines_parser.parse_movie_lines(tables.load_movie_lines(spark, data_dir))
    base = new_run_dir(spark, "parse_movie_lines")
    parsed.quarantine.write.parquet(f"{base}/quarantine")
    return stage(parsed.valid.select("line_id", "batch_id", "movie_id", "title", "genres"),
                 f"{base}/catalog_changes")


# The feed jobs keep their state in feed_dir. Called again with the same folder, a job
# resumes after the last committed batch; without one it starts a new folder.

def upsert_movie_catalog(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """The catalog after applying every change batch in order; newest line wins."""
    feed = feeds.CatalogFeed(spark, feed_dir or new_run_dir(spark, "movie_catalog"), _movies(spark, data_dir))
    return feed.run(tables.load_movie_lines(spark, data_dir))


def movie_catalog_history(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Every version of each movie's title and genres with the batches it was valid for; writes the table."""
    movies = _movies(spark, data_dir)
    feed = feeds.CatalogFeed(spark, feed_dir or new_run_dir(spark, "movie_catalog"), movies)
    feed.run(tables.load_movie_lines(spark, data_dir))
    return stage(feeds.catalog_versions(movies, feed.changes()), f"{new_run_dir(spark, 'catalog_history')}/versions")


def ingest_rating_batches(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """History merged with every rating feed batch: latest rating per user and movie."""
    table = feeds.RatingTable(spark, feed_dir or new_run_dir(spark, "rating_feed"), _ratings(spark, data_dir))
    table.run(tables.load_rating_lines(spark, data_dir))
    return stage(table.current(), f"{new_run_dir(spark, 'merged_ratings')}/ratings")


def rating_feed_log(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """What each rating feed batch changed in the history; writes the merged ratings too."""
    feed_dir = feed_dir or new_run_dir(spark, "rating_feed")
    ingest_rating_batches(spark, data_dir, feed_dir)
    ids = feeds.batch_ids(tables.load_rating_lines(spark, data_dir))
    return feeds.RatingFeed(spark, feed_dir).history_log(current(spark, data_dir, staged=True), ids)


def weekly_refit_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed batch: error of the model frozen at the history's end and of one kept up to date."""
    lines = stage(_valid_lines(spark, data_dir), f"{new_run_dir(spark, 'valid_lines')}/ratings")
    return refits.refit_benefit(_ratings(spark, data_dir), current(spark, data_dir, staged=True), lines,
                                LAMBDA, INTERACTION, BOUNDS)


def _valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_parser.parse_rating_lines(tables.load_rating_lines(spark, data_dir)).valid


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed batch: valid lines and how many name users or movies new to the history."""
    v = current(spark, data_dir, staged=True)
    flagged = splits.flag_known(_valid_lines(spark, data_dir), v)
    new_u, new_m = ~F.col("known_user"), ~F.col("known_item")
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(new_u).alias("n_new_user"),
        F.count_if(new_m).alias("n_new_movie"),
        F.count_if(new_u & new_m).alias("n_both"))


def score_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid feed line scored by the clamped interaction model fitted on the history."""
    model = effects.fit(current(spark, data_dir, staged=True), LAMBDA)
    scored = effects.predict(_valid_lines(spark, data_dir), model, c=INTERACTION, bounds=BOUNDS)
    out = scored.select("line_id", "user_id", "movie_id", "rating", "prediction")
    return stage(out, f"{new_run_dir(spark, 'score_rating_lines')}/predictions")


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid feed line scored, also for movies and users without history.

    A movie's genres, as the updated catalog has them, stand in for ratings it lacks.
    """
    rows = current(spark, data_dir, staged=True)
    base = new_run_dir(spark, "cold_start")
    stats = stage(effects.item_stats(rows), f"{base}/stats")
    mu = effects.mean_from_stats(stats)
    genres = audience.genres_of(upsert_movie_catalog(spark, data_dir))
    items = stage(effects.item_effects_by_genre(stats, genres, mu, LAMBDA), f"{base}/item_effects")
    users = stage(effects.user_effects(rows, items, mu, LAMBDA), f"{base}/user_effects")
    known = _valid_lines(spark, data_dir).join(items, "movie_id", "left").join(users, "user_id", "left").fillna(
        0, ["n_i", "b_i", "n_u", "b_u"])
    raw = F.lit(mu) + F.col("b_i") + F.col("b_u") + F.lit(INTERACTION) * F.col("b_u") * F.col("b_i")
    return known.select("line_id", "user_id", "movie_id", "rating", "n_i", "n_u", clamp(raw, *BOUNDS).alias("prediction"))


def incremental_effects_update(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Regularized movie effects kept up to date with the feed over the merged ratings."""
    table = feeds.RatingTable(spark, feed_dir or new_run_dir(spark, "rating_feed"), _ratings(spark, data_dir))
    table.run(tables.load_rating_lines(spark, data_dir))
    return table.movie_effects(LAMBDA)


def core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings among users and movies that all have at least twenty of them."""
    return cores.dense_core(current(spark, data_dir, staged=True), 20)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month in which users began: how many still rate one, two or more months later."""
    return audience.retention(_ratings(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions from 2008 on, each with the range that held eight of ten ratings in 2007.

    The model knows the ratings before 2007. Errors are taken together for movies with
    about equally many ratings, by powers of two.
    """
    train, later = splits.before(current(spark, data_dir, staged=True), 2007)
    model = effects.fit(train, LAMBDA)
    support = model.item_effects.select("movie_id", (F.length(F.bin("n_i")) - 1).alias("support"))
    scored = stage(effects.predict(later, model, known_only=True, c=INTERACTION, bounds=BOUNDS).join(
        support, "movie_id"), f"{new_run_dir(spark, 'intervals')}/scored")
    year_before, rest = splits.before(scored, 2008)
    errors = quantiles.exact_quantiles(year_before.withColumn("error", F.col("rating") - F.col("prediction")),
                                       "support", "error", {"q10": 0.1, "q90": 0.9})
    return rest.join(errors, "support", "left").select(
        "user_id", "movie_id", "rating", "prediction", (F.col("prediction") + F.col("q10")).alias("lower"),
        (F.col("prediction") + F.col("q90")).alias("upper"))


# ---------------------------------------------------------------- beyond one pass

def alternating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie and user effects at the joint regularized least-squares optimum (lambda 4)."""
    v = current(spark, data_dir, staged=True)
    joint = factorization.joint_biases(v, LAMBDA)
    movies = joint.item_effects.select(F.lit("movie").alias("kind"),
                                       F.col("movie_id").alias("id"), F.col("b_i").alias("effect"))
    users = joint.user_effects.select(F.lit("user").alias("kind"),
                                      F.col("user_id").alias("id"), F.col("b_u").alias("effect"))
    return movies.unionByName(users)


def matrix_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings scored by the lambda-4 bias model plus ALS factors on its residuals."""
    train, held = _sweep_inputs(spark, data_dir)
    model = factorization.factor_model(train, LAMBDA, rank=8, reg=0.3, c=INTERACTION,
                                       bounds=BOUNDS)
    scored = factorization.predict_factors(held, model)
    bias = effects.predict(held, model.biases.with_scoring(INTERACTION, BOUNDS), known_only=True)
    return (scored.select("user_id", "movie_id", "rating", "prediction")
            .join(bias.select("user_id", "movie_id", F.col("prediction").alias("bias_prediction")),
                  ["user_id", "movie_id"]))


def learned_rating_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the jointly optimal biases (lambda 4), clamped.

    The model is trained on the ratings before the cut-off only.
    """
    train, held = _sweep_inputs(spark, data_dir)
    joint = factorization.joint_biases(train, LAMBDA, tol=1e-5)
    model = effects.BiasModel(joint.mu, LAMBDA, joint.item_effects, joint.user_effects, bounds=BOUNDS)
    return effects.predict(held, model, known_only=True).select(
        "user_id", "movie_id", "rating", "prediction")
