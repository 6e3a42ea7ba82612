"""Each job against its plain SQL definition, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from halfstar import definitions as d
from halfstar import jobs
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("profile", d.RAW_PROFILE_SQL),
    ("rating_quality_report", d.RATING_DEFECTS_SQL),
    ("clean_ratings", d.CLEANED_RATINGS_SQL),
    ("global_mean", d.GLOBAL_MEAN_SQL),
    ("enrich_ratings", d.ENRICHED_RATINGS_SQL),
    ("item_titles", d.RATED_TITLES_SQL),
    ("most_rated_items", d.MOST_RATED_SQL),
    ("rating_histogram", d.RATING_COUNTS_SQL),
    ("qq_line", d.QQ_LINE_SQL),
    ("user_rating_stats", d.USER_STATS_SQL),
    ("item_rating_stats", d.MOVIE_STATS_SQL),
    ("item_support_distribution", d.MOVIE_SUPPORT_BUCKETS_SQL),
    ("user_support_distribution", d.USER_SUPPORT_BUCKETS_SQL),
    ("ratings_per_year", d.YEARLY_VOLUME_SQL),
    ("half_star_share_by_year", d.YEARLY_HALF_STAR_SHARE_SQL),
    ("daily_top_movies", d.DAILY_TOP_FIVE_SQL),
    ("orphan_ratings", d.UNCATALOGUED_MOVIES_SQL),
    ("late_arrival_report", d.ARRIVAL_LAG_SQL),
    ("item_effects", d.MOVIE_EFFECTS_SQL),
    ("item_effects_regularized", d.MOVIE_EFFECTS_SHRUNK_SQL),
    ("user_effects", d.USER_EFFECTS_SQL),
    ("user_effects_regularized", d.USER_EFFECTS_SHRUNK_SQL),
    ("shrinkage_table", d.SHRINKAGE_SQL),
    ("top_items_raw", d.TOP_RAW_EFFECTS_SQL),
    ("top_items_regularized", d.TOP_SHRUNK_EFFECTS_SQL),
    ("predict_item", d.HELDOUT_MOVIE_MODEL_SQL),
    ("predict_additive", d.HELDOUT_ADDITIVE_SQL),
    ("predict_clamped", d.HELDOUT_CLAMPED_SQL),
    ("predict_interaction", d.HELDOUT_INTERACTION_SQL),
    ("rmse", d.HELDOUT_RMSE_SQL),
    ("drop_cold_start", d.KNOWN_HOLDOUT_SQL),
    ("repair_holdout", d.REPAIRED_HOLDOUT_SQL),
    ("residual_by_support", d.ERROR_BY_SUPPORT_SQL),
    ("worst_predictions", d.WORST_MISSES_SQL),
    ("lambda_sweep", d.LAMBDA_CURVE_SQL),
    ("best_lambda", d.BEST_LAMBDA_SQL),
    ("interaction_sweep", d.INTERACTION_CURVE_SQL),
    ("best_interaction", d.BEST_INTERACTION_SQL),
    ("parse_rating_lines", d.TYPED_RATING_LINES_SQL),
    ("parse_movie_lines", d.CATALOG_CHANGES_SQL),
    ("upsert_movie_catalog", d.MERGED_CATALOG_SQL),
    ("ingest_rating_batches", d.MERGED_RATINGS_SQL),
    ("incremental_effects_update", d.MERGED_MOVIE_EFFECTS_SQL),
    ("cold_start_report", d.FEED_COLD_START_SQL),
    ("score_rating_lines", d.FEED_SCORES_SQL),
    ("rating_strata", d.RATING_STRATA_SQL),
    ("temporal_model_comparison", d.TEMPORAL_STEPS_SQL),
    ("user_activity_sessions", d.RATING_SESSIONS_SQL),
    ("movie_popularity_trend", d.MOVIE_YEARS_SQL),
    ("user_genre_taste", d.GENRE_TASTE_SQL),
    ("variable_importance", d.EXPLAINED_SHARES_SQL),
    ("merge_duplicate_movies", d.MERGED_FILMS_SQL),
    ("recommend_top_items", d.BEST_UNRATED_SQL),
    ("recommendation_backtest", d.RECOMMENDATION_HITS_SQL),
    ("rating_feed_log", d.FEED_LOG_SQL),
    ("weekly_refit_benefit", d.REFIT_BENEFIT_SQL),
    ("movie_catalog_history", d.CATALOG_VERSIONS_SQL),
    ("similar_movies", d.SIMILAR_MOVIES_SQL),
    ("user_retention", d.RETENTION_SQL),
    ("cold_start_predictions", d.GENRE_PRIOR_SCORES_SQL),
    ("prediction_intervals", d.ERROR_RANGES_SQL),
]

# The columns that each job promises, with their types.
COLUMNS = {
    "profile": "n_rows long, n_columns int, n_zero long, n_missing long, n_movies long, n_users long",
    "rating_quality_report": "issue string, n long",
    "clean_ratings": "user_id long, movie_id long, rating double, ts timestamp, n_versions long",
    "global_mean": "mu double, n long",
    "enrich_ratings": "user_id long, movie_id long, rating double, ts timestamp, title string, genres string",
    "item_titles": "movie_id long, title string",
    "most_rated_items": "rank int, movie_id long, title string, n long",
    "rating_histogram": "rank int, rating double, n long",
    "qq_line": "q25 double, q75 double, slope double, intercept double",
    "user_rating_stats": "user_id long, n long, mean_rating double, sd_rating double, first_ts timestamp, last_ts timestamp",
    "item_rating_stats": "movie_id long, title string, n long, mean_rating double, sd_rating double",
    "item_support_distribution": "bucket int, n_movies long, n_ratings long",
    "user_support_distribution": "bucket int, n_users long, n_ratings long",
    "ratings_per_year": "year int, n long, n_users long, n_movies long, mean_rating double",
    "half_star_share_by_year": "year int, n long, n_half long, share double",
    "daily_top_movies": "day date, rank int, movie_id long, n long",
    "orphan_ratings": "movie_id long, n long, first_ts timestamp, last_ts timestamp",
    "late_arrival_report": "year int, n long, n_late_day long, n_late_30d long, max_lag_seconds long",
    "item_effects": "movie_id long, n_i long, b_i double",
    "item_effects_regularized": "movie_id long, n_i long, b_i double",
    "user_effects": "user_id long, n_u long, b_u double",
    "user_effects_regularized": "user_id long, n_u long, b_u double",
    "shrinkage_table": "movie_id long, b_raw double, b_reg double, n_i long, sqrt_n double",
    "top_items_raw": "rank int, movie_id long, title string, b_i double, n long",
    "top_items_regularized": "rank int, movie_id long, title string, b_i double, n long",
    "predict_item": "user_id long, movie_id long, rating double, prediction double",
    "predict_additive": "user_id long, movie_id long, rating double, prediction double",
    "predict_clamped": "user_id long, movie_id long, rating double, raw double, prediction double",
    "predict_interaction": "user_id long, movie_id long, rating double, raw double, prediction double",
    "rmse": "scope string, n long, rmse double",
    "drop_cold_start": "user_id long, movie_id long, rating double, ts timestamp",
    "repair_holdout": "user_id long, movie_id long, rating double, side string, moved boolean",
    "residual_by_support": "bucket int, n long, rmse double, mean_error double",
    "worst_predictions": "rank int, user_id long, movie_id long, title string, rating double, prediction double",
    "lambda_sweep": "lambda double, rmse double",
    "best_lambda": "lambda double, rmse double",
    "interaction_sweep": "c double, rmse double",
    "best_interaction": "lambda double, c double, rmse double",
    "parse_rating_lines": "line_id long, batch_id int, user_id long, movie_id long, rating double, ts timestamp",
    "parse_movie_lines": "line_id long, batch_id int, movie_id long, title string, genres string",
    "upsert_movie_catalog": "movie_id long, title string, genres string, updated boolean",
    "ingest_rating_batches": "user_id long, movie_id long, rating double, ts timestamp, from_feed boolean",
    "incremental_effects_update": "movie_id long, n_i long, b_i double",
    "cold_start_report": "batch_id int, n_lines long, n_new_user long, n_new_movie long, n_both long",
    "score_rating_lines": "line_id long, user_id long, movie_id long, rating double, prediction double",
    "rating_strata": "stratum int, lower double, upper double, n long, quota long",
    "temporal_model_comparison": "step int, method string, rmse double",
    "user_activity_sessions": "user_id long, session_start timestamp, session_end timestamp, n_ratings long, duration_seconds double, mean_rating double",
    "movie_popularity_trend": "movie_id long, year int, n long, mean_rating double, years_since_release int",
    "user_genre_taste": "user_id long, genre string, n long, mean_rating double, taste double",
    "variable_importance": "variable string, n_values long, of_rating double, of_residual double",
    "merge_duplicate_movies": "user_id long, movie_id long, rating double, ts timestamp, n_merged long",
    "recommend_top_items": "user_id long, rank int, movie_id long, score double",
    "recommendation_backtest": "method string, n_users long, n_recommended long, n_hits long, hit_share double, mean_rating double",
    "rating_feed_log": "batch_id int, n_lines long, n_invalid long, n_added long, n_replaced long, n_ratings long",
    "weekly_refit_benefit": "batch_id int, n long, rmse_frozen double, rmse_refit double",
    "movie_catalog_history": "movie_id long, version int, title string, genres string, from_batch int, to_batch int",
    "similar_movies": "movie_id long, rank int, similar_id long, similarity double, n_common long",
    "user_retention": "cohort date, months_since int, n_users long, n_active long, share double",
    "cold_start_predictions": "line_id long, user_id long, movie_id long, rating double, n_i long, n_u long, prediction double",
    "prediction_intervals": "user_id long, movie_id long, rating double, prediction double, lower double, upper double",
}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, data_dir)
    cols = result.columns
    promised = spark.createDataFrame([], COLUMNS[name]).schema
    assert {f.name: f.dataType for f in result.schema} == {f.name: f.dataType for f in promised}
    expected = rows_of_duck(duck(data_dir), sql, cols)
    assert_same_rows(rows_of_spark(result, cols), expected)
