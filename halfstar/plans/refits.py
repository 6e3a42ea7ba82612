"""Whether refitting the rating model with every feed batch pays."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import clamp
from halfstar.operators.cleaning import is_valid_rating_row
from halfstar.plans.feeds import rating_changes
from halfstar.session import new_run_dir, stage

MODELS_AT_ONCE = 16  # models whose sums one aggregate holds


def _new_ratings(ratings: DataFrame, current: DataFrame, batches: DataFrame) -> DataFrame:
    """Ratings that the feed brings for known users and movies, under their first batch."""
    event = ["user_id", "movie_id", "rating", "ts"]
    first = batches.groupBy(*event).agg(F.min("batch_id").alias("batch_id"))
    resent = ratings.where(is_valid_rating_row()).select(*event).join(first.select(*event), event, "left_semi")
    return (first.join(resent.distinct(), event, "left_anti")
            .join(current.select("user_id").distinct(), "user_id", "left_semi")
            .join(current.select("movie_id").distinct(), "movie_id", "left_semi"))


def refit_benefit(ratings: DataFrame, current: DataFrame, batches: DataFrame, lam: float, c: float,
                  bounds: tuple[float, float]) -> DataFrame:
    """Per batch: its new ratings, and the error of the frozen and the refitted model.

    The frozen model knows the history only, a batch's refitted model all lower batches
    too. Every rating is valid for a range of models, so one aggregate per movie and one
    per user fit many models in the same two passes over the history.
    """
    folder = new_run_dir(ratings.sparkSession, "refit_benefit")
    scored = stage(_new_ratings(ratings, current, batches), f"{folder}/new_ratings")
    changes = stage(rating_changes(current, batches), f"{folder}/changes")
    pair = ["user_id", "movie_id"]
    same = current.join(changes.select(*pair).distinct(), pair, "left_anti").select(
        *pair, "rating", F.lit(None).cast("int").alias("batch_id"), F.lit(None).cast("int").alias("until"))
    rows = same.union(changes.select(*pair, "rating", "batch_id", "until"))
    ids = sorted(r[0] for r in scored.select("batch_id").distinct().collect())
    out = ratings.sparkSession.createDataFrame([], "batch_id int, n long, rmse_frozen double, rmse_refit double")
    for number, group in enumerate(batched(ids, MODELS_AT_ONCE)):
        # a model by the batch it is for; the frozen one holds what no batch has set
        knows = {"frozen": F.col("batch_id").isNull()} | {
            b: (F.col("batch_id").isNull() | (F.col("batch_id") < b)) & (F.col("until").isNull() | (F.col("until") >= b))
            for b in group}
        sums = stage(rows.groupBy("movie_id").agg(*(
            f.alias(f"{name}_{m}") for m, known in knows.items() for name, f in (
                ("s", F.sum(F.when(known, F.col("rating")))), ("n", F.count_if(known))))), f"{folder}/movies-{number}")
        total = sums.agg(*(F.sum(f"s_{m}") / F.sum(f"n_{m}") for m in knows)).first()
        mu = dict(zip(knows, total))
        movies = sums.select("movie_id", *(
            ((F.col(f"s_{m}") - F.col(f"n_{m}") * mu[m]) / (F.col(f"n_{m}") + lam)).alias(f"i_{m}") for m in knows))
        asked = scored.where(F.col("batch_id").isin(*group))
        users = rows.join(asked.select("user_id").distinct(), "user_id", "left_semi").join(movies, "movie_id").groupBy(
            "user_id").agg(*((F.sum(F.when(known, F.col("rating") - mu[m] - F.col(f"i_{m}"))) / (F.count_if(known) + lam))
                             .alias(f"u_{m}") for m, known in knows.items()))

        def error(m: str | int) -> F.Column:
            b_i, b_u = F.col(f"i_{m}"), F.col(f"u_{m}")
            return F.pow(F.col("rating") - clamp(mu[m] + b_i + b_u + c * b_u * b_i, *bounds), 2)

        refitted = F.coalesce(*(F.when(F.col("batch_id") == b, error(b)) for b in group))
        out = out.union(asked.join(movies, "movie_id").join(users, "user_id").groupBy("batch_id").agg(
            F.count("*").alias("n"), F.sqrt(F.avg(error("frozen"))).alias("rmse_frozen"),
            F.sqrt(F.avg(refitted)).alias("rmse_refit")))
    return out
