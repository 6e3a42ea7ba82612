"""Bias models: global mean, regularized movie and user effects, prediction, RMSE.

With r a training rating and lambda the shrinkage:

    mu  = mean(r)
    b_i = sum over the movie's rows of (r - mu)       / (n_i + lambda)
    b_u = sum over the user's rows  of (r - mu - b_i) / (n_u + lambda)
    raw = mu + b_i + b_u + c * b_u * b_i
    prediction = raw, or raw clamped to [lower, upper]

Movies are fitted first and users second, once each. The effects are two
aggregates (combined map-side, so a movie holding a third of the rows costs no
more than a small one) and one join of the training rows with the movie effects.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import clamp, rmse_of
from halfstar.session import lookup, new_run_dir, path_exists, stage

USER, ITEM, RATING = "user_id", "movie_id", "rating"


def global_mean(ratings: DataFrame, rating: str = RATING) -> DataFrame:
    """One row: mu, the mean rating, and n, the number of rows."""
    return ratings.agg(F.avg(rating).alias("mu"), F.count(F.lit(1)).alias("n"))


def mean_of(ratings: DataFrame, rating: str = RATING) -> float:
    """The mean rating as a Python float (one aggregate row to the driver)."""
    mu = ratings.agg(F.avg(rating)).first()[0]
    if mu is None:
        raise ValueError("cannot fit a mean to an empty table")
    return float(mu)


def item_effects(train: DataFrame, mu: float, lam: float = 0.0,
                 item: str = ITEM, rating: str = RATING) -> DataFrame:
    """Per movie: n_i and b_i = sum(r - mu) / (n_i + lam)."""
    return effects_from_stats(item_stats(train, item, rating), mu, lam, item)


def item_stats(train: DataFrame, item: str = ITEM, rating: str = RATING) -> DataFrame:
    """Per movie: n_i and s_i, the sum of its ratings (one map-side-combined aggregate)."""
    return train.groupBy(item).agg(F.count(F.lit(1)).alias("n_i"),
                                   F.sum(rating).alias("s_i"))


def mean_from_stats(stats: DataFrame) -> float:
    """mu = total rating sum / total count, read off the per-movie statistics."""
    tot = stats.agg(F.sum("s_i"), F.sum("n_i")).first()
    if tot[1] is None or tot[1] == 0:
        raise ValueError("cannot fit a mean to an empty table")
    return float(tot[0]) / float(tot[1])


def effects_from_stats(stats: DataFrame, mu: float, lam: float = 0.0,
                       item: str = ITEM) -> DataFrame:
    """Per movie: n_i and b_i = sum(r - mu) / (n_i + lam), from the movie's sum and count.

    Sums of half stars are exact, and the mean is taken before mu is subtracted, so
    movies with equal means have equal raw effects whatever their number of ratings.
    """
    n = F.col("n_i")
    return stats.select(item, "n_i", ((F.col("s_i") / n - F.lit(mu))
                                      * (n / (n + F.lit(float(lam))))).alias("b_i"))


def user_effects(train: DataFrame, items: DataFrame, mu: float, lam: float = 0.0,
                 user: str = USER, item: str = ITEM, rating: str = RATING) -> DataFrame:
    """Per user: n_u and b_u = sum(r - mu - b_i) / (n_u + lam).

    items holds the movie effects; adaptive execution splits a skewed movie.
    """
    dim = items.select(item, "b_i")
    n = F.count(F.lit(1))
    return (train.select(user, item, rating).join(dim, item, "inner")
            .groupBy(user).agg(
                n.alias("n_u"),
                (F.sum(F.col(rating) - F.lit(mu) - F.col("b_i"))
                 / (n + F.lit(float(lam)))).alias("b_u")))


def item_effects_by_genre(stats: DataFrame, genres: DataFrame, mu: float, lam: float) -> DataFrame:
    """Movie effects shrunk toward what the movie's genres suggest: n_i and b_i.

    stats has n_i and s_i per rated movie (see item_stats), genres an array per movie. A
    genre's effect is that of all ratings of its movies; a movie's prior is the mean over
    its genres, 0 without any, and takes the place of lam ratings. Movies of either table
    are returned, those without ratings with the prior itself.
    """
    shrink = F.lit(float(lam))
    named = genres.select(ITEM, F.explode("genres").alias("genre"))
    n = F.sum("n_i")
    effect = ((F.sum("s_i") - n * F.lit(mu)) / (n + shrink)).alias("effect")
    of_genre = named.join(stats, ITEM).groupBy("genre").agg(effect)
    priors = named.join(of_genre, "genre", "left").groupBy(ITEM).agg(
        F.avg(F.coalesce("effect", F.lit(0.0))).alias("prior"))
    n, prior = F.coalesce("n_i", F.lit(0)), F.coalesce("prior", F.lit(0.0))
    return stats.join(priors, ITEM, "full").select(ITEM, n.alias("n_i"), (
        (F.coalesce("s_i", F.lit(0.0)) - n * F.lit(mu) + shrink * prior) / (n + shrink)).alias("b_i"))


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model: scalars plus two effect tables.

    item_effects has (movie id, n_i, b_i); user_effects has (user id, n_u, b_u) or
    is None for the movie-only model.
    """

    mu: float
    lam: float
    item_effects: DataFrame
    user_effects: DataFrame | None
    c: float = 0.0
    bounds: tuple[float, float] | None = None
    user: str = USER
    item: str = ITEM

    def with_scoring(self, c: float = 0.0,
                     bounds: tuple[float, float] | None = None) -> "BiasModel":
        return replace(self, c=c, bounds=bounds)


def fit(train: DataFrame, lam: float = 0.0, users: bool = True,
        work_dir: str | None = None, mu: float | None = None,
        user: str = USER, item: str = ITEM, rating: str = RATING) -> BiasModel:
    """Fit mu, then movie effects, then user effects on the movie residual.

    The per-movie sums are aggregated once and give both mu and the movie effects,
    so the training rows are read twice in all (movie sums, then the user pass).
    The effect tables are written under work_dir (a fresh folder under the shared
    checkpoint folder when omitted) so later joins read small Parquet tables of
    known size instead of re-running the aggregates.
    """
    spark = train.sparkSession
    base = work_dir or new_run_dir(spark, "bias_model")
    stats = stage(item_stats(train, item, rating), f"{base}/item_stats")
    mu = mean_from_stats(stats) if mu is None else mu
    items = lookup(stage(effects_from_stats(stats, mu, lam, item), f"{base}/item_effects"))
    users_df = None
    if users:
        users_df = stage(user_effects(train, items, mu, lam, user, item, rating),
                         f"{base}/user_effects")
    return BiasModel(mu, float(lam), items, users_df,
                     user=user, item=item)


def _join_effects(rows: DataFrame, model: BiasModel, how: str) -> DataFrame:
    items = model.item_effects.select(model.item, "b_i")
    out = rows.join(items, model.item, how)
    if model.user_effects is not None:
        users = model.user_effects.select(model.user, "b_u")
        out = out.join(users, model.user, how)
    return out


def predict(rows: DataFrame, model: BiasModel, known_only: bool = False,
            c: float | None = None, bounds: tuple[float, float] | None = None,
            use_users: bool = True) -> DataFrame:
    """Add b_i, b_u, raw and prediction to rows.

    c and bounds default to the model's. Rows with an unseen movie or user get a
    null prediction, or are dropped with known_only=True. use_users=False scores
    the movie-only model mu + b_i.
    """
    c = model.c if c is None else c
    bounds = model.bounds if bounds is None else bounds
    m = model if use_users else replace(model, user_effects=None)
    out = _join_effects(rows, m, "inner" if known_only else "left")
    mu = F.lit(model.mu)
    if m.user_effects is None:
        out = out.withColumn("b_u", F.lit(None).cast("double"))
        raw = mu + F.col("b_i")
    else:
        raw = mu + F.col("b_i") + F.col("b_u")
        if c:
            raw = raw + F.lit(float(c)) * F.col("b_u") * F.col("b_i")
    out = out.withColumn("raw", raw)
    pred = clamp(F.col("raw"), *bounds) if bounds else F.col("raw")
    return out.withColumn("prediction", pred)


def rmse(scored: DataFrame, label: str = RATING, prediction: str = "prediction") -> DataFrame:
    """One row: n and rmse, null when any prediction is missing."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      rmse_of(F.col(label), F.col(prediction)).alias("rmse"))


def rmse_value(scored: DataFrame, label: str = RATING,
               prediction: str = "prediction") -> float | None:
    row = rmse(scored, label, prediction).first()
    return None if row["rmse"] is None else float(row["rmse"])


def save_model(model: BiasModel, path: str) -> None:
    """Write the model as three Parquet tables: params, item_effects, user_effects."""
    spark = model.item_effects.sparkSession
    lower, upper = model.bounds if model.bounds else (None, None)
    params = spark.createDataFrame(
        [(model.mu, model.lam, model.c, lower, upper, model.user, model.item)],
        "mu double, lambda double, c double, lower double, upper double, "
        "user_col string, item_col string")
    params.coalesce(1).write.parquet(f"{path}/params")
    model.item_effects.write.parquet(f"{path}/item_effects")
    if model.user_effects is not None:
        model.user_effects.write.parquet(f"{path}/user_effects")


def load_model(spark, path: str) -> BiasModel:
    """Read a model written by save_model."""
    p = spark.read.parquet(f"{path}/params").first()
    items = lookup(spark.read.parquet(f"{path}/item_effects"))
    users = None
    if path_exists(spark, f"{path}/user_effects"):
        users = spark.read.parquet(f"{path}/user_effects")
    bounds = None if p["lower"] is None else (p["lower"], p["upper"])
    return BiasModel(p["mu"], p["lambda"], items, users,
                     c=p["c"], bounds=bounds, user=p["user_col"], item=p["item_col"])
