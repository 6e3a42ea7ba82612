"""The best movies that a user has not rated yet.

For one user a movie's score is a straight line over one value of the movie, such as its
effect: base + slope * value, clamped. All users thus share one order of the movies, and
of its first n + k entries a user who rated n movies has left at least k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.effects import BiasModel
from halfstar.session import ship_package

BLOCK = 1_000_000  # ratings, and movies, that one task holds at a time
UNBOUNDED = (-np.inf, np.inf)
DIGITS = 9  # scores that agree to so many decimals are ties


class Shelf:
    """Movies in the order of their ids, each with a value."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.values = ids[order], values[order]
        rounded = np.round(self.values, 12)
        self._falling = np.argsort(-rounded, kind="stable")
        self._rising = np.argsort(rounded, kind="stable")

    def best(self, base: float, slope: float, bounds: tuple[float, float],
             rated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best movies not in rated; ties go to the lower id."""
        def score(at: np.ndarray | slice) -> np.ndarray:
            return np.clip(base + slope * self.values[at], *bounds)

        enough = len(rated) + k
        at = (self._falling if slope >= 0 else self._rising)[:enough]
        if len(at) < len(self.ids):
            last = score(at[-1:])[0]
            if last in bounds or slope == 0:  # many movies tie here, in the order of their ids
                ties, begin, size = [], 0, 4 * enough
                while begin < len(self.ids) and sum(map(len, ties)) < enough:
                    ties.append(begin + np.flatnonzero(score(slice(begin, begin + size)) == last))
                    begin, size = begin + size, 2 * size
                at = np.concatenate([at[score(at) != last], *ties])
        at = at[~np.isin(self.ids[at], rated)]
        found = score(at)
        first = np.lexsort((at, -np.round(found, DIGITS)))[:k]
        return self.ids[at[first]], found[first]


def best_unrated(users: DataFrame, rated: DataFrame, movies: DataFrame, k: int,
                 bounds: tuple[float, float] = UNBOUNDED) -> DataFrame:
    """The k best movies for each user: user_id, rank, movie_id and score.

    users has user_id, base and slope; rated has user_id and movie_id, each pair once;
    movies has movie_id and value. Users and movies are dealt into blocks, every block
    of users meets every block of movies, and a user's best of each block are ranked.
    """
    n_rated, n_movies = rated.count(), movies.count()
    user_blocks, movie_blocks = n_rated // BLOCK + 1, n_movies // BLOCK + 1

    def block(column: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    lists = rated.groupBy("user_id", block("movie_id", movie_blocks).alias("shelf")).agg(
        F.collect_list("movie_id").alias("rated"))
    readers = (users.withColumn("shelf", every(movie_blocks)).join(lists, ["user_id", "shelf"], "left")
               .select(block("user_id", user_blocks).alias("readers"), "shelf", "user_id", "base", "slope", "rated"))
    shelves = movies.select(every(user_blocks).alias("readers"), block("movie_id", movie_blocks).alias("shelf"),
                            "movie_id", F.col("value").cast("double").alias("value"))

    def choose(people: pa.Table, films: pa.Table) -> pa.Table:
        shelf = Shelf(films["movie_id"].to_numpy(), films["value"].to_numpy())
        ids, scores = [], []
        for base, slope, seen in zip(*(people[c] for c in ("base", "slope", "rated"))):
            seen = seen.values.to_numpy() if seen.is_valid else np.zeros(0, dtype=np.int64)
            found = shelf.best(base.as_py(), slope.as_py(), bounds, seen, k)
            ids.append(found[0])
            scores.append(found[1])
        user = np.repeat(people["user_id"].to_numpy(), [len(x) for x in ids])
        empty = np.zeros(0)
        return pa.table({"user_id": pa.array(user, pa.int64()),
                         "movie_id": pa.array(np.concatenate([empty.astype(np.int64), *ids]), pa.int64()),
                         "score": pa.array(np.concatenate([empty, *scores]), pa.float64())})

    ship_package(users.sparkSession)
    found = readers.groupBy("readers", "shelf").cogroup(shelves.groupBy("readers", "shelf")).applyInArrow(
        choose, "user_id long, movie_id long, score double")
    best_first = Window.partitionBy("user_id").orderBy(F.round("score", DIGITS).desc(), "movie_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "user_id", "rank", "movie_id", "score")


def recommend(model: BiasModel, rated: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog movies that the model expects each of its users to like best."""
    b_u = F.col("b_u")
    users = model.user_effects.select("user_id", (F.lit(model.mu) + b_u).alias("base"),
                                      (1 + F.lit(float(model.c)) * b_u).alias("slope"))
    movies = model.item_effects.join(catalog, "movie_id", "left_semi").select("movie_id", F.col("b_i").alias("value"))
    return best_unrated(users, rated, movies, k, model.bounds or UNBOUNDED)


def recommend_popular(model: BiasModel, rated: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most rated catalog movies that each user has not rated; the score is their count."""
    users = model.user_effects.select("user_id", F.lit(0.0).alias("base"), F.lit(1.0).alias("slope"))
    movies = model.item_effects.join(catalog, "movie_id", "left_semi").select("movie_id", F.col("n_i").alias("value"))
    return best_unrated(users, rated, movies, k)


def hits(recommended: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: n_recommended, how many of them the users rated, and those ratings' mean."""
    seen = recommended.join(ratings.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "left")
    return seen.agg(F.count("*").alias("n_recommended"), F.count("rating").alias("n_hits"),
                    (F.count("rating") / F.nullif(F.count("*"), F.lit(0))).alias("hit_share"),
                    F.avg("rating").alias("mean_rating"))
