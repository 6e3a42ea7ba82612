"""Validation, de-duplication and the current rating per user and movie.

The rating history is dirty: repeated rows, re-sent rows, re-ratings, null keys,
off-grid and NaN ratings. Every downstream job works on the *current ratings*:
rows with user, movie and time present and a half-star rating, reduced to one row
per (user, movie) -- the latest rating time wins, ties go to the higher rating.

The reduction is one hash aggregate on the pair key: the maximum of one long that
packs (ts, rating), combined map-side. It never gathers a hot movie or user into
one task, because the key includes both ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_half_star

KEYS = ("user_id", "movie_id")


def is_valid_rating_row(user: str = "user_id", item: str = "movie_id",
                        rating: str = "rating", ts: str = "ts") -> Column:
    """Ids and time present, rating one of the half stars (never null)."""
    return (F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(ts).isNotNull()
            & F.coalesce(is_half_star(F.col(rating)), F.lit(False)))


def invalid_reason(user: str = "user_id", item: str = "movie_id",
                   rating: str = "rating", ts: str = "ts") -> Column:
    r = F.col(rating)
    return (F.when(F.col(user).isNull(), F.lit("null_user"))
            .when(F.col(item).isNull(), F.lit("null_movie"))
            .when(F.col(ts).isNull(), F.lit("null_ts"))
            .when(r.isNull(), F.lit("null_rating"))
            .when(F.isnan(r), F.lit("nan_rating"))
            .when(~is_half_star(r), F.lit("off_grid_rating")))


def latest_key(ts: Column, rating: Column, *flags: Column) -> Column:
    """One long that orders like (ts, rating, *flags): ts in microseconds shifted
    left, then the half-star index (rating * 2, 1..10) in 4 bits, then one bit per
    flag. Taking its maximum is a fixed-width aggregate, which Spark runs as a
    hash aggregate combined map-side, unlike a maximum over a struct."""
    key = F.shiftleft(F.unix_micros(ts), 4) + (rating * F.lit(2)).cast("long")
    for flag in flags:
        key = F.shiftleft(key, 1) + flag.cast("long")
    return key


def unpack_latest(key: Column, n_flags: int = 0) -> dict[str, Column]:
    """Inverse of latest_key: ts, rating and the flags (last flag first bit)."""
    out: dict[str, Column] = {}
    for i in reversed(range(n_flags)):
        out[f"flag{i}"] = F.shiftright(key, n_flags - 1 - i).bitwiseAND(F.lit(1)) == 1
    base = F.shiftright(key, n_flags)
    out["ts"] = F.timestamp_micros(F.shiftright(base, 4))
    out["rating"] = base.bitwiseAND(F.lit(15)).cast("double") / F.lit(2.0)
    return out


def latest_per_pair(rows: DataFrame, keys: tuple[str, ...] = KEYS,
                    rating: str = "rating", ts: str = "ts",
                    versions: bool = False, ranges: int | None = None) -> DataFrame:
    """One row per key: the latest ts, ties to the higher rating.

    rating must be a half-star value. With versions=True also n_versions, the
    number of input rows of the key. With ranges the rows are dealt to so many tasks
    by ranges of the keys instead of their hash: a user's rows then lie together, in
    as many tasks as they need. Repeats of a pair are then not combined before they move.
    """
    rows = rows.select(*keys, latest_key(F.col(ts), F.col(rating)).alias("_w"))
    if ranges:
        rows = rows.repartitionByRange(ranges, *keys)
    aggs = [F.max("_w").alias("_w")]
    if versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    out = rows.groupBy(*keys).agg(*aggs)
    parts = unpack_latest(F.col("_w"))
    cols = [*keys, parts["rating"].alias(rating), parts["ts"].alias(ts)]
    if versions:
        cols.append("n_versions")
    return out.select(*cols)


def current_ratings(ratings: DataFrame, versions: bool = False,
                    ranges: int | None = None) -> DataFrame:
    """The current valid rating of each (user_id, movie_id): user_id, movie_id, rating, ts."""
    return latest_per_pair(ratings.where(is_valid_rating_row()), versions=versions, ranges=ranges)


@dataclass(frozen=True)
class CleanRatings:
    current: DataFrame
    quarantine: DataFrame


def clean_ratings(ratings: DataFrame) -> CleanRatings:
    """Current ratings with their version counts, and the invalid rows with a reason.

    Superseded, repeated and re-sent rows are dropped silently; rows failing
    validation go to the quarantine.
    """
    current = current_ratings(ratings, versions=True)
    quarantine = (ratings.where(~is_valid_rating_row())
                  .withColumn("reason", invalid_reason()))
    return CleanRatings(current, quarantine)


QUALITY_ISSUES = ("null_user", "null_movie", "null_ts", "null_rating", "nan_rating",
                  "off_grid_rating", "exact_repeat", "resent", "rerated",
                  "unknown_movie")


def _issue_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).cast("long").alias("n"))
                      for n in names])
    return one_row.select(F.inline(pairs))


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Row counts of each defect in the raw history: issue, n (all ten issues).

    Copies are counted by all five columns first, each task adding up its own, and
    only these counts are grouped further, so a pair with very many rows is spread
    by its times before it comes together.
    """
    r = F.col("rating")
    simple = ratings.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("movie_id").isNull()).alias("null_movie"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(F.isnan(r)).alias("nan_rating"),
        F.count_if(r.isNotNull() & ~F.isnan(r) & ~is_half_star(r)).alias("off_grid_rating"),
    )
    cols = ["user_id", "movie_id", "rating", "ts", "ingested_at"]
    full = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    no_arrival = full.groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("copies").alias("copies"))
    per_pair = no_arrival.groupBy("user_id", "movie_id").agg(
        F.sum("copies").alias("copies"), F.sum("arrivals").alias("arrivals"),
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("ts").alias("n_ts"))
    keyed = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    repeats = per_pair.agg(
        (F.sum("copies") - F.sum("arrivals")).alias("exact_repeat"),
        (F.sum("arrivals") - F.sum("ratings")).alias("resent"),
        F.count_if(keyed & (F.col("n_ts") > 1)).alias("rerated"))
    per_movie = (ratings.where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    unknown = (per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")
               .agg(F.sum("n").alias("unknown_movie")))
    parts = [
        _issue_rows(simple, list(QUALITY_ISSUES[:6])),
        _issue_rows(repeats, ["exact_repeat", "resent", "rerated"]),
        _issue_rows(unknown, ["unknown_movie"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("issue", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
