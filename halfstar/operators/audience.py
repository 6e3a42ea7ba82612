"""Who rates what, when and how: sessions, trends, tastes and what explains a rating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.time import timestamp_at, utc_date, utc_year
from halfstar.operators.cleaning import is_valid_rating_row, latest_per_pair

SESSION_GAP_MICROS = 3_600_000_000
TASK_RATINGS = 400_000   # ratings that a task sorts into sessions, about
NO_GENRES = ("", "(no genres listed)")


def release_year(title: Column) -> Column:
    """The four digits in parentheses that end a title, null if there are none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def _join_up(pieces: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Join pieces (first, last, n, total; times in microseconds) no further apart than the gap."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    apart = F.col("first") - F.lag("last").over(in_order) > SESSION_GAP_MICROS
    return (pieces.repartition(tasks, *keys).withColumn("starts", F.coalesce(apart.cast("int"), F.lit(0)))
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy(*keys, "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("n").alias("n"), F.sum("total").alias("total")).drop("session"))


def rating_sessions(ratings: DataFrame) -> DataFrame:
    """Each user's rating events, split where more than an hour passes between two.

    Events are first joined up within a day and then across days. A user has at most
    24 pieces a day, so even one with very many ratings is a small group in the end.
    Sorting and adding up take some 400 bytes a rating, so tasks are as many as the ratings need.
    """
    tasks = ratings.count() // TASK_RATINGS + 1
    at = F.unix_micros("ts")
    events = (ratings.where(is_valid_rating_row()).select("user_id", "movie_id", "ts", "rating").distinct()
              .select("user_id", utc_date(F.col("ts")).alias("day"), at.alias("first"), at.alias("last"),
                      F.lit(1).alias("n"), F.col("rating").alias("total")))
    return _join_up(_join_up(events, tasks, "user_id", "day"), tasks, "user_id").select(
        "user_id", F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), F.col("n").alias("n_ratings"),
        ((F.col("last") - F.col("first")) / 1e6).alias("duration_seconds"),
        (F.col("total") / F.col("n")).alias("mean_rating"))


def retention(ratings: DataFrame, since: int = 1996) -> DataFrame:
    """Per month in which users began, and months since then: how many of them rated.

    A month counts for a user if it has a valid rating; those from before the year since
    have a broken time. Ratings are reduced to one row per user and month first, so a
    very active user is as small a group as any other.
    """
    day = utc_date(F.col("ts"))
    active = ratings.where(is_valid_rating_row() & (F.col("ts") >= timestamp_at(since))).select(
        "user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    began = F.min("month").over(Window.partitionBy("user_id"))
    counts = active.withColumn("began", began).groupBy("began", (F.col("month") - F.col("began")).alias("months_since")).agg(
        F.count("*").alias("n_active"))
    users = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("began"))
    return counts.withColumn("n_users", users).select(
        F.make_date(F.floor(F.col("began") / 12).cast("int"), F.col("began") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_since", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("share"))


def popularity_by_year(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie and UTC year: ratings, their mean and the years since the release."""
    yearly = rows.groupBy("movie_id", utc_year(F.col("ts")).alias("year")).agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    released = movies.select("movie_id", release_year(F.col("title")).alias("released"))
    return yearly.join(released, "movie_id", "left").select(
        "movie_id", "year", "n", "mean_rating", (F.col("year") - F.col("released")).alias("years_since_release"))


def genres_of(movies: DataFrame) -> DataFrame:
    """movie_id and genres, the distinct lower-case names of each movie's genres."""
    names = F.transform(F.split("genres", r"\|"), lambda g: F.lower(F.trim(g)))
    return movies.select("movie_id", F.array_except(names, F.array(*map(F.lit, NO_GENRES))).alias("genres"))


def genre_taste(scored: DataFrame, movies: DataFrame, lam: float) -> DataFrame:
    """Per user and genre: ratings, their mean and the shrunk mean of what the model leaves over.

    scored has user_id, movie_id, rating and residual.
    """
    return (scored.join(genres_of(movies), "movie_id").withColumn("genre", F.explode("genres")).groupBy("user_id", "genre")
            .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
                 (F.sum("residual") / (F.count("*") + F.lit(lam))).alias("taste")))


def explained_shares(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Per variable: its values, and the share of the variance that its group means hold.

    scored has user_id, movie_id, ts, rating and residual. A missing value is a value
    too. Movie sums give those of genres and release years, so the ratings are
    aggregated three times for five variables.
    """
    whole = scored.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("rating", "residual")
                         for f in (F.avg, F.var_pop))).first()

    def sums(rows: DataFrame, key: str | Column) -> DataFrame:
        return rows.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n", "rating", "residual")))

    def share(column: str) -> Column:
        mean, variance = whole[f"avg_{column}"], whole[f"var_pop_{column}"]
        if not variance:
            return F.lit(None).cast("double")
        n = F.col("n")
        return F.sum(n * F.pow(F.col(column) / n - mean, 2)) / F.sum(n) / variance

    rows = scored.withColumn("n", F.lit(1))
    by_movie = sums(rows, "movie_id").join(movies.select(
        "movie_id", "genres", release_year(F.col("title")).alias("release_year")), "movie_id", "left")
    groups = {"user_id": sums(rows, "user_id"), "movie_id": by_movie,
              "rating_year": sums(rows, utc_year(F.col("ts"))),
              "genres": sums(by_movie, "genres"), "release_year": sums(by_movie, "release_year")}
    return reduce(DataFrame.union, (
        table.agg(F.count("*").alias("n_values"), share("rating").alias("of_rating"),
                  share("residual").alias("of_residual"))
        .select(F.lit(name).alias("variable"), "n_values", "of_rating", "of_residual")
        for name, table in groups.items()))


def same_films(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog ids to give up for another id of the same film: movie_id, kept_id.

    Films are the same if their titles agree but for case and extra spaces; blank titles
    match none. The id with the most ratings is kept, of equal ones the smallest.
    """
    title = F.lower(F.regexp_replace(F.trim("title"), " +", " "))
    counts = rows.groupBy("movie_id").agg(F.count("*").alias("n"))
    listed = (movies.select("movie_id", title.alias("film")).where("film != ''")
              .join(counts, "movie_id", "left").fillna(0, ["n"]))
    kept = listed.groupBy("film").agg(F.min(F.struct(-F.col("n"), "movie_id")).alias("best"), F.count("*").alias("ids"))
    return listed.join(kept.where("ids > 1"), "film").select(
        "movie_id", F.col("best.movie_id").alias("kept_id")).where("movie_id != kept_id")


def merge_films(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Ratings under the kept ids: the latest per user and film, and how many it stands for."""
    moved = rows.join(merged, "movie_id", "left").withColumn("movie_id", F.coalesce("kept_id", "movie_id"))
    return latest_per_pair(moved, versions=True).select(
        "user_id", "movie_id", "rating", "ts", F.col("n_versions").alias("n_merged"))
