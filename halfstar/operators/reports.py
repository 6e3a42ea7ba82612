"""Profiles, rankings and diagnostics over ratings.

All of them are grouped aggregates combined map-side; rankings are
`orderBy(...).limit(k)` (a per-partition top-k and one small merge), and the rank
column is numbered on the k surviving rows only. Catalog lookups for a top-k join
the k rows, a side of known size, to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.normal import normal_quantile
from halfstar.functions.ratings import log2_bucket
from halfstar.functions.time import utc_date, utc_year

USER, ITEM, RATING = "user_id", "movie_id", "rating"


def profile(ratings: DataFrame) -> DataFrame:
    """One row over all rows: n_rows, n_columns, n_zero, n_missing, n_movies, n_users."""
    r = F.col(RATING)
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(ratings.columns)).cast("int").alias("n_columns"),
        F.count_if(r == 0).alias("n_zero"),
        F.count_if(r.isNull() | F.isnan(r)).alias("n_missing"),
        F.count_distinct(ITEM).alias("n_movies"),
        F.count_distinct(USER).alias("n_users"),
    )


def with_titles(rows: DataFrame, movies: DataFrame, cols: tuple[str, ...] = ("title",),
                small: bool = False) -> DataFrame:
    """Left-join catalog columns onto rows by movie_id; rows without a match keep nulls.

    small=True says rows has a proven small size (a top-k), so it is broadcast and
    the catalog streams past it.
    """
    catalog = movies.select(ITEM, *cols)
    if small:
        return catalog.join(F.broadcast(rows), ITEM, "right")
    return rows.join(catalog, ITEM, "left")


def enrich(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with title and genres of their movie (null when the catalog lacks it)."""
    return with_titles(rows, movies, ("title", "genres"))


def item_titles(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct movie_id among rows with its catalog title (null when missing)."""
    ids = rows.select(ITEM).distinct()
    return with_titles(ids, movies).select(ITEM, "title")


def _ranked(top: DataFrame, order_cols: list) -> DataFrame:
    """Number the rows of an already limited table 1..k in order."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def most_rated_items(rows: DataFrame, movies: DataFrame, min_count: int = 2000,
                     k: int = 10) -> DataFrame:
    """rank, movie_id, title, n: the k most-rated movies with more than min_count rows."""
    counts = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(ITEM).asc()]
    top = counts.where(F.col("n") > min_count).orderBy(*order).limit(k)
    titled = with_titles(top, movies, small=True)
    return _ranked(titled, order).select("rank", ITEM, "title", "n")


def rating_histogram(rows: DataFrame, k: int = 10) -> DataFrame:
    """rank, rating, n: the k most frequent rating values, ties by ascending rating."""
    counts = rows.groupBy(RATING).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(RATING).asc()]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", RATING, "n")


def top_items(effects: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """rank, movie_id, title, b_i, n: the k largest effects, ties by ascending movie_id."""
    order = [F.col("b_i").desc(), F.col(ITEM).asc()]
    top = effects.select(ITEM, "b_i", F.col("n_i").alias("n")).orderBy(*order).limit(k)
    titled = with_titles(top, movies, small=True)
    return _ranked(titled, order).select("rank", ITEM, "title", "b_i", "n")


def shrinkage_table(train: DataFrame, mu: float, lam: float = 4.0) -> DataFrame:
    """Per movie: b_raw (lambda 0), b_reg (lambda lam), n_i and sqrt_n, in one aggregate."""
    n = F.count(F.lit(1))
    dev = F.sum(F.col(RATING) - F.lit(mu))
    return train.groupBy(ITEM).agg(
        (dev / n).alias("b_raw"),
        (dev / (n + F.lit(float(lam)))).alias("b_reg"),
        n.alias("n_i"),
    ).withColumn("sqrt_n", F.sqrt(F.col("n_i").cast("double")))


def shrinkage_from_stats(stats: DataFrame, mu: float, lam: float = 4.0) -> DataFrame:
    """shrinkage_table from per-movie (n_i, s_i) sums: no further pass over ratings."""
    n = F.col("n_i")
    dev = F.col("s_i") - n * F.lit(mu)
    return stats.select(ITEM, (dev / n).alias("b_raw"),
                        (dev / (n + F.lit(float(lam)))).alias("b_reg"), "n_i",
                        F.sqrt(n.cast("double")).alias("sqrt_n"))


def qq_points(rows: DataFrame, col: str = RATING) -> DataFrame:
    """Normal Q-Q data, one row per distinct value instead of one per rating.

    Sorted values take consecutive ranks 1..n (ties too); rank i maps to the
    normal quantile of (i - a) / (n + 1 - 2a), a = 3/8 for n <= 10, else 1/2.
    Output: value, count, first_rank, last_rank, z_first, z_last.
    """
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct value: a handful on a rating scale.
    running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("last_rank", F.sum("count").over(running))
              .withColumn("n", F.sum("count").over(Window.partitionBy())))
    a = F.when(F.col("n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))

    def z(rank):
        return normal_quantile((rank - a) / (F.col("n") + F.lit(1.0) - F.lit(2.0) * a))

    first = F.col("last_rank") - F.col("count") + F.lit(1)
    return ranked.select(
        col, "count", first.alias("first_rank"), "last_rank",
        z(first.cast("double")).alias("z_first"),
        z(F.col("last_rank").cast("double")).alias("z_last"),
    )


# Standard normal quartiles: the 25% and 75% points.
Z25, Z75 = -0.6744897501960817, 0.6744897501960817


def qq_line(rows: DataFrame, col: str = RATING) -> DataFrame:
    """One row: q25, q75 (linear interpolation), slope and intercept of the Q-Q line."""
    q = rows.agg(F.percentile(col, [0.25, 0.75]).alias("q"))
    q25, q75 = F.col("q")[0], F.col("q")[1]
    slope = (q75 - q25) / F.lit(Z75 - Z25)
    return q.select(q25.alias("q25"), q75.alias("q75"), slope.alias("slope"),
                    (q25 - slope * F.lit(Z25)).alias("intercept"))


def user_rating_stats(rows: DataFrame) -> DataFrame:
    """Per user: n, mean_rating, sd_rating (sample; null for one rating), first_ts, last_ts."""
    return rows.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(RATING).alias("mean_rating"),
        F.stddev_samp(RATING).alias("sd_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_rating_stats(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: title, n, mean_rating, sd_rating (sample; null for one rating)."""
    stats = rows.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(RATING).alias("mean_rating"),
        F.stddev_samp(RATING).alias("sd_rating"),
    )
    return with_titles(stats, movies).select(ITEM, "title", "n", "mean_rating", "sd_rating")


def support_distribution(rows: DataFrame, key: str, count_name: str) -> DataFrame:
    """bucket, count_name, n_ratings: keys per floor(log2(rows per key)) bucket."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy(log2_bucket(F.col("n")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias(count_name), F.sum("n").alias("n_ratings")))


def ratings_per_year(rows: DataFrame) -> DataFrame:
    """Per UTC year of ts: n, n_users, n_movies (distinct), mean_rating.

    Distinct counts are two-level aggregates (year and id first), so a year with
    one very active user or movie is not gathered into one task.
    """
    y = rows.select(utc_year(F.col("ts")).alias("year"), USER, ITEM, RATING)
    base = y.groupBy("year").agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(RATING).alias("mean_rating"))
    users = (y.select("year", USER).distinct().groupBy("year")
             .agg(F.count(F.lit(1)).alias("n_users")))
    movies = (y.select("year", ITEM).distinct().groupBy("year")
              .agg(F.count(F.lit(1)).alias("n_movies")))
    return (base.join(users, "year").join(movies, "year")
            .select("year", "n", "n_users", "n_movies", "mean_rating"))


def half_star_share_by_year(rows: DataFrame) -> DataFrame:
    """Per UTC year: n, n_half (ratings that are not whole numbers), share."""
    r = F.col(RATING)
    return (rows.groupBy(utc_year(F.col("ts")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(r != F.floor(r)).alias("n_half"))
            .withColumn("share", F.col("n_half") / F.col("n")))


def daily_top_movies(rows: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day: the k movies with most rows, ties by ascending movie_id.

    The window runs over the (day, movie) counts, so a day's partition holds at
    most one row per movie rated that day.
    """
    counts = rows.groupBy(utc_date(F.col("ts")).alias("day"), ITEM).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col(ITEM).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", ITEM, "n"))


def orphan_ratings(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies rated but missing from the catalog: movie_id, n, first_ts, last_ts."""
    per_movie = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"),
                                       F.min("ts").alias("first_ts"),
                                       F.max("ts").alias("last_ts"))
    return per_movie.join(movies.select(ITEM), ITEM, "left_anti")


def late_arrival_report(ratings: DataFrame) -> DataFrame:
    """Per UTC year of ts over rows with ts: n, n_late_day, n_late_30d, max_lag_seconds."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("ts")
    day = 86_400_000_000
    return (ratings.where(F.col("ts").isNotNull())
            .groupBy(utc_year(F.col("ts")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(lag > F.lit(day)).alias("n_late_day"),
                 F.count_if(lag > F.lit(30 * day)).alias("n_late_30d"),
                 F.floor(F.max(lag) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds")))
