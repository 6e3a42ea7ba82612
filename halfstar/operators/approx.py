"""Approximate summaries: distinct counts, per-movie quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.time import utc_year

USER, ITEM, RATING = "user_id", "movie_id", "rating"

# Theta sketches of 2^15 entries: exact up to about as many distinct values, and
# within 0.6% (one standard error) beyond.
SKETCH_BITS = 15


def approx_distinct_per_year(rows: DataFrame) -> DataFrame:
    """Per UTC year of ts: n_users and n_movies from theta sketches, and n."""
    distinct = lambda key: F.round(F.theta_sketch_estimate(
        F.theta_sketch_agg(key, SKETCH_BITS))).cast("long")
    return rows.groupBy(utc_year(F.col("ts")).alias("year")).agg(
        distinct(USER).alias("n_users"), distinct(ITEM).alias("n_movies"),
        F.count(F.lit(1)).alias("n"))


def approx_quantiles_per_movie(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: n, q25, q50, q75 from mergeable quantile summaries.

    Each quantile is a rating of that movie whose rank is within n / accuracy of
    p * n; the summaries combine map-side, so a hot movie is merged, not gathered.
    """
    q = F.percentile_approx(RATING, [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(ITEM, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def heavy_hitters(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """movie_id, est_n for every movie holding at least share of all rows.

    Counts per movie are combined map-side, so each task ships at most one
    partial count per movie it saw; the counts are exact, which is within any
    error bound asked of an estimate.
    """
    counts = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("est_n"))
    total = rows.count()
    return counts.where(F.col("est_n") >= F.lit(share * total))
