"""The dense core of the ratings, where every user and every movie has enough of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import new_run_dir, stage

USER, ITEM = "user_id", "movie_id"


def dense_core(rows: DataFrame, least: int = 20) -> DataFrame:
    """The largest part of rows in which each user and each movie has at least least rows.

    Users and movies with fewer are dropped in turn until there are none. Only the counts
    of both sides are kept and written each time: what a dropped user had rated is taken
    off the counts of its movies, and the other way round, so the ratings themselves are
    read but never moved or written. rows has one row per user and movie, and should be a
    stored table. Adds n_user and n_movie, the counts within the core.
    """
    base = new_run_dir(rows.sparkSession, "dense_core")
    left = {side: stage(rows.groupBy(side).agg(F.count("*").alias("n")), f"{base}/{side}") for side in (USER, ITEM)}
    side, other, settled, step = USER, ITEM, 0, 0
    while settled < 2:
        few = left[side].where(F.col("n") < least).select(side)
        if few.isEmpty():
            settled += 1
        else:
            settled, step = 1, step + 1
            lost = rows.join(few, side, "left_semi").groupBy(other).agg(F.count("*").alias("lost"))
            left[side] = left[side].where(F.col("n") >= least)
            left[other] = stage(left[other].join(lost, other, "left").select(
                other, (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")), f"{base}/step_{step}")
        side, other = other, side
    return rows.join(left[USER].withColumnRenamed("n", "n_user"), USER).join(
        left[ITEM].withColumnRenamed("n", "n_movie"), ITEM).select(*rows.columns, "n_user", "n_movie")
