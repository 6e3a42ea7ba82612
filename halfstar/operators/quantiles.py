"""Exact quantiles per group, by histograms that are refined around them.

Sorting a group or counting its distinct values would gather it in one task. Here each
pass only counts values in equal bins, combined map-side, and goes on within the bin that
holds the wanted rank. Memory depends on the number of groups and bins, not of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import new_run_dir, stage

BINS = 4096


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """The quantiles of value per group: group and a column for each name in shares.

    A quantile between two values is interpolated linearly, at rank share * (n - 1) from
    0. Rows without a group or a value don't count; value must be finite. rows is read once for each
    pass, some three to five times.
    """
    base = new_run_dir(rows.sparkSession, "quantiles")
    rows = rows.select(group, F.col(value).cast("double").alias("_v")).where(F.col(group).isNotNull() & F.col("_v").isNotNull())
    rank = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("name")) * (F.col("n") - 1)
    wanted = rows.groupBy(group).agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"))
    wanted = stage(wanted.withColumn("name", F.explode(F.array(*map(F.lit, shares)))).withColumn("rank", rank), f"{base}/ranks")
    ends = F.explode(F.array_distinct(F.array(F.floor("rank"), F.ceil("rank"))))
    places = wanted.select(group, ends.alias("place"), F.lit(0).cast("long").alias("below"), "low", "high").distinct()
    up_to = Window.partitionBy(group, "place").orderBy("bin")
    step = 0
    while not places.where("low < high").isEmpty():
        step += 1
        within = F.try_divide(F.col("_v") - F.col("low"), F.col("high") - F.col("low"))
        bins = (rows.join(places, group).where("_v BETWEEN low AND high")
                .groupBy(group, "place", "below", F.least(F.floor(F.coalesce(within, F.lit(0.0)) * BINS), F.lit(BINS - 1)).alias("bin"))
                .agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")))
        reached = bins.withColumn("reach", F.col("below") + F.sum("n").over(up_to))
        places = stage(reached.where("place < reach AND place >= reach - n").select(
            group, "place", (F.col("reach") - F.col("n")).alias("below"), "low", "high"), f"{base}/pass_{step}")
    found = places.select(group, "place", F.col("low").alias("_v"))
    part = F.col("rank") - F.floor("rank")
    weight = F.when(F.col("place") == F.floor("rank"), 1 - part).otherwise(part)
    return (wanted.join(found, group).where("place IN (floor(rank), ceil(rank))").groupBy(group)
            .pivot("name", list(shares)).agg(F.sum(F.col("_v") * weight)))
