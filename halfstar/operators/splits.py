"""Holdouts: time cut-off, quantile-stratified exact draws, repair and cold-start drop.

The stratified draw holds out exactly ceil(n_s * p) rows of each rating stratum,
chosen by a seeded hash of the row key, so the same input and seed give the same
rows whatever the row order or partitioning. Instead of ranking every row of a
stratum in one window (which would put a whole stratum through one task), rows
are counted per (stratum, hash bucket); whole buckets below the quota are taken,
and only the one boundary bucket per stratum is ranked.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.time import timestamp_at

KEYS = ("user_id", "movie_id")
# Hash buckets per stratum: 2^bits with bits chosen so a bucket holds about
# BUCKET_ROWS rows, at most 2^MAX_BUCKET_BITS buckets. Only the boundary bucket of
# each stratum is ranked; the selected rows do not depend on the bucket count. Every
# task sends a count for each bucket, so there must be far fewer buckets than rows.
BUCKET_ROWS = 16384
MAX_BUCKET_BITS = 16


def bucket_bits(n_rows: int) -> int:
    bits = max(1, (max(n_rows, 1) // BUCKET_ROWS).bit_length())
    return min(MAX_BUCKET_BITS, bits)


def before(rows: DataFrame, year: int, ts: str = "ts") -> tuple[DataFrame, DataFrame]:
    """Rows with ts before UTC midnight of 1 January of year, and the rest."""
    cut = timestamp_at(year)
    return rows.where(F.col(ts) < cut), rows.where(F.col(ts) >= cut)


def _key_set(rows: DataFrame, key: str, flag: str) -> DataFrame:
    return rows.select(key).distinct().withColumn(flag, F.lit(True))


def flag_known(holdout: DataFrame, train: DataFrame, user: str = "user_id",
               item: str = "movie_id") -> DataFrame:
    """holdout plus known_user and known_item: whether the id occurs in train."""
    out = (holdout.join(_key_set(train, user, "known_user"), user, "left")
           .join(_key_set(train, item, "known_item"), item, "left"))
    return (out.withColumn("known_user", F.coalesce("known_user", F.lit(False)))
            .withColumn("known_item", F.coalesce("known_item", F.lit(False))))


def drop_cold_start(train: DataFrame, holdout: DataFrame, user: str = "user_id",
                    item: str = "movie_id") -> DataFrame:
    """Holdout rows whose user and movie both occur in train; others are dropped."""
    return (holdout.join(train.select(user).distinct(), user, "left_semi")
            .join(train.select(item).distinct(), item, "left_semi"))


def repair_holdout(train: DataFrame, holdout: DataFrame, user: str = "user_id",
                   item: str = "movie_id") -> DataFrame:
    """Holdout rows plus moved: true when the user or movie is unknown to train.

    Membership is tested against train as it was before any row moved; callers
    send moved rows to the training side, so no row is lost.
    """
    flagged = flag_known(holdout, train, user, item)
    return (flagged.withColumn("moved", ~(F.col("known_user") & F.col("known_item")))
            .drop("known_user", "known_item"))


@dataclass(frozen=True)
class Strata:
    """Quantile breaks of a label and the stratum expression they define."""

    breaks: list[float]
    label: str = "rating"

    @property
    def interior(self) -> list[float]:
        return self.breaks[1:-1]

    def column(self) -> Column:
        """Stratum = number of interior breaks strictly below the label."""
        expr = F.lit(0)
        for b in self.interior:
            expr = expr + (F.col(self.label) > F.lit(b)).cast("int")
        return expr.cast("int")

    def bounds(self, stratum: int) -> tuple[float, float]:
        if len(self.breaks) == 1:
            return self.breaks[0], self.breaks[0]
        return self.breaks[stratum], self.breaks[stratum + 1]


def quantile_strata(rows: DataFrame, label: str = "rating") -> Strata:
    """Breaks: distinct values of the 0/25/50/75/100% quantiles (linear interpolation).

    Spark's exact percentile keeps one counter per distinct value, which is tiny
    for a rating scale.
    """
    qs = rows.agg(F.percentile(label, [0.0, 0.25, 0.5, 0.75, 1.0])).first()[0]
    if qs is None:
        raise ValueError("cannot stratify an empty table")
    return Strata(sorted(set(float(q) for q in qs)), label)


def strata_table(rows: DataFrame, p: float = 0.1, label: str = "rating",
                 strata: Strata | None = None) -> DataFrame:
    """One row per non-empty stratum: stratum, lower, upper, n, quota = ceil(n * p)."""
    strata = strata or quantile_strata(rows, label)
    counts = rows.groupBy(strata.column().alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"))
    frac = Fraction(str(p))
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for s in range(max(1, len(strata.breaks) - 1)):
        lo, hi = strata.bounds(s)
        lower = F.when(F.col("stratum") == s, F.lit(lo)).otherwise(lower)
        upper = F.when(F.col("stratum") == s, F.lit(hi)).otherwise(upper)
    quota = F.floor((F.col("n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                    / F.lit(frac.denominator)).cast("long")
    return counts.select("stratum", lower.alias("lower"), upper.alias("upper"), "n",
                         quota.alias("quota"))


def _seeded_hash(seed: int, keys: tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def stratified_split(rows: DataFrame, p: float, seed: int, label: str = "rating",
                     keys: tuple[str, ...] = KEYS,
                     strata: Strata | None = None) -> DataFrame:
    """rows plus stratum and is_holdout: exactly ceil(n_s * p) held out per stratum.

    keys must identify a row. Rows are ordered within a stratum by
    (xxhash64(seed, keys), keys); the first quota rows are held out. rows is read
    several times (a count, the bucket counts and the draw), so pass a staged
    table.
    """
    strata = strata or quantile_strata(rows, label)
    frac = Fraction(str(p))
    h = _seeded_hash(seed, keys)
    bits = bucket_bits(rows.count())
    tagged = rows.withColumns({
        "stratum": strata.column(),
        "_h": h,
        "_b": F.shiftright(h, 64 - bits),
    })
    buckets = tagged.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_stratum = Window.partitionBy("stratum").orderBy("_b")
    cum = buckets.withColumn("_cum", F.sum("_c").over(
        per_stratum.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = buckets.groupBy("stratum").agg(F.sum("_c").alias("_n"))
    quota = F.floor((F.col("_n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                    / F.lit(frac.denominator))
    boundary_rows = (cum.join(totals, "stratum")
                     .where(F.col("_cum") >= quota)
                     .groupBy("stratum")
                     .agg(F.min(F.struct("_b", (quota - (F.col("_cum") - F.col("_c")))
                                         .alias("_need"))).alias("_m"))
                     .select("stratum", "_m._b", "_m._need")
                     .collect())
    boundary = {r["stratum"]: (r["_b"], r["_need"]) for r in boundary_rows}
    b_col = F.lit(None).cast("long")
    need_col = F.lit(0).cast("long")
    for s, (b, need) in boundary.items():
        b_col = F.when(F.col("stratum") == s, F.lit(b)).otherwise(b_col)
        need_col = F.when(F.col("stratum") == s, F.lit(need)).otherwise(need_col)
    tagged = tagged.withColumns({"_bb": b_col, "_need": need_col})
    in_boundary = F.col("_b") == F.col("_bb")
    outside = (tagged.where(~in_boundary | F.col("_bb").isNull())
               .withColumn("is_holdout", F.coalesce(F.col("_b") < F.col("_bb"), F.lit(False))))
    order = Window.partitionBy("stratum").orderBy("_h", *keys)
    inside = (tagged.where(in_boundary)
              .withColumn("is_holdout", F.row_number().over(order) <= F.col("_need")))
    return outside.unionByName(inside).drop("_h", "_b", "_bb", "_need")


def sample_rows(rows: DataFrame, n: int, seed: int,
                keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Exactly min(n, |rows|) distinct rows, the same for a seed whatever the layout.

    Rows are ordered by a seeded hash of their key and the first n kept; Spark
    plans this as a per-partition top-n followed by one small merge.
    """
    return (rows.withColumn("_h", _seeded_hash(seed, keys))
            .orderBy("_h", *keys).limit(n).drop("_h"))
