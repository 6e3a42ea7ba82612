"""Rating-scale expressions: validity, clamping, error and support buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid star values: half stars from 0.5 to 5.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_half_star(rating: Column) -> Column:
    """True for one of the ten half-star values; false for NaN, null is null."""
    return rating.isin(HALF_STARS)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Bound value to [lower, upper]; a null value stays null.

    Written as a conditional rather than greatest/least, which would turn a null
    into a bound.
    """
    return (F.when(value < F.lit(lower), F.lit(lower))
            .when(value > F.lit(upper), F.lit(upper))
            .otherwise(value))


def rmse_of(label: Column, prediction: Column) -> Column:
    """Aggregate: root mean squared error, null when any label or prediction is null."""
    missing = F.count_if(label.isNull() | prediction.isNull())
    return F.when(missing > 0, F.lit(None).cast("double")).otherwise(
        F.sqrt(F.avg(F.pow(label - prediction, 2))))


def log2_bucket(n: Column) -> Column:
    """floor(log2(n)) for n >= 1, exact: bucket k holds 2^k to 2^(k+1) - 1."""
    return (F.length(F.bin(n)) - 1).cast("int")
