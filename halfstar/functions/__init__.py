"""Column expressions shared by the operators."""

from halfstar.functions.normal import normal_quantile
from halfstar.functions.ratings import (
    HALF_STARS,
    clamp,
    is_half_star,
    log2_bucket,
    rmse_of,
)
from halfstar.functions.time import (
    epoch_seconds,
    timestamp_at,
    utc_date,
    utc_hour,
    utc_year,
)

__all__ = [
    "HALF_STARS", "clamp", "is_half_star", "log2_bucket", "rmse_of",
    "normal_quantile", "epoch_seconds", "timestamp_at", "utc_date", "utc_hour",
    "utc_year",
]
