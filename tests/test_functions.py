"""Column expressions: normal quantile, support buckets, UTC calendar parts."""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from halfstar.functions import log2_bucket, normal_quantile, utc_date, utc_hour, utc_year


def test_normal_quantile_matches_python_statistics(spark):
    ps = [1e-300, 1e-20, 1e-9, 0.001, 0.02, 0.075, 0.25, 0.425, 0.5, 0.6, 0.9, 0.975,
          0.999999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_normal_quantile_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (1.5,)], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    assert got[0] == float("-inf") and got[1] == float("inf")
    assert got[2] is None and got[3] is None


def test_qq_of_five_values(spark):
    from halfstar.operators.reports import qq_points

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "rating double")
    z = [r["z_first"] for r in qq_points(df).orderBy("rating").collect()]
    assert z == pytest.approx([-1.179761, -0.497201, 0.0, 0.497201, 1.179761], abs=1e-6)


def test_log2_bucket_is_exact_at_powers_of_two(spark):
    ns = [1, 2, 3, 4, 7, 8, 1023, 1024, 1025, 2**40, 2**40 - 1]
    df = spark.createDataFrame([(n,) for n in ns], "n long")
    got = [r[0] for r in df.select(log2_bucket(F.col("n"))).collect()]
    assert got == [n.bit_length() - 1 for n in ns]


def test_utc_parts_ignore_session_zone(spark):
    ts = dt.datetime(2007, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_year(F.col("ts")).alias("y"),
                        F.unix_seconds(utc_hour(F.col("ts"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["d"] == dt.date(2007, 12, 31) and row["y"] == 2007
    assert row["h"] == int(dt.datetime(2007, 12, 31, 23, tzinfo=dt.timezone.utc).timestamp())
