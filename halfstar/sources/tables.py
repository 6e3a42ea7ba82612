"""Typed Parquet readers with declared schemas (no inference).

A data folder holds one Parquet table per name: movie_ratings, movies,
movie_lines and rating_lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from halfstar.session import table_path

MOVIE_RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RATING_LINES_SCHEMA = MOVIE_LINES_SCHEMA


def _load(spark: SparkSession, data_dir: str, name: str,
          schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def load_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "movie_ratings", MOVIE_RATINGS_SCHEMA)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "movies", MOVIES_SCHEMA)


def load_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "movie_lines", MOVIE_LINES_SCHEMA)


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "rating_lines", RATING_LINES_SCHEMA)
