"""Parsers for the `::`-delimited export lines of the rating service.

Rating lines are `user_id::movie_id::rating::epoch_seconds`; catalog lines are
`movie_id::title::genres`, where the title may itself hold `:` and the last field
keeps any further `::` text. Parsing is column expressions only, so it runs inside
the scan's generated code; lines that break a rule are kept, with the rule they
broke, in a quarantine table instead of being dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_half_star

# Epoch seconds must lie in [0, this): 2100-01-01T00:00:00Z.
MAX_EPOCH_SECONDS = 4_102_444_800

_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class ParsedLines:
    """Lines that parsed, and the rest with the reason they were rejected."""

    valid: DataFrame
    quarantine: DataFrame


def _strip_line_ends(line: Column, bom: bool) -> Column:
    out = F.regexp_replace(line, "\r\\z", "")
    if bom:
        out = F.regexp_replace(out, "^﻿", "")
    return out


def _digits_to_long(text: Column) -> Column:
    """Digits-only text as a long; null for anything else or an overflow."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def _with_parts(lines: DataFrame, parts: Column) -> DataFrame:
    """lines plus _parts, its split fields.

    The fields are read many times, in filters too. Spark would split the line again for
    each of them if _parts were an ordinary column; it never repeats an explode.
    """
    return lines.select("*", F.explode(F.array(parts)).alias("_parts"))


def rating_fields(parts: Column) -> dict[str, Column]:
    """Typed fields of a rating line's parts and a reason column (null when valid)."""
    n_fields = F.size(parts)
    field = [F.trim(F.get(parts, i)) for i in range(4)]
    user_id = _digits_to_long(field[0])
    movie_id = _digits_to_long(field[1])
    rating = F.when(field[2].rlike(_DECIMAL), field[2].try_cast("double"))
    seconds = _digits_to_long(field[3])
    reason = (
        F.when(n_fields != 4, F.lit("field_count"))
        .when(user_id.isNull() | (user_id <= 0), F.lit("bad_user_id"))
        .when(movie_id.isNull() | (movie_id <= 0), F.lit("bad_movie_id"))
        .when(~F.coalesce(is_half_star(rating), F.lit(False)), F.lit("bad_rating"))
        .when(seconds.isNull() | (seconds >= MAX_EPOCH_SECONDS), F.lit("bad_time"))
    )
    return {
        "user_id": user_id,
        "movie_id": movie_id,
        "rating": rating,
        "ts": F.timestamp_seconds(seconds),
        "reason": reason,
    }


def parse_rating_lines(lines: DataFrame, line_col: str = "line",
                       id_cols: tuple[str, ...] = ("line_id", "batch_id")) -> ParsedLines:
    """Split rating feed lines into typed ratings and quarantined lines.

    A line is valid when, after dropping a trailing carriage return, it has
    exactly four `::` fields which, trimmed of spaces, are a positive user id, a
    positive movie id, one of the ten half-star values written as a decimal
    number, and whole epoch seconds in [0, 4102444800). Every input line lands in
    exactly one of the two outputs; repeated lines stay repeated.
    """
    f = rating_fields(F.col("_parts"))
    parsed = _with_parts(lines, F.split(_strip_line_ends(F.col(line_col), bom=False), "::", -1)).select(
        *id_cols,
        F.col(line_col),
        f["user_id"].alias("user_id"),
        f["movie_id"].alias("movie_id"),
        f["rating"].alias("rating"),
        f["ts"].alias("ts"),
        f["reason"].alias("reason"),
    )
    valid = parsed.where(F.col("reason").isNull()).select(
        *id_cols, "user_id", "movie_id", "rating", "ts")
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        *id_cols, F.col(line_col), "reason")
    return ParsedLines(valid, quarantine)


def movie_fields(parts: Column) -> dict[str, Column]:
    """Fields of a catalog line's parts by the three-field rule, and a reason column."""
    movie_id = _digits_to_long(F.trim(F.get(parts, 0)))
    return {
        "movie_id": movie_id,
        "title": F.coalesce(F.get(parts, 1), F.lit("")),
        "genres": F.coalesce(F.get(parts, 2), F.lit("")),
        "reason": F.when(movie_id.isNull() | (movie_id <= 0), F.lit("bad_movie_id")),
    }


def parse_movie_lines(lines: DataFrame, line_col: str = "line",
                      id_cols: tuple[str, ...] = ("line_id", "batch_id")) -> ParsedLines:
    """Split catalog change lines into movie_id, title and genres.

    A leading byte-order mark and a trailing carriage return are dropped, then the
    line splits on `::` into at most three fields: the third keeps any further
    `::` text and missing fields become ''. The first field, trimmed, must be a
    positive integer; title and genres are kept exactly as written.
    """
    f = movie_fields(F.col("_parts"))
    parsed = _with_parts(lines, F.split(_strip_line_ends(F.col(line_col), bom=True), "::", 3)).select(
        *id_cols, F.col(line_col),
        f["movie_id"].alias("movie_id"),
        f["title"].alias("title"),
        f["genres"].alias("genres"),
        f["reason"].alias("reason"),
    )
    valid = parsed.where(F.col("reason").isNull()).select(
        *id_cols, "movie_id", "title", "genres")
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        *id_cols, F.col(line_col), "reason")
    return ParsedLines(valid, quarantine)


def read_rating_text(spark: SparkSession, path: str) -> ParsedLines:
    """Read headerless `::` rating files (one rating per line) from path."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_rating_lines(lines, id_cols=())


def read_movie_text(spark: SparkSession, path: str) -> ParsedLines:
    """Read headerless `::` catalog files (one movie per line) from path."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_movie_lines(lines, id_cols=())
