"""Readers for the rating history, the catalog and the raw `::` feeds."""

from halfstar.sources.lines import (
    ParsedLines,
    parse_movie_lines,
    parse_rating_lines,
    read_movie_text,
    read_rating_text,
)
from halfstar.sources.tables import (
    MOVIE_LINES_SCHEMA,
    MOVIE_RATINGS_SCHEMA,
    MOVIES_SCHEMA,
    RATING_LINES_SCHEMA,
    load_movie_lines,
    load_movie_ratings,
    load_movies,
    load_rating_lines,
)

__all__ = [
    "ParsedLines", "parse_movie_lines", "parse_rating_lines", "read_movie_text",
    "read_rating_text", "MOVIE_LINES_SCHEMA", "MOVIE_RATINGS_SCHEMA",
    "MOVIES_SCHEMA", "RATING_LINES_SCHEMA", "load_movie_lines",
    "load_movie_ratings", "load_movies", "load_rating_lines",
]
