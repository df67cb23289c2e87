"""Movie-catalog and rating columns: numeric ids from text, genre lists, rating text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.timefmt import parse_unix_seconds, parse_utc_datetime


def catalog_id(movie_id: Column) -> Column:
    """The catalog's text id as an int: surrounding spaces removed, then one or more ASCII
    digits that fit an int; anything else is null, never an error."""
    trimmed = F.trim(movie_id)
    return F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("int"))


def genre_list(genres: Column) -> Column:
    """Split at every pipe, keeping every piece as stored (a trailing pipe gives a final empty
    string).  The pattern is a regex, so the pipe is escaped."""
    return F.split(genres, r"\|", -1)


def rating_time(rated_at: Column) -> Column:
    """``rated_at`` as a UTC timestamp: Unix seconds, or ``yyyy-MM-dd HH:mm:ss[.f{1,6}]``;
    surrounding spaces ignored; anything else is null."""
    text = F.trim(rated_at)
    return F.coalesce(parse_unix_seconds(text), parse_utc_datetime(text))


def rating_line(user_id: Column, movie_id: Column, rating: Column, rated_at: Column) -> Column:
    """The rating as one CSV line ``user,movie,rating,rated_at``; null fields are empty text."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat_ws(",", text(user_id), text(movie_id), text(rating), text(rated_at))
