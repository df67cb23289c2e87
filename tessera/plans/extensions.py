"""Queries that run caller-supplied Python functions over the stored tables.

Each one pairs the operator of :mod:`tessera.operators.custom` with a small function from the
movie domain, the kind a data team writes in Python because it reads better there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.custom import explode_rows, filter_rows, fold_by_key, map_rows
from tessera.sources.tables import read_table

_TRAILING_ARTICLE = re.compile(r"^(?P<name>.*), (?P<article>The|A|An)(?P<rest>( \(\d{4}\))?)$")
_YEAR = re.compile(r"\((\d{4})\)\s*$")


def display_title(title: str | None) -> str | None:
    """'Harbor, The (1999)' -> 'The Harbor (1999)'; other titles unchanged."""
    if title is None:
        return None
    m = _TRAILING_ARTICLE.match(title)
    if not m:
        return title
    return f"{m.group('article')} {m.group('name')}{m.group('rest')}"


def has_year(title: str | None) -> bool:
    return title is not None and _YEAR.search(title) is not None


def title_words(title: str | None):
    """(position, word) for each space-separated word of a title."""
    for i, word in enumerate((title or "").split()):
        yield (i, word)


def custom_row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose title carries a year, with a display title that moves a trailing
    article to the front -- a caller's function used as a filter and as a mapper."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    dated = filter_rows(movies, has_year, ["title"])
    return map_rows(dated, display_title, ["title"], "string", "display_title")


def custom_row_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every catalog title, from a caller's generator function."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return explode_rows(movies, title_words, ["title"], ["movie_id"],
                        "movie_id string, position int, word string")


def _zero():
    return (0, 0.0, None, None)


def _step(acc, rating):
    n, total, low, high = acc
    if rating is None or rating != rating:  # null or NaN
        return acc
    low = rating if low is None else min(low, rating)
    high = rating if high is None else max(high, rating)
    return (n + 1, total + rating, low, high)


def _merge(a, b):
    n = a[0] + b[0]
    lows = [x for x in (a[2], b[2]) if x is not None and x == x]
    highs = [x for x in (a[3], b[3]) if x is not None and x == x]
    return (n, a[1] + b[1], min(lows) if lows else None, max(highs) if highs else None)


def custom_fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: number of ratings, their sum, lowest and highest, folded by caller-supplied
    zero/step/merge functions (partial folds per task, merged per key)."""
    ratings = read_table(spark, data_dir, "ratings").where(F.col("movie_id").isNotNull())
    return fold_by_key(ratings, "movie_id", "rating", _zero, _step, _merge,
                       "n long, total double, low double, high double")
