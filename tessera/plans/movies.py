"""Movie catalog and stored ratings: loading, SQL over the catalog view, joins and summaries.

The catalog is small and bounded (one row per catalog movie); the ratings table is the large,
skewed one (one movie can hold a tenth of all rows).  Joins therefore keep the ratings side in
place: Spark broadcasts the catalog side when its measured size is under the broadcast
threshold and otherwise sort-merges with adaptive skew splitting.  Per-movie figures are
aggregated *before* they meet the catalog, so a join sees one row per movie, not per rating.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.catalog import catalog_id, genre_list, rating_line, rating_time
from tessera.functions.records import parse_rating_lines
from tessera.operators.ranking import top_k
from tessera.operators.stats import approx_distinct_by, distinct_counts
from tessera.plans.feeds import RATING_LINES_PARSE_SQL
from tessera.sources.files import read_catalog_csv, read_ratings_csv
from tessera.sources.tables import read_table

CATALOG_VIEW = "movie_catalog"


def load_catalog(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The catalog, from the stored table or from CSV files with a header, with its integer
    ``catalog_id``; columns as stored otherwise."""
    return prepare_catalog(read_catalog_csv(spark, csv_path) if csv_path else read_table(spark, data_dir, "movies"))


def prepare_catalog(movies: DataFrame) -> DataFrame:
    """``movie_id, title, genres`` (all text, as read from the CSV) plus ``catalog_id``."""
    return movies.select("movie_id", "title", "genres",
                         catalog_id(F.col("movie_id")).alias("catalog_id"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")


def feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the live rating feed, as ratings (user_id, movie_id, rating, rated_at)."""
    lines = read_table(spark, data_dir, "rating_lines")
    parsed = parse_rating_lines(lines)
    return parsed.where("is_valid").select("feed_offset", "user_id", "movie_id", "rating", "rated_at")


# ---------------------------------------------------------------------------------------------
# Catalog


def movie_catalog_load(spark: SparkSession, data_dir: str, view: str = CATALOG_VIEW,
                       csv_path: str | None = None) -> DataFrame:
    """The catalog, from the stored table or from CSV files with a header, every column text plus
    ``catalog_id``, registered as a SQL view."""
    catalog = load_catalog(spark, data_dir, csv_path)
    catalog.createOrReplaceTempView(view)
    return catalog


MOVIE_ID_RANGE_SQL_TEXT = f"""
SELECT catalog_id, movie_id, title, genres
FROM {CATALOG_VIEW}
WHERE catalog_id > :lo AND catalog_id < :hi
"""


def movie_id_range_sql(spark: SparkSession, data_dir: str, lo: int = 10, hi: int = 20) -> DataFrame:
    """SQL over the catalog view: rows with ``lo < catalog_id < hi``; bounds are named
    parameters, and a non-numeric id is null, so it never qualifies and never raises."""
    movie_catalog_load(spark, data_dir)
    return spark.sql(MOVIE_ID_RANGE_SQL_TEXT, args={"lo": lo, "hi": hi})


def movie_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's genres split at every pipe into a list, pieces kept exactly as stored."""
    catalog = load_catalog(spark, data_dir)
    return catalog.select("catalog_id", "movie_id", genre_list(F.col("genres")).alias("genre_list"))


def title_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper case, lower case (full Unicode mappings) and length in code points of every title."""
    catalog = load_catalog(spark, data_dir)
    t = F.col("title")
    return catalog.select("movie_id", "title", F.upper(t).alias("upper"), F.lower(t).alias("lower"),
                          F.length(t).alias("length"))


# ---------------------------------------------------------------------------------------------
# Ratings loading and simple derived tables


def ratings_typed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       csv_path: str | None = None) -> DataFrame:
    """Ratings as stored, or read from CSV files with a header, plus ``rated_ts``, the rating time read from Unix seconds or datetime
    text (null when it is neither), written as the typed ratings table (to ``out_dir`` or a
    fresh work folder) and read back."""
    from tessera.session import new_work_dir

    typed = (typed_ratings_from_csv(spark, csv_path) if csv_path else
             load_ratings(spark, data_dir).withColumn("rated_ts", rating_time(F.col("rated_at"))))
    path = out_dir or f"{new_work_dir(spark, 'typed-ratings')}/ratings"
    save_typed_ratings(typed, path)
    return spark.read.parquet(path)


def typed_ratings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV (header, declared schema, malformed rows dropped) with ``rated_ts``."""
    return read_ratings_csv(spark, path).withColumn("rated_ts", rating_time(F.col("rated_at")))


def save_typed_ratings(ratings: DataFrame, path: str) -> None:
    ratings.write.parquet(path)


def rating_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating as one comma-separated line; a null field is empty text."""
    r = load_ratings(spark, data_dir)
    return r.select(rating_line(F.col("user_id"), F.col("movie_id"), F.col("rating"),
                                F.col("rated_at")).alias("line"))


def ratings_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users, distinct movies and distinct (user, movie) pairs of the ratings."""
    counts = distinct_counts(load_ratings(spark, data_dir),
                             ["user_id", "movie_id", ("user_id", "movie_id")])
    return counts.select("n_rows", F.col("n_user_id").alias("n_users"),
                         F.col("n_movie_id").alias("n_movies"),
                         F.col("n_user_id_movie_id").alias("n_pairs"))


RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


class RatingStore:
    """The stored ratings plus ratings appended to them, one partition per append.

    The base table is read where it lies; appended ratings go to their own folder under a
    ``batch`` label, and re-running an append with the same label replaces that partition, so
    a retried append never stores a rating twice.  Reading gives base and appends together.
    """

    def __init__(self, base: DataFrame, path: str):
        self.base = base.select(*RATING_COLUMNS)
        self.path = path.rstrip("/")

    def append(self, ratings: DataFrame, batch: str) -> None:
        (ratings.select(*RATING_COLUMNS).withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            appended = spark.read.parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return self.base  # nothing appended yet
            raise
        return self.base.unionByName(appended.select(*RATING_COLUMNS))


def ratings_append_feed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored ratings plus every valid live-feed rating, repeats kept on both sides: the feed
    ratings are appended to the store under one label, so a retried append replaces itself."""
    from tessera.session import new_work_dir

    store = RatingStore(load_ratings(spark, data_dir),
                        store_dir or f"{new_work_dir(spark, 'rating-store')}/appended")
    store.append(feed_ratings(spark, data_dir), "feed")
    return store.read(spark)


def ratings_current_merge(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Each user's current rating of each movie from the stored ratings (or CSV files with a
    header) and the live feed, and how many ratings the pair has; written and read back.

    The latest rating wins; one without a time is older than all others.  At equal times the feed
    beats the store, then the later feed row or the larger stored rating wins.  The table is made
    from whole inputs, so merging the same feed again changes nothing."""
    from tessera.session import new_work_dir

    stored = (typed_ratings_from_csv(spark, csv_path) if csv_path else
              load_ratings(spark, data_dir).withColumn("rated_ts", rating_time(F.col("rated_at"))))
    live = parse_rating_lines(read_table(spark, data_dir, "rating_lines")).where("is_valid")
    pair = [F.col("user_id").cast("int").alias("user_id"), F.col("movie_id").cast("int").alias("movie_id")]
    rating = F.col("rating").cast("float").alias("rating")
    both = stored.select(*pair, rating, "rated_ts", F.lit(-1).cast("long").alias("feed_offset"), F.lit(0).alias("live")).unionByName(
        live.select(*pair, rating, F.col("arrived_at").alias("rated_ts"), "feed_offset", F.lit(1).alias("live")))
    latest = F.max(F.struct("rated_ts", "live", "feed_offset", "rating"))
    merged = both.dropna(subset=["user_id", "movie_id"]).where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("n_rows"))
    path = out_dir or f"{new_work_dir(spark, 'current-ratings')}/ratings"
    merged.select("user_id", "movie_id", "latest.rating", "latest.rated_ts", "n_rows").write.parquet(path)
    return spark.read.parquet(path)


def raters_in_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users present in the stored ratings and among valid live-feed ratings.

    Both sides are reduced to distinct users first (partial aggregation per task), so the
    semi join sees one row per user instead of one per rating; this is the set intersection
    written so that the large side never travels row by row."""
    stored = load_ratings(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    feed = feed_ratings(spark, data_dir).select("user_id").distinct()
    return stored.join(feed, "user_id", "left_semi")


def split_part(seed: int, train_share: float, *cols: str):
    """'train' or 'test' from a seeded hash of the row's columns: the same rows land on the same
    side whatever the partitioning, file order or cluster size, and appends do not move rows."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 30)) / float(1 << 30)
    return F.when(u < train_share, "train").otherwise("test")


def ratings_train_test_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2),
                             seed: int = 42) -> DataFrame:
    """Every rating with ``part`` 'train' or 'test' from a seeded hash of the row."""
    r = load_ratings(spark, data_dir)
    share = weights[0] / (weights[0] + weights[1])
    return r.withColumn("part", split_part(seed, share, "user_id", "movie_id", "rating", "rated_at"))


def approx_users_per_movie(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct raters per movie from mergeable HLL sketches."""
    r = load_ratings(spark, data_dir).where(F.col("movie_id").isNotNull())
    return approx_distinct_by(r, ["movie_id"], "user_id", "users_est", lg_config_k)


# ---------------------------------------------------------------------------------------------
# Joins of ratings with the catalog (ratings.movie_id = catalog_id; nulls never match)


def _catalog_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir).where(F.col("catalog_id").isNotNull())


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings joined with the catalog rows whose id equals their movie id (nulls never match)."""
    r = load_ratings(spark, data_dir)
    c = _catalog_side(spark, data_dir).select("catalog_id", "title", "genres")
    return (r.join(c, r["movie_id"] == c["catalog_id"], "inner")
            .select("user_id", "movie_id", "rating", "rated_at", "title", "genres"))


def ratings_left_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating, with the title and genres of matching catalog rows where there are any."""
    r = load_ratings(spark, data_dir)
    c = _catalog_side(spark, data_dir).select("catalog_id", "title", "genres")
    return (r.join(c, r["movie_id"] == c["catalog_id"], "left")
            .select("user_id", "movie_id", "rating", "rated_at", "title", "genres"))


def _rated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct rated movie ids: a partial aggregation per task shrinks the big side to one row
    # per movie before it is shuffled.
    return load_ratings(spark, data_dir).where(F.col("movie_id").isNotNull()) \
        .select(F.col("movie_id").alias("rated_id")).distinct()


def catalog_right_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right outer join of ratings onto the catalog, planned as the inner join plus the catalog
    rows no rating matches (an anti join against distinct rated ids).  The large ratings side
    is never shuffled whole for the outer part."""
    r = load_ratings(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    c = catalog.where(F.col("catalog_id").isNotNull())
    matched = (r.join(c, r["movie_id"] == c["catalog_id"], "inner")
               .select(c["movie_id"], "catalog_id", "title", "user_id", "rating", "rated_at"))
    ids = _rated_ids(spark, data_dir)
    unmatched = (catalog.join(ids, catalog["catalog_id"] == ids["rated_id"], "left_anti")
                 .select("movie_id", "catalog_id", "title",
                         F.lit(None).cast("int").alias("user_id"),
                         F.lit(None).cast("float").alias("rating"),
                         F.lit(None).cast("string").alias("rated_at")))
    return matched.unionByName(unmatched)


def ratings_catalog_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join with one merged key, planned as ratings LEFT JOIN catalog plus the
    catalog rows that no rating matches."""
    r = load_ratings(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    c = catalog.where(F.col("catalog_id").isNotNull()).select("catalog_id", "title")
    left = (r.join(c, r["movie_id"] == c["catalog_id"], "left")
            .select(F.col("movie_id").alias("movie_key"), "user_id", "rating", "title"))
    ids = _rated_ids(spark, data_dir)
    unmatched = (catalog.join(ids, catalog["catalog_id"] == ids["rated_id"], "left_anti")
                 .select(F.col("catalog_id").alias("movie_key"),
                         F.lit(None).cast("int").alias("user_id"),
                         F.lit(None).cast("float").alias("rating"), "title"))
    return left.unionByName(unmatched)


# ---------------------------------------------------------------------------------------------
# Per-movie and per-genre summaries


def _per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_ratings(spark, data_dir).where(F.col("movie_id").isNotNull())
    rated = F.col("rating").isNotNull()
    return r.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count_distinct(F.when(rated, F.col("user_id"))).alias("n_users"))


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """One title per catalog id: the smallest in code-point order."""
    return catalog.where(F.col("catalog_id").isNotNull()).groupBy("catalog_id").agg(F.min("title").alias("title"))


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_titles(load_catalog(spark, data_dir))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: ratings, mean rating, distinct raters and the catalog title (the
    smallest by code point when a catalog id repeats with different titles)."""
    per_movie = _per_movie(spark, data_dir)
    titles = _titles(spark, data_dir)
    return (per_movie.join(titles, per_movie["movie_id"] == titles["catalog_id"], "left")
            .select("movie_id", "title", "n_ratings", "mean_rating", "n_users"))


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most ratings (ties by movie id)."""
    per_movie = _per_movie(spark, data_dir)
    head = top_k(per_movie, [F.desc("n_ratings"), F.asc("movie_id")], k)
    titles = _titles(spark, data_dir)
    return (head.join(titles, head["movie_id"] == titles["catalog_id"], "left")
            .select("rank", "movie_id", "title", "n_ratings", "mean_rating"))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: ratings of its movies, their mean, and how many rated movies it has.

    Ratings are first reduced to one row per movie (count and sum), then joined with the
    distinct (movie, genre) pairs of the catalog, so the join and the final aggregation handle
    one row per movie and genre.
    """
    catalog = _catalog_side(spark, data_dir)
    genres = (catalog.select("catalog_id", F.explode(genre_list(F.col("genres"))).alias("g"))
              .select("catalog_id", F.trim(F.col("g")).alias("genre"))
              .where(F.col("genre") != "")
              .distinct())
    r = load_ratings(spark, data_dir).where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
    per_movie = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cnt"),
                                          F.sum(F.col("rating").cast("double")).alias("total"))
    joined = per_movie.join(genres, per_movie["movie_id"] == genres["catalog_id"])
    return joined.groupBy("genre").agg(
        F.sum("cnt").alias("n_ratings"),
        (F.sum("total") / F.sum("cnt")).alias("mean_rating"),
        F.count(F.lit(1)).alias("n_movies"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL

_CATALOG_SQL = """
SELECT movie_id, title, genres,
       CASE WHEN regexp_full_match(trim(movie_id, ' '), '[0-9]+')
            THEN TRY_CAST(trim(movie_id, ' ') AS INTEGER) END AS catalog_id
FROM movies
"""

MOVIE_CATALOG_LOAD_SQL = _CATALOG_SQL

MOVIE_ID_RANGE_SQL = f"""
SELECT catalog_id, movie_id, title, genres FROM ({_CATALOG_SQL}) WHERE catalog_id > 10 AND catalog_id < 20
"""

MOVIE_GENRE_LISTS_SQL = f"""
SELECT catalog_id, movie_id, string_split(genres, '|') AS genre_list FROM ({_CATALOG_SQL})
"""

TITLE_TEXT_FORMS_SQL = """
-- DuckDB maps case one character at a time; the full mapping turns a sharp s into SS.
SELECT movie_id, title, upper(replace(title, 'ß', 'SS')) AS upper, lower(title) AS lower, CAST(length(title) AS INTEGER) AS length
FROM movies
"""

RATINGS_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) AS n_pairs
FROM ratings
"""

RATINGS_WITH_TITLES_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, c.title, c.genres
FROM ratings r JOIN ({_CATALOG_SQL}) c ON r.movie_id = c.catalog_id
"""

RATINGS_LEFT_TITLES_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, c.title, c.genres
FROM ratings r LEFT JOIN ({_CATALOG_SQL}) c ON r.movie_id = c.catalog_id
"""

CATALOG_RIGHT_RATINGS_SQL = f"""
SELECT c.movie_id, c.catalog_id, c.title, r.user_id, r.rating, r.rated_at
FROM ratings r RIGHT JOIN ({_CATALOG_SQL}) c ON r.movie_id = c.catalog_id
"""

RATINGS_CATALOG_FULL_SQL = f"""
SELECT CASE WHEN r.side THEN r.movie_id ELSE c.catalog_id END AS movie_key, r.user_id, r.rating, c.title
FROM (SELECT *, true AS side FROM ratings) r FULL JOIN ({_CATALOG_SQL}) c ON r.movie_id = c.catalog_id
"""

_FEED_SQL = """
SELECT feed_offset, p, len(p) AS nf,
       regexp_replace(p[1], '^\\s+|\\s+$', '', 'g') AS u,
       regexp_replace(p[2], '^\\s+|\\s+$', '', 'g') AS m,
       regexp_replace(p[3], '^\\s+|\\s+$', '', 'g') AS r,
       strftime(arrived_at, '%Y-%m-%d %H:%M:%S.%f') AS rated_at
FROM (SELECT *, string_split(line, ':') AS p FROM rating_lines)
"""

FEED_VALID_SQL = f"""
SELECT feed_offset, TRY_CAST(u AS INTEGER) AS user_id, TRY_CAST(m AS INTEGER) AS movie_id,
       TRY_CAST(r AS FLOAT) AS rating, rated_at
FROM ({_FEED_SQL})
WHERE nf >= 3 AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
  AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL
  AND regexp_full_match(r, '[+-]?[0-9]+(\\.[0-9]+)?')
"""

RATINGS_APPEND_FEED_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM ratings
UNION ALL SELECT user_id, movie_id, rating, rated_at FROM ({FEED_VALID_SQL})
"""

RATERS_IN_BOTH_SOURCES_SQL = f"""
SELECT user_id FROM ratings WHERE user_id IS NOT NULL
INTERSECT SELECT user_id FROM ({FEED_VALID_SQL})
"""

_PER_MOVIE_SQL = """
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT user_id) FILTER (WHERE rating IS NOT NULL) AS n_users
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

_TITLES_SQL = f"""
SELECT catalog_id, min(title) AS title FROM ({_CATALOG_SQL}) WHERE catalog_id IS NOT NULL GROUP BY catalog_id
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT p.movie_id, t.title, p.n_ratings, p.mean_rating, p.n_users
FROM ({_PER_MOVIE_SQL}) p LEFT JOIN ({_TITLES_SQL}) t ON p.movie_id = t.catalog_id
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, mean_rating
FROM ({MOVIE_RATING_SUMMARY_SQL}) ORDER BY n_ratings DESC, movie_id LIMIT 10
"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS (SELECT DISTINCT catalog_id, trim(x, ' ') AS genre
           FROM (SELECT catalog_id, unnest(string_split(genres, '|')) AS x
                 FROM ({_CATALOG_SQL}) WHERE catalog_id IS NOT NULL) WHERE trim(x, ' ') <> '')
SELECT genre, count(*) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT movie_id) AS n_movies
FROM ratings r JOIN g ON r.movie_id = g.catalog_id WHERE r.rating IS NOT NULL GROUP BY genre
"""

RATINGS_TYPED_LOAD_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN regexp_full_match(trim(rated_at), '[+-]?[0-9]+')
                 AND abs(TRY_CAST(trim(rated_at) AS BIGINT)) <= 253402300799
            THEN to_timestamp(CAST(trim(rated_at) AS BIGINT))
            WHEN regexp_full_match(trim(rated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN timezone('UTC', TRY_CAST(trim(rated_at) AS TIMESTAMP)) END AS rated_ts
FROM ratings
"""

RATING_FILE_LINES_SQL = """
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(movie_id AS VARCHAR), ''),
                 coalesce(CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) || '.0'
                               ELSE CAST(rating AS VARCHAR) END, ''),
                 coalesce(rated_at, '')) AS line
FROM ratings
"""

RATINGS_CURRENT_MERGE_SQL = f"""
WITH b AS (SELECT user_id, movie_id, rating, rated_ts, 0 AS live, -1 AS feed_offset FROM ({RATINGS_TYPED_LOAD_SQL})
           UNION ALL
           SELECT user_id, movie_id, rating, arrived_at, 1, feed_offset FROM ({RATING_LINES_PARSE_SQL}) WHERE is_valid)
SELECT user_id, movie_id, rating, rated_ts, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_ts DESC NULLS LAST, live DESC, feed_offset DESC, rating DESC) AS k
  FROM b WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL) WHERE k = 1
"""
