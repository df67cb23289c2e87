"""Catalog and ratings jobs against expected results written as DuckDB SQL, plus file round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import movies
from tessera.sources import files
from tests.conftest import assert_same, duckdb_rows

CASES = [
    (movies.movie_catalog_load, movies.MOVIE_CATALOG_LOAD_SQL),
    (movies.movie_id_range_sql, movies.MOVIE_ID_RANGE_SQL),
    (movies.movie_genre_lists, movies.MOVIE_GENRE_LISTS_SQL),
    (movies.title_text_forms, movies.TITLE_TEXT_FORMS_SQL),
    (movies.ratings_distinct_counts, movies.RATINGS_DISTINCT_COUNTS_SQL),
    (movies.ratings_with_titles, movies.RATINGS_WITH_TITLES_SQL),
    (movies.ratings_left_titles, movies.RATINGS_LEFT_TITLES_SQL),
    (movies.catalog_right_ratings, movies.CATALOG_RIGHT_RATINGS_SQL),
    (movies.ratings_catalog_full, movies.RATINGS_CATALOG_FULL_SQL),
    (movies.ratings_append_feed, movies.RATINGS_APPEND_FEED_SQL),
    (movies.raters_in_both_sources, movies.RATERS_IN_BOTH_SOURCES_SQL),
    (movies.movie_rating_summary, movies.MOVIE_RATING_SUMMARY_SQL),
    (movies.top_rated_movies, movies.TOP_RATED_MOVIES_SQL),
    (movies.genre_rating_summary, movies.GENRE_RATING_SUMMARY_SQL),
    (movies.rating_file_lines, movies.RATING_FILE_LINES_SQL),
]
TABLES = ["movies", "ratings", "rating_lines"]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duckdb_rows(sf001, sql, TABLES))


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root

    odd = f"{data_root()}/odd"
    assert_same(job(spark, odd), duckdb_rows(odd, sql, TABLES))


def test_catalog_ids(spark):
    df = spark.createDataFrame([(" 12 ",), ("m7",), ("+3",), ("99999999999",), ("007",), (None,)],
                               "movie_id string")
    got = [r.catalog_id for r in movies.prepare_catalog(
        df.withColumn("title", F.lit("t")).withColumn("genres", F.lit("g"))).collect()]
    assert got == [12, None, None, None, 7, None]


def test_rating_time_forms(spark):
    from tessera.functions.catalog import rating_time

    df = spark.createDataFrame([("1393873624",), (" 2026-06-01 10:00:00.5 ",), ("N/A",), ("",),
                                ("2026-02-30 00:00:00",), ("-5",), (None,)], "t string")
    got = [r.ts for r in df.select(rating_time(F.col("t")).alias("ts")).collect()]
    assert got[0] is not None and got[1] is not None and got[5] is not None
    assert got[2] is None and got[3] is None and got[4] is None and got[6] is None
    assert got[1].microsecond == 500000


def test_split_is_disjoint_reproducible_and_sized(spark, sf01):
    a = movies.ratings_train_test_split(spark, sf01, seed=7)
    b = movies.ratings_train_test_split(spark, sf01, seed=7)
    b = b.repartition(5)
    total = a.count()
    train = a.where("part = 'train'").count()
    assert abs(train / total - 0.8) <= 0.01
    cols = ["user_id", "movie_id", "rating", "rated_at", "part"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0


def test_ratings_csv_round_trip_drops_malformed(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as fh:
        fh.write("user_id,movie_id,rating,rated_at\n1,2,4.5,100\n3,x,1.0,200\n4,5,,\n6,7,2.0,300,extra\n")
    df = files.read_ratings_csv(spark, path)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 2, 4.5, "100"), (4, 5, None, None)]
    # The row set does not depend on the projection.
    assert df.select("user_id").count() == 2 and df.count() == 2


def test_catalog_csv_round_trip(spark, sf001, scratch):
    stored = movies.load_catalog(spark, sf001).select("movie_id", "title", "genres")
    # The CSV writer trims field edges unless told not to; ids like " 12 " must survive.
    (stored.write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch}/movies"))
    back = files.read_catalog_csv(spark, f"{scratch}/movies")
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0


def test_typed_ratings_from_csv_round_trip(spark, sf001, scratch):
    stored = movies.load_ratings(spark, sf001)
    (stored.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{scratch}/ratings"))
    back = movies.typed_ratings_from_csv(spark, f"{scratch}/ratings")
    movies.save_typed_ratings(back, f"{scratch}/typed")
    typed = spark.read.parquet(f"{scratch}/typed")
    expected = movies.ratings_typed_load(spark, sf001)
    # Empty text and nulls both read back as null from CSV.
    norm = F.when(F.col("rated_at") == "", None).otherwise(F.col("rated_at"))
    assert typed.withColumn("rated_at", norm).exceptAll(expected.withColumn("rated_at", norm)).count() == 0
    assert typed.count() == expected.count()


def test_compressed_sources_from_uri(spark, scratch):
    import gzip

    with gzip.open(f"{scratch}/ratings.csv.gz", "wt") as fh:
        fh.write("1,10,4.0,100\n2,x,3.0,200\n3,30,,\n")
    with gzip.open(f"{scratch}/lines.txt.gz", "wt") as fh:
        fh.write("first line\nsecond line\n")
    ratings = files.read_headerless_csv(spark, f"file://{scratch}/ratings.csv.gz", files.RATINGS_SCHEMA)
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 10, 4.0, "100"), (3, 30, None, None)]
    assert [r.value for r in files.read_lines(spark, f"file://{scratch}/lines.txt.gz").collect()] == \
        ["first line", "second line"]


def test_retried_append_adds_nothing_twice(spark, sf001, scratch):
    first = movies.ratings_append_feed(spark, sf001, store_dir=f"{scratch}/store").count()
    again = movies.ratings_append_feed(spark, sf001, store_dir=f"{scratch}/store").count()
    stored = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert first == again == stored + movies.feed_ratings(spark, sf001).count()


def test_a_reopened_rating_store_has_the_appended_rows(spark, scratch):
    base = spark.createDataFrame([(1, 2, 3.0, "0")], "user_id int, movie_id int, rating float, rated_at string")
    assert movies.RatingStore(base, f"{scratch}/store").read(spark).count() == 1
    movies.RatingStore(base, f"{scratch}/store").append(base, "again")
    assert movies.RatingStore(base, f"{scratch}/store").read(spark).count() == 2
