"""Caller-supplied functions: checked against built-in or brute-force versions on rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators.custom import explode_rows, filter_rows, fold_by_key, map_rows
from tessera.plans import extensions
from tessera.streaming import jobs


def test_display_title_and_filter(spark):
    assert extensions.display_title("Harbor, The (1999)") == "The Harbor (1999)"
    assert extensions.display_title("Wild Tide 6 (1916)") == "Wild Tide 6 (1916)"
    assert extensions.display_title(None) is None
    df = spark.createDataFrame([("1", "Harbor, The (1999)"), ("2", "No Year"), ("3", None)],
                               "movie_id string, title string")
    dated = filter_rows(df, extensions.has_year, ["title"])
    out = map_rows(dated, extensions.display_title, ["title"], "string", "shown").collect()
    assert [(r.movie_id, r.shown) for r in out] == [("1", "The Harbor (1999)")]


def test_explode_matches_python(spark):
    titles = ["a b c", "", None, "one"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "movie_id string, title string")
    out = explode_rows(df, extensions.title_words, ["title"], ["movie_id"],
                       "movie_id string, position int, word string").collect()
    expected = [(str(i), p, w) for i, t in enumerate(titles) for p, w in extensions.title_words(t)]
    assert sorted(tuple(r) for r in out) == sorted(expected)


def test_fold_matches_builtin(spark):
    rows = [(k % 7, float(v) if v % 11 else None) for k, v in zip(range(2000), range(2000))]
    df = spark.createDataFrame(rows, "k long, v double").repartition(5)
    folded = fold_by_key(df, "k", "v", extensions._zero, extensions._step, extensions._merge,
                         "n long, total double, low double, high double")
    got = {r.k: (r.n, r.total, r.low, r.high) for r in folded.collect()}
    ref = {r.k: (r.n, r.total, r.low, r.high) for r in df.groupBy("k").agg(
        F.count("v").alias("n"), F.sum("v").alias("total"), F.min("v").alias("low"),
        F.max("v").alias("high")).collect()}
    assert got.keys() == ref.keys()
    for k in ref:
        assert got[k][0] == ref[k][0] and math.isclose(got[k][1], ref[k][1])
        assert got[k][2:] == ref[k][2:]


def test_custom_fold_query_matches_builtin(spark, sf001):
    got = extensions.custom_fold_by_key(spark, sf001)
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").where("movie_id IS NOT NULL")
    ref = ratings.groupBy("movie_id").agg(F.count("rating").alias("n"))
    assert got.select("movie_id", "n").exceptAll(ref).count() == 0
    assert got.count() == ref.count()


def test_keyed_state_over_batches(spark, scratch):
    import time

    schema = "k string, v long"
    for i, part in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 4), ("a", 5)]]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(0.05)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")

    def update(key, values, state):
        n, total = state if state is not None else (0, 0)
        return (n + len(values), total + int(values.sum()))

    sink = jobs.keyed_state(stream, "k", update, "v", "n long, total long", "k string, n long, total long",
                            f"{scratch}/changes", f"{scratch}/ck")
    got = {r.k: (r.n, r.total) for r in sink.current(spark, ["k"], "k string, n long, total long").collect()}
    assert got == {"a": (3, 9), "b": (1, 2), "c": (1, 4)}


def test_fold_with_early_flush_matches(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("k"), F.col("id").cast("double").alias("v"))
    small = fold_by_key(df.repartition(3), "k", "v", extensions._zero, extensions._step, extensions._merge,
                        "n long, total double, low double, high double", max_keys=5)
    ref = df.groupBy("k").agg(F.count("v").alias("n"), F.sum("v").alias("total"))
    assert small.select("k", "n", "total").exceptAll(ref).count() == 0 and small.count() == 37


def test_fold_keeps_null_and_large_keys(spark):
    large = 2**53
    rows = [(None, 1), (None, 2), (None, large + 1), (large, 4), (large + 1, 5), (large + 1, None)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    out = fold_by_key(df, "k", "v", lambda: (0,), lambda acc, v: (acc[0] + (v or 0),), lambda a, b: (a[0] + b[0],), "total long")
    assert {(r.k, r.total) for r in out.collect()} == {(None, large + 4), (large, 4), (large + 1, 5)}
