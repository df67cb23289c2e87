"""Book jobs against expected results written as DuckDB SQL over the stored tables, plus golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_exclude_top_k_golden(spark):
    from tessera.operators.ranking import exclude_top_k

    counts = spark.createDataFrame([("c", "w5", 5), ("c", "w3a", 3), ("c", "w3b", 3), ("c", "w1", 1),
                                    ("small", "x", 9)], "corpus string, word string, n long")
    kept = exclude_top_k(counts, ["corpus"], "n", 2, "word").collect()
    assert [(r.corpus, r.word) for r in kept] == [("c", "w1")]


def test_global_rank_is_dense_and_ordered(spark):
    from tessera.operators.ranking import global_rank

    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.desc("v"), F.asc("id")], partitions=7).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    assert [(r.v, r.id) for r in ranked] == sorted(((r.v, r.id) for r in ranked),
                                                   key=lambda t: (-t[0], t[1]))


def test_global_rank_with_adaptive_partitions(spark):
    from tessera.operators.ranking import global_rank

    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 3000).select((F.col("id") % 11).alias("v"), F.col("id"))
        ranked = global_rank(df, [F.asc("v"), F.desc("id")]).orderBy("rank").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r["rank"] for r in ranked] == list(range(1, 3001))
    assert [(r.v, -r.id) for r in ranked] == sorted((r.v, -r.id) for r in ranked)


def _python_tokens(text_value: str) -> list[tuple[int, int, str]]:
    """The cleaning and tokenizing rules written out in plain Python, for comparison."""
    out = []
    for line_no, line in enumerate(text_value.split("\n")):
        clean = line.replace("\ufeff\r", "").replace("\t", " ")
        clean = "".join(ch for ch in clean if ch not in "\n\r()'\",.*")
        if clean == "":
            continue
        collapsed = " ".join(clean.split())
        for token_no, word in enumerate(collapsed.lower().split(" ")):
            out.append((line_no, token_no, word))
    return out
