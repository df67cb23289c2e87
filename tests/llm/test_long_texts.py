"""Very long strings, many matches and deeply nested pages take seconds, not hours."""

from __future__ import annotations

import base64
import random
import time

import pytest
from pyspark.sql import functions as F

from tessera.llm import html_text, quality, secret_scan

LIMIT = 60


def scanned(spark, text):
    df = secret_scan.find_secrets(spark.createDataFrame([(text,)], "text string"))
    return df.select(F.size("secrets").alias("n"), F.get("secrets", F.lit(0)).alias("first"), F.get("secrets", F.size("secrets") - 1).alias("last"),
                     secret_scan.redact(F.col("text"), F.col("secrets")).alias("text")).first()


def test_long_and_many_secrets(spark):
    draw = random.Random(7)  # none of these are real keys
    start = time.monotonic()
    value = base64.b64encode(draw.randbytes(750_000)).decode()
    row = scanned(spark, f"é {value} end")
    assert (row.n, row["first"].start, row["first"].end, row.text) == (1, 2, 1_000_002, "é [SECRET] end")
    hashes = [draw.randbytes(16).hex() for _ in range(50_000)]
    row = scanned(spark, " ".join(hashes))
    assert (row.n, row.last.start, row.last.end) == (50_000, 49_999 * 33, 49_999 * 33 + 32)
    assert row.text == " ".join(["[SECRET]"] * 50_000)
    assert time.monotonic() - start < LIMIT


def test_no_documents(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "text string")).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "html string")).count() == 0


@pytest.mark.parametrize("tag", ["<div>", "<section><b>", "<ul><li>"])
def test_deep_pages(tag):
    start = time.monotonic()
    text = [f"Line {k} of a page, whose elements are never closed." for k in range(5000)]
    found = html_text.main_text("<body>" + "".join(f"{tag}<p>{x}</i></table>" for x in text))
    assert set(found.split("\n")) <= set(text) and len(found) > 1000
    assert time.monotonic() - start < 10


def test_only_headings_before_the_article_stay():
    body = "".join(f"<p>Sentence {k} of the article, with a comma.</p>" for k in range(5))
    page = f"<body><h1>Title</h1><article>{body}</article><div><h1>More stories</h1></div></body>"
    assert html_text.main_text(page).startswith("Title\nSentence 0") and "More stories" not in html_text.main_text(page)


def test_the_text_column_replaces_one_of_its_name(spark):
    rows = spark.createDataFrame([("<p>a", "old"), (None, "old"), ("<p>a", None)], "html string, text string")
    assert [r.text for r in html_text.extract_text(rows).collect()] == ["a", "", "a"]


def test_every_unlabelled_document_can_teach(spark):
    """One rare word marks bad documents that have no label; all texts are made up."""
    draw = random.Random(2)
    good, bad = ["river stone garden", "window letter morning"], ["buy cheap pills", "win money now"]
    rows = [(k, f"{draw.choice(good if k % 2 else bad)} {draw.choice('abcdefgh')}", "a" if k % 2 else "b", "en", 20) for k in range(600)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "x", None, None, None), (9999, None, "a", None, None)],
                                 "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(3, 1), (5, None), (77777, 1)], "doc_id long, label int")
    taught = []
    surest = quality._surest

    def watched(*arguments):
        taught.append(surest(*arguments))
        return taught[-1]

    quality._surest = watched
    try:
        model = quality.fit_quality(docs, labels, sure=0.6, added=30)
    finally:
        quality._surest = surest
    assert len(taught) == quality.ROUNDS and all(0 < len(x) <= 120 and x["id"].min() >= 200 for x in taught)
    scored = {r.doc_id: r.quality.score for r in quality.score_quality(docs, model).collect()}
    assert sum((scored[k] > 0.5) == bool(k % 2) for k in range(200, 600)) >= 380
    nothing = quality.fit_quality(docs, labels.where("false"))
    assert {r.quality.score for r in quality.score_quality(docs.limit(5), nothing).collect()} == {0.5}
    assert quality.score_quality(docs.where("false"), model).count() == 0
