"""Prepares the documents table as training data: languages, duplicates, secrets, packing.

Each stage takes the session, the documents kept so far and the data folder.  All but the last
return the columns of the documents.  Every row counts as a document of its own, also if it has
no id or repeats one: of rows with equal or similar texts, exactly one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_index, language, packing, secret_scan, simhash
from tessera.llm.merge_rounds import tokenizer_path
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

# A text with less than this share of its words in one language is a jumble.
LEAST_SHARE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a word and those that are in no language in particular.  If no
    document says its language, there is none to learn, and all that have a letter stay."""
    model = language.fit_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, to="found_language")
    kept = (F.col("found_language.lang") != language.UNDETERMINED) & (F.col("found_language.score") >= LEAST_SHARE)
    return found.where(kept).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep one row of each group: that with the smallest id, or any if none has an id.

    ``group`` takes the documents with a ``row_key`` and returns ``row_key`` and ``first_key``, the
    smallest key of the row's group.  Keys are stored with the rows, as they differ between reads.
    """
    path = new_work_dir(spark, "keyed-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = (group(rows).join(rows.select("row_key", "doc_id"), "row_key")
            .groupBy("first_key").agg(F.min(order).alias("least")).select("least.row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of documents with the same text."""
    return one_of_each(spark, docs, lambda rows: exact_index.exact_duplicates(rows, "row_key").select(
        "row_key", F.col("keep_id").alias("first_key")))


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group of near duplicates."""
    return one_of_each(spark, docs, lambda rows: simhash.near_duplicates(rows, "row_key").select(
        "row_key", F.col("component_id").alias("first_key")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    found = secret_scan.find_secrets(docs, to="found_secrets")
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("found_secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the tokens of each document into training sequences."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored before the next."""
    path = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
