"""Each operator of this package applied to a whole stored table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (centroids, collocations, exact_index, html_text, language, merge_rounds, neighbours, packing, quality,
                         secret_scan, simhash, token_counts)
from tessera.llm.merge_rounds import tokenizer_path
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

TOKEN_LIMIT = 512
# A document stays unless it is this unlikely to be worth keeping, so that few good ones go.
LEAST_QUALITY = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be sound and free of abuse, and whether to keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    model = quality.fit_quality(docs, labels.select("doc_id", good.alias("label")))
    return quality.score_quality(docs, model).select(
        "doc_id", "quality.text_score", "quality.metadata_score", "quality.score", (F.col("quality.score") >= LEAST_QUALITY).alias("keep"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts and digest of the known forms, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(secret_scan.describe(base), 256).alias("base_sha256"),
                        secret_scan.describe(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of all documents, with a checksum of each one's tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_language(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_fingerprint("fingerprint"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_path("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return merge_rounds.encode(docs, path, decoded="decoded").select(
        "doc_id", F.shiftright(F.octet_length("token_ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it is over the token limit."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy to keep and the number of copies."""
    return exact_index.exact_duplicates(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, with its squared distance, and the sums of these distances."""
    found = centroids.cluster(read_table(spark, data_dir, "embeddings"))
    path = new_work_dir(spark, "clusters")
    found.members.write.parquet(path)
    members = spark.read.parquet(path)
    sums = dict(map(tuple, members.groupBy("cluster").agg(F.sum("distance")).collect()))  # one row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    rows = [(k, sums[k], sum(sums.values()), digests[k]) for k in sums]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
