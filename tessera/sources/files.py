"""File readers for the raw inputs as they are delivered: CSV catalogs and ratings, whole-text
books, plain and compressed text lines from any Hadoop URI.

Malformed-row handling never depends on the projection: Spark's CSV reader validates only the
columns a query reads, so a later ``count()`` and a later ``collect()`` could otherwise see
different rows.  Here every column is read as text and validated explicitly, so the row set is a
function of the file alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the ratings CSV: every field nullable.
RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("rated_at", T.StringType()),
])

CATALOG_COLUMNS = ["movie_id", "title", "genres"]


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _csv_reader(spark: SparkSession, header: bool):
    # escape='"' reads doubled quotes inside quoted fields; columnPruning off makes the parser
    # tokenize every column, so rows with the wrong field count are dropped whatever is read.
    return (spark.read
            .option("header", str(header).lower())
            .option("mode", "DROPMALFORMED")
            .option("escape", '"')
            .option("columnPruning", "false"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Movie catalog CSV with a header; every column stays text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS])
    return _csv_reader(spark, header=True).schema(schema).csv(path)


def typed_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to a declared schema, dropping rows where non-empty text does not
    convert.  Empty text and nulls become nulls, as Spark's CSV reader does."""
    conds = []
    cols = []
    for f in schema.fields:
        raw = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
            continue
        value = raw.try_cast(f.dataType)
        conds.append(raw.isNull() | (raw == "") | value.isNotNull())
        cols.append(F.when(raw != "", value).alias(f.name))
    out = df
    for cond in conds:
        out = out.where(cond)
    return out.select(*cols)


def read_ratings_csv(spark: SparkSession, path: str, header: bool = True,
                     schema: T.StructType = RATINGS_SCHEMA) -> DataFrame:
    """Ratings CSV with the declared nullable schema; malformed rows are dropped whatever the
    later projection."""
    text = _csv_reader(spark, header).schema(_as_text_schema(schema)).csv(path)
    return typed_from_text(text, schema)


def read_inferred_csv(spark: SparkSession, path: str, cache: bool = False) -> DataFrame:
    """CSV with a header and inferred column types (costs one extra pass over the file).  With
    ``cache`` the table is kept (memory, spilling to disk) for the steps that follow, so
    profiling, correlations and model fitting read the file once."""
    df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    return df.persist() if cache else df


def read_whole_texts(spark: SparkSession, path: str) -> DataFrame:
    """One row per file with its whole content, so line ends and byte-order marks survive.

    Columns: ``path``, ``text``.  A book is read whole; splitting into lines is a column
    expression afterwards (see :func:`tessera.functions.text.split_lines`).
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("text")))


def read_book_files(spark: SparkSession, root: str) -> DataFrame:
    """Books stored as text files in one folder per corpus (``root/<corpus>/<file>``), each read
    whole: ``(doc_id, corpus, title, text)``.  ``doc_id`` is a stable hash of the file's path
    and ``title`` its file name without extension."""
    files = read_whole_texts(spark, f"{root.rstrip('/')}/*/*")
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return files.select(
        F.xxhash64("path").alias("doc_id"),
        F.element_at(parts, -2).alias("corpus"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("title"),
        "text")


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Text lines from any Hadoop URI (``file://``, ``hdfs://``, ``s3a://``, ...); gzip and
    other codecs are decoded by file extension.  Credentials come from the cluster's Hadoop
    configuration, never from code."""
    return spark.read.text(uri)


def read_headerless_csv(spark: SparkSession, uri: str, schema: T.StructType) -> DataFrame:
    """Headerless (optionally compressed) CSV from any Hadoop URI with a declared schema."""
    text = _csv_reader(spark, header=False).schema(_as_text_schema(schema)).csv(uri)
    return typed_from_text(text, schema)
