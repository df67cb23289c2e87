"""Streaming sources: watched folders of text lines or CSV files, message-stream connectors.

Only the file transport can be exercised without a network; socket and message-stream
connectors are selected by format and options and produce the same ``value`` column, so every
downstream parser and counter is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.files import RATINGS_SCHEMA


def watch_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new file in ``folder`` arrives as lines in column ``value``, stamped with the time
    the micro-batch read them (``arrived_at``)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumn("arrived_at", F.current_timestamp())


def watch_rating_files(spark: SparkSession, folder: str, schema: T.StructType = RATINGS_SCHEMA,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Headerless CSV rating files dropped into ``folder``.  The reader stays permissive, so a
    file with three fields per row gives a null fourth column instead of failing."""
    reader = spark.readStream.schema(schema).option("header", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def message_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """A message-stream connector (``kafka``, ``kinesis``, ``socket`` ...) normalised to a
    ``value`` text column plus whatever metadata the connector provides.  Where the stream
    starts (oldest retained record or latest) is a connector option such as
    ``startingOffsets`` or ``startingPosition``."""
    df = spark.readStream.format(fmt).options(**options).load()
    if "value" in df.columns:
        df = df.withColumn("value", F.col("value").cast("string"))
    return df


# What the records of a message stream call the columns of an envelope.
RECORD_COLUMNS = {
    "shard_id": ("shardId", "partition"),
    "seq_no": ("sequenceNumber", "offset"),
    "partition_key": ("partitionKey", "key"),
    "data": ("data", "value"),
}
ARRIVAL_COLUMNS = ("approximateArrivalTimestamp", "timestamp")


def as_envelopes(records: DataFrame) -> DataFrame:
    """A message stream's own records with the columns that the envelope parsers read.  What a
    connector does not provide is null, or for ``arrived_at`` the time of reading."""
    def first(names: tuple[str, ...], kind: str) -> Column:
        return F.coalesce(F.lit(None), *(F.col(n) for n in names if n in records.columns)).cast(kind)

    return records.select(*(first(names, "string").alias(to) for to, names in RECORD_COLUMNS.items()),
                          F.coalesce(first(ARRIVAL_COLUMNS, "timestamp"), F.current_timestamp()).alias("arrived_at"))


def watch_json_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The file form of a message stream: JSON-lines files of raw records, one envelope text per
    line, in column ``data``."""
    return spark.readStream.format("text").load(folder).select(F.col("value").alias("data"))
