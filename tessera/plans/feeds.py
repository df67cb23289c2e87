"""Batch jobs over the live rating feed and the message-stream envelopes, and partition reports.

The parsers are the ones the streaming jobs use; here they run over the stored feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.records import parse_event_envelopes, parse_log_envelopes, parse_rating_lines
from tessera.operators.relational import ordered_concat
from tessera.sources.tables import read_table


def rating_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with typed ``user_id``, ``movie_id``, ``rating``, the arrival stamp as
    text and ``is_valid``."""
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def user_rating_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed user: the rated movie ids joined with commas in arrival order (ties by feed
    offset), and how many there are.  Concatenated per (user, arrival hour) first, so a very
    active user is spread over many tasks."""
    valid = rating_lines_parse(spark, data_dir).where("is_valid")
    hour = F.date_trunc("hour", F.col("arrived_at"))
    trail = ordered_concat(valid, ["user_id"], F.col("movie_id"), ["arrived_at", "feed_offset"],
                           hour, ",", "movies")
    return trail.select("user_id", "movies", F.col("n").cast("bigint").alias("n"))


def envelope_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-feed envelopes decoded into event time, event name and production time."""
    return parse_event_envelopes(read_table(spark, data_dir, "envelopes").where(F.col("stream") == "event-feed"))


def envelope_logs_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-feed envelopes decoded and their access-log lines parsed."""
    return parse_log_envelopes(read_table(spark, data_dir, "envelopes").where(F.col("stream") == "log-feed"))


def envelope_redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and shard: records delivered, distinct records (stream, shard, sequence
    number, key and data), and redeliveries -- the duplicates a consumer sees when it reads
    from the oldest record, which the running counts count again as the source delivers them."""
    env = read_table(spark, data_dir, "envelopes")
    # Message texts can be long; a digest of key and text stands for them in the shuffle.
    content = F.sha2(F.to_json(F.struct("partition_key", "data")), 256)
    per_record = env.groupBy("stream", "shard_id", "seq_no", content.alias("content")).agg(
        F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("stream", "shard_id").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redeliveries"))


def partition_count_report(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Spread the ratings evenly over ``partitions`` partitions and report, per partition, its
    row count, next to the partition count and the total.  Empty partitions are listed too."""
    spread = read_table(spark, data_dir, "ratings").repartition(partitions)
    per_part = spread.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"))
    all_parts = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    report = all_parts.join(per_part, "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    from pyspark.sql import Window

    return report.select("partition", "rows", F.lit(partitions).alias("partitions"),
                         F.sum("rows").over(Window.partitionBy()).alias("total_rows"))


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL

RATING_LINES_PARSE_SQL = """
WITH p AS (
  SELECT feed_offset, arrived_at, len(f) AS nf,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS u, regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS m,
         regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS r
  FROM (SELECT *, string_split(line, ':') AS f FROM rating_lines)),
v AS (SELECT *, coalesce(nf >= 3 AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
                 AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL
                 AND regexp_full_match(r, '[+-]?[0-9]+(\\.[0-9]+)?'), false) AS ok FROM p)
SELECT feed_offset, arrived_at,
       CASE WHEN ok THEN TRY_CAST(u AS INTEGER) END AS user_id, CASE WHEN ok THEN TRY_CAST(m AS INTEGER) END AS movie_id,
       CASE WHEN ok THEN TRY_CAST(r AS FLOAT) END AS rating,
       strftime(arrived_at, '%Y-%m-%d %H:%M:%S.%f') AS rated_at, ok AS is_valid
FROM v
"""

ENVELOPE_REDELIVERY_COUNTS_SQL = """
SELECT stream, shard_id, sum(copies) AS records, count(*) AS distinct_records,
       sum(copies) - count(*) AS redeliveries
FROM (SELECT stream, shard_id, seq_no, partition_key, data, count(*) AS copies FROM envelopes
      GROUP BY ALL) GROUP BY stream, shard_id
"""

USER_RATING_TRAIL_SQL = f"""
SELECT user_id, string_agg(CAST(movie_id AS VARCHAR), ',' ORDER BY arrived_at, feed_offset) AS movies, count(*) AS n
FROM ({RATING_LINES_PARSE_SQL}) WHERE is_valid GROUP BY user_id
"""
