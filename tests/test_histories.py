"""Jobs that merge, group or index whole tables, compared with plain SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import housing, movies, streams
from tessera.functions.records import parse_access_logs, parse_log_envelopes
from tessera.sources.streams import as_envelopes, watch_text_lines
from tests.conftest import assert_same


def test_integer_figures_of_no_and_negative_values(spark):
    rows = spark.createDataFrame([(2, -3), (1, -4), (3, None)], "id long, v int")
    got = {r.subset: tuple(r)[2:] for r in housing.integer_figures(rows, ["v"], "id").collect()}
    assert got == {"all": (2, -4, -4, -3, 25.0), "multiple_of_3": (1, -3, -3, -3, 9.0),
                   "non_negative": (0, None, None, None, None), "over_20": (0, None, None, None, None)}


def test_late_and_repeated_events_correct_their_hour(spark, scratch):
    ten = dt.datetime(2026, 6, 1, 10, 0, 0)
    lines = [(0, 1, ten, "2026-06-01 10:00:00;a"), (1, 1, ten + dt.timedelta(hours=2), "2026-06-01 10:00:00;a"),
             (2, 2, ten, "2026-06-01 10:00:00;a"), (3, 1, ten + dt.timedelta(hours=1), "2026-06-01 10:30:00;a")]
    schema = "feed_offset long, source int, arrived_at timestamp, line string"
    table = f"{scratch}/event_lines.parquet"
    spark.createDataFrame([], "stream string, shard_id string, seq_no string, arrived_at timestamp, data string").write.parquet(
        f"{scratch}/envelopes.parquet")
    for k, expected in ((2, (1, 0)), (4, (3, 1))):
        spark.createDataFrame(lines[k - 2:k], schema).coalesce(1).write.mode("append").parquet(table)
        got = streams.event_history_hourly(spark, scratch, store_dir=f"{scratch}/store")
        assert [tuple(r) for r in got.select("n", "n_late", F.date_format("event_hour", "HH")).collect()] == [(*expected, "10")]


def test_request_history_counts_every_row_once(spark, sf001, scratch):
    got = streams.request_history_build(spark, sf001, store_dir=scratch)
    rejects = sum(spark.read.schema("raw string").parquet(f"{scratch}/{name}/rejects").count() for name in ("feeds", "messages"))
    rows = (spark.read.parquet(f"{sf001}/log_lines.parquet").count()
            + spark.read.parquet(f"{sf001}/envelopes.parquet").where("stream = 'log-feed'").count())
    assert got.agg(F.sum("copies")).first()[0] + rejects == rows
    assert got.groupBy(*streams.REQUEST).count().where("count > 1").isEmpty()
    again = streams.request_history_build(spark, sf001, store_dir=scratch)
    assert_same(again, got.collect())


def test_request_history_of_compressed_lines_and_stream_records(spark, scratch):
    # Made-up requests: one by both routes, one late, one without a proper date, one that is no request.
    line = '1.2.3.4 - [2026-06-01 10:00:00] "/a" 200 5 "x"'
    other, undated = line.replace("10:00:00", "09:00:00"), line.replace("2026-06-01 10:00:00", "yesterday")
    spark.createDataFrame([(line,), (undated,), ("bad",)], "value string").coalesce(1).write.option("compression", "gzip").text(f"{scratch}/lines")
    records = [(b"k", json.dumps({"value": x, "timestamp": "t", "id": "i"}).encode(), 0, k, dt.datetime(2026, 6, 2)) for k, x in enumerate((line, other))]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    spark.createDataFrame(records, schema).write.parquet(f"{scratch}/records")
    lines = parse_access_logs(watch_text_lines(spark, f"{scratch}/lines"), "value", keep=("arrived_at", "value"))
    messages = parse_log_envelopes(as_envelopes(spark.readStream.schema(schema).parquet(f"{scratch}/records")), keep=("arrived_at", "data"))
    got = streams.request_history({"lines": lines.withColumnRenamed("value", "raw"), "messages": messages.withColumnRenamed("data", "raw")},
                                  f"{scratch}/store")
    found = {r.requested_at.hour: (r.copies, r.first_arrived_at) for r in got.collect()}
    assert found == {10: (2, dt.datetime(2026, 6, 2)), 9: (1, dt.datetime(2026, 6, 2))}
    assert {r.raw for r in spark.read.parquet(f"{scratch}/store/lines/rejects").collect()} == {undated, "bad"}
