"""Where feeds come from and when jobs start and stop."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from tessera.functions.records import parse_event_envelopes
from tessera.plans import  streams
from tessera.sources.streams import watch_json_envelopes
from tessera.sources.tables import read_table
from tests.conftest import assert_same


def write_text(spark, data_dir, table, folder):
    """Lines of a feed without line breaks, half of them in a compressed file."""
    lines = [r[0] for r in read_table(spark, data_dir, table).select("line").collect() if "\n" not in r[0] and "\r" not in r[0]]
    half = len(lines) // 2
    for opened, part in ((open(f"{folder}/a.txt", "wb"), lines[:half]), (gzip.open(f"{folder}/b.txt.gz", "wb"), lines[half:])):
        with opened as out:
            out.write("".join(f"{line}\n" for line in part).encode())
    return lines


def test_messages_come_from_a_connector(spark, sf001, scratch):
    envelopes = read_table(spark, sf001, "envelopes").where("stream = 'event-feed' AND data NOT LIKE '%' || chr(10) || '%'")
    envelopes.select("data").write.text(f"{scratch}/messages")
    found = streams.event_message_rows(spark, "", records=watch_json_envelopes(spark, f"{scratch}/messages"))
    assert found.where("is_valid").count() == parse_event_envelopes(envelopes).where("is_valid").count() > 0


def test_a_replay_of_stored_messages_starts_within_them(spark, sf001):
    late = read_table(spark, sf001, "envelopes").where(
        (F.col("stream") == "event-feed") & (F.col("arrived_at") >= F.lit(dt.datetime(2026, 6, 4, tzinfo=dt.timezone.utc))))
    expected = parse_event_envelopes(late).where("is_valid").groupBy("event").count().collect()
    assert expected
    assert_same(streams.envelope_tail_event_counts(spark, sf001), [tuple(r) for r in expected])


def test_hours_are_those_of_utc_in_any_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = streams.event_history_hourly(spark, sf001)
        assert hours.where(F.unix_seconds("event_hour") % 3600 != 0).count() == 0 < hours.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
