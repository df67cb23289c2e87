"""Follow-ups of events against a plain search; the lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from tessera.functions.records import parse_event_lines
from tessera.plans.streams import event_follow_ups
from tessera.sources.tables import read_table

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def plain(rows, first=1, second=2, within=dt.timedelta(minutes=10), max_delay=dt.timedelta(hours=6)):
    rows = [r for r in rows if r.is_valid and r.arrived_at - r.dt <= max_delay]
    later = {}
    for r in rows:
        if r.source == second:
            later.setdefault(r.event, []).append(r.dt)
    return {(r.event, r.dt, min((t for t in later.get(r.event, []) if r.dt <= t <= r.dt + within), default=None))
            for r in rows if r.source == first}


def found(frame):
    rows = [(r.event, r.dt, r.followed_at) for r in frame.collect()]
    assert len(rows) == len(set(rows)) == len({r[:2] for r in rows})
    return set(rows)


def parsed(spark, folder):
    return parse_event_lines(read_table(spark, folder, "event_lines")).collect()


def store(spark, folder, rows):
    lines = [(k, source, START + dt.timedelta(minutes=arrived), f"{START + dt.timedelta(minutes=at):%Y-%m-%d %H:%M:%S};{name}")
             for k, (source, arrived, at, name) in enumerate(rows)]
    frame = spark.createDataFrame(lines, "feed_offset long, source int, arrived_at timestamp, line string")
    frame.coalesce(1).write.mode("append").parquet(os.path.join(folder, "event_lines.parquet"))


def test_whole_feed(spark, sf001):
    expected = plain(parsed(spark, sf001))
    assert any(r[2] for r in expected) and any(r[2] is None for r in expected)
    assert found(event_follow_ups(spark, sf001)) == expected


def test_both_ends_late_and_future_events(spark, scratch):
    store(spark, scratch, [
        (1, 0, 0, "a"), (2, 10, 10, "a"),  # just in time
        (1, 20, 20, "b"), (2, 20, 20, "b"),  # at once
        (1, 30, 30, "c"), (2, 41, 41, "c"),  # a minute too late
        (1, 50, 50, "d"), (2, 411, 50, "d"), (2, 415, 56, "d"),  # the first arrives too late to count
        (1, 60, 5_000_000, "e"), (1, 61, 61, "E"), (2, 62, 62, "e"),  # dated years ahead; another name
    ])
    rows = found(event_follow_ups(spark, scratch))
    assert rows == plain(parsed(spark, scratch))
    assert {name: at and (at.astimezone(dt.timezone.utc) - START).seconds // 60 for name, _, at in rows} == {"a": 10, "b": 20, "c": None, "d": 56, "e": None, "E": None}


def test_restarts_and_resent_events(spark, scratch):
    rng = random.Random(1)
    for part in range(4):  # spans several days, so old events are forgotten in between
        rows = [(rng.choice([1, 2]), 900 * part + k, 900 * part + k - rng.randrange(0, 30), rng.choice("xyz")) for k in range(0, 900, 5)]
        store(spark, scratch, rows + rows[:20])
        assert found(event_follow_ups(spark, scratch, store_dir=f"{scratch}/state")) == plain(parsed(spark, scratch))


def test_feed_followed_by_itself(spark, sf001):
    assert all(at == followed for _, at, followed in found(event_follow_ups(spark, sf001, second=1)))
