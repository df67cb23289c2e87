"""Error alerts against a plain pass over the log."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tessera.functions.records import parse_access_logs
from tessera.plans.streams import client_error_alerts
from tessera.sources.tables import read_table

COLUMNS = ("ip", "feed_offset", "alerted_at", "first_error_at", "paths")


def plain_alerts(rows, least=3, span=dt.timedelta(hours=1)):
    waiting, found = defaultdict(list), set()
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.feed_offset)):
        own = waiting[r.ip] = [e for e in waiting[r.ip] if r.arrived_at - e.arrived_at <= span] + [r]
        if len(own) >= least:
            found.add((r.ip, r.feed_offset, r.arrived_at, own[0].arrived_at, len({e.path for e in own})))
            waiting[r.ip] = []
    return found


def errors(spark, folder):
    return parse_access_logs(read_table(spark, folder, "log_lines")).where("is_valid and status >= 400").collect()


def alerts(frame):
    rows = frame.select(*COLUMNS).collect()
    assert len(rows) == len({r.feed_offset for r in rows})
    return set(map(tuple, rows))


@pytest.mark.parametrize("least", [1, 3])
def test_alerts_equal_a_plain_pass(spark, sf01, least):
    expected = plain_alerts(errors(spark, sf01), least)
    assert expected and alerts(client_error_alerts(spark, sf01, min_errors=least)) == expected


def test_alerts_go_on_after_a_restart(spark, sf01, scratch):
    lines, folder = read_table(spark, sf01, "log_lines"), os.path.join(scratch, "log_lines.parquet")
    middle = lines.approxQuantile("feed_offset", [0.3, 0.6], 0)
    bounds = [-1, *middle, float("inf")]
    for low, high in zip(bounds, bounds[1:]):
        lines.where((lines.feed_offset > low) & (lines.feed_offset <= high)).coalesce(1).write.mode("append").parquet(folder)
        found = client_error_alerts(spark, scratch, store_dir=f"{scratch}/state")
        assert alerts(found) == plain_alerts(errors(spark, scratch))
