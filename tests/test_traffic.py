"""The traffic report against exact figures, built in one go and day by day."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.functions.records import parse_access_logs
from tessera.plans.streams import traffic_report
from tessera.sources.tables import read_table


def check(spark, folder, report):
    groups = defaultdict(list)
    for r in parse_access_logs(read_table(spark, folder, "log_lines")).where("is_valid").collect():
        for day in (r.arrived_at.date(), None):
            for source in (r.source, None):
                groups[day, source].append(r)
    rows = report.collect()
    assert len(rows) == len(groups) == len({(r.day, r.source) for r in rows})
    for r in rows:
        own = groups[r.day, r.source]
        sizes = [x.bytes_sent for x in own if x.bytes_sent is not None]
        assert (r.requests, r.errors, r.bytes) == (len(own), sum(x.status >= 400 for x in own), sum(sizes) if sizes else None)
        clients = len({x.ip for x in own})
        assert abs(r.clients_est - clients) <= 0.1 * clients
        for p, found in ((0.5, r.bytes_p50), (0.99, r.bytes_p99)):
            assert sum(x < found for x in sizes) <= (p + 0.01) * len(sizes) and sum(x <= found for x in sizes) >= (p - 0.01) * len(sizes)


def test_report_equals_exact_figures(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    check(spark, sf001, traffic_report(spark, sf001))


def test_a_new_day_is_added_alone(spark, sf001, scratch):
    lines, folder = read_table(spark, sf001, "log_lines"), os.path.join(scratch, "log_lines.parquet")
    middle = "2026-06-04 12:00:00"
    for part in (F.col("arrived_at") < middle, F.col("arrived_at") >= middle):
        lines.where(part).write.mode("append").parquet(folder)
        check(spark, scratch, traffic_report(spark, scratch, store_dir=f"{scratch}/report"))
    assert len([x for x in os.listdir(f"{scratch}/report/figures") if x.startswith("batch_id=")]) == 2
    empty = spark.createDataFrame([], lines.schema)
    empty.write.parquet(f"{scratch}/none/log_lines.parquet")
    assert traffic_report(spark, f"{scratch}/none").count() == 0
