"""Stream jobs replayed over files written here, one micro-batch per file, in arrival order.

Checks: a stream's final state equals the batch result, a restart from the checkpoint neither
loses nor repeats rows, retried batches are idempotent, and the documented golden cases.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.records import parse_event_lines
from tessera.plans import streams
from tessera.sources.tables import stream_table
from tessera.streaming import jobs
from tessera.streaming.sinks import BatchTableSink
from tests.conftest import  normalize


def write_slice(df, folder: str) -> None:
    """Add one file to a watched table folder (files are picked up in modification order)."""
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def slices(df, column: str, n: int):
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n + 1
    return [df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step)) for i in range(n)]


def test_sliding_window_golden(spark, scratch):
    t = dt.datetime(2026, 6, 1, 10, 0, 3)
    schema = "feed_offset long, arrived_at timestamp, line string"
    write_slice(spark.createDataFrame([(0, t, "1:2:3")], schema), f"{scratch}/rating_lines.parquet")
    valid = streams.parse_rating_lines(stream_table(spark, scratch, "rating_lines")).where("is_valid")
    sink = jobs.interval_counts(valid, ["user_id"], "4 seconds", f"{scratch}/c", f"{scratch}/ck", slide="2 seconds")
    windows = sink.current(spark, ["window_start", "window_end", "user_id"],
                           "window_start timestamp, window_end timestamp, user_id int, n bigint").collect()
    assert len(windows) == 2 and all(w.window_start <= t < w.window_end for w in windows)


def test_ingest_exactly_once_across_restarts(spark, sf001, scratch):
    source = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    parts = slices(source, "feed_offset", 3)
    table = f"{scratch}/rating_lines.parquet"
    store = f"{scratch}/store"
    write_slice(parts[0], table)
    streams.rating_feed_ingest(spark, scratch, store_dir=store)
    write_slice(parts[1], table)
    write_slice(parts[2], table)
    stored = streams.rating_feed_ingest(spark, scratch, store_dir=store)
    expected = streams.parse_rating_lines(source).where("is_valid")
    assert stored.count() == expected.count() == stored.select("feed_offset").distinct().count()
    rejects = spark.read.parquet(f"{store}/rejects")
    assert rejects.count() == source.count() - expected.count()


def test_retried_batch_replaces_its_output(spark, scratch):
    sink = BatchTableSink(f"{scratch}/t")
    batch = spark.range(5).toDF("v")
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    assert sink.read(spark).count() == 10


def test_log_archive_folders_hold_their_batch(spark, sf001):
    archived = streams.log_batch_archive(spark, sf001)
    root = [p for p in archived.inputFiles()][0].split("/batch=")[0].replace("file:", "")
    folders = sorted(f for f in os.listdir(root) if f.startswith("batch="))
    assert folders, "no batch folders"
    for folder in folders[:5]:
        rows = spark.read.json(os.path.join(root, folder)).select("batch_start").distinct().collect()
        assert len(rows) == 1
    valid = streams.parse_access_logs(spark.read.parquet(f"{sf001}/log_lines.parquet")).where("is_valid")
    assert archived.count() == valid.count()


def test_tail_counts_keep_their_start_across_restarts(spark, sf001, scratch):
    env = spark.read.parquet(f"{sf001}/envelopes.parquet")
    span = env.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    start = span[0] + (span[1] - span[0]) / 2
    run_dir = f"{scratch}/tail"
    first = streams.envelope_tail_event_counts(spark, sf001, start=start, checkpoint_dir=run_dir)
    # A restart with another start keeps the one fixed at the first run.
    again = streams.envelope_tail_event_counts(spark, sf001, start=span[1], checkpoint_dir=run_dir)
    parsed = streams.parse_event_envelopes(env.where(F.col("stream") == "event-feed"))
    expected = (parsed.where(F.col("is_valid") & (F.col("arrived_at") >= F.lit(start)))
                .groupBy("event").count().collect())
    assert normalize(first.collect()) == normalize(expected) == normalize(again.collect())
    assert sum(r["count"] for r in expected) > 0


def test_preview_is_bounded(spark):
    from tessera.streaming.sinks import preview

    lines = []
    preview("events", rows=3, out=lines.append)(spark.range(100).toDF("v"), 7)
    assert lines[0] == "--- events (batch 7) ---" and len(lines) == 4


def test_rating_file_streams(spark, scratch):
    folder = f"{scratch}/incoming"
    os.makedirs(folder)
    # Three-field files give a null rating time; a row without a user forms its own group.
    files = ["1,10,4.0\n2,11,3.5\n", "1,12,5.0,1700000000\n,13,2.0,1700000001\n", "500,14,1.0\n"]
    for i, body in enumerate(files):
        with open(os.path.join(folder, f"part{i}.csv"), "w") as fh:
            fh.write(body)
        os.utime(os.path.join(folder, f"part{i}.csv"), (1_700_000_000 + i, 1_700_000_000 + i))
    counts = streams.rating_user_counts_from_files(spark, folder, work_dir=f"{scratch}/c")
    assert sorted(((r.user_id is None, r.user_id or 0), r.n) for r in counts.collect()) == \
        [((False, 1), 2), ((False, 2), 1), ((False, 500), 1), ((True, 0), 1)]
    plain = streams.low_user_ratings_from_files(spark, folder, bound=481, work_dir=f"{scratch}/a")
    as_sql = streams.low_user_ratings_from_files(spark, folder, bound=481, as_sql=True, work_dir=f"{scratch}/b")
    expected = [(1, 4.0), (1, 5.0), (2, 3.5)]
    assert sorted(tuple(r) for r in plain.collect()) == expected
    assert sorted(tuple(r) for r in as_sql.collect()) == expected


def test_watched_text_and_envelope_folders(spark, sf001, scratch):
    from tessera.functions.records import parse_event_envelopes
    from tessera.sources.streams import watch_json_envelopes, watch_text_lines

    lines = [r.line for r in spark.read.parquet(f"{sf001}/event_lines.parquet").collect()]
    os.makedirs(f"{scratch}/lines")
    for i in range(3):
        part = [ln for j, ln in enumerate(lines) if j % 3 == i and "\n" not in ln and "\r" not in ln]
        with open(f"{scratch}/lines/part{i}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(part) + "\n")
    parsed = parse_event_lines(watch_text_lines(spark, f"{scratch}/lines", 1), line_col="value", keep=())
    sink = jobs.running_counts(parsed.where("is_valid"), ["event"], f"{scratch}/s1", f"{scratch}/c1")
    kept = [ln for ln in lines if "\n" not in ln and "\r" not in ln]
    expected = (parse_event_lines(spark.createDataFrame([(ln,) for ln in kept], "line string"), keep=())
                .where("is_valid").groupBy("event").count().collect())
    assert normalize(sink.latest(spark).collect()) == normalize(expected)

    env = spark.read.parquet(f"{sf001}/envelopes.parquet").where("stream = 'event-feed'")
    # JSON-lines files hold one record per line, so multi-line (indented) records are left out.
    data = [r.data for r in env.collect() if "\n" not in r.data]
    os.makedirs(f"{scratch}/env")
    with open(f"{scratch}/env/part0.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(data) + "\n")
    decoded = parse_event_envelopes(watch_json_envelopes(spark, f"{scratch}/env"), keep=())
    sink2 = jobs.running_counts(decoded.where("is_valid"), ["event"], f"{scratch}/s2", f"{scratch}/c2")
    expected2 = (parse_event_envelopes(spark.createDataFrame([(x,) for x in data], "data string"), keep=())
                 .where("is_valid").groupBy("event").count().collect())
    assert normalize(sink2.latest(spark).collect()) == normalize(expected2)
