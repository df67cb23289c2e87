"""Streaming queries over the stored feeds.

Each query reads its feed table as an unbounded stream (files present now are the backlog,
files added later arrive as new micro-batches), runs the job of :mod:`tessera.streaming.jobs`
to the end of the available input with a durable checkpoint in a fresh folder below the
shared work folder, and returns the job's result read back from its sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.records import (parse_access_logs, parse_event_envelopes, parse_event_lines,
                                       parse_log_envelopes, parse_rating_lines)
from tessera.functions.timefmt import parse_utc_datetime, utc_day
from tessera.plans.events import pair_total, running_totals, valid_events
from tessera.plans.logs import (JOIN_COLUMNS, daily_figures, per_interval_feed_counts, request_counts, three_feed_join,
                                traffic_totals)
from tessera.session import new_work_dir
from tessera.sources.streams import as_envelopes, watch_text_lines
from tessera.sources.tables import stream_table
from tessera.streaming import jobs
from tessera.streaming.alerts import bursts
from tessera.streaming.follow_ups import follow_ups

DEFAULT_LOOKUP = [("event1", 3), ("event2", 7)]

# A large backlog is worked off in micro-batches of at most this many files, so the first
# batch after a long outage stays the size of a normal one.
FILES_PER_BATCH = 1000
LOG_FIELDS_TEXT = ("ip", "date", "path", "status", "bytes_sent", "agent")


def _lines(spark: SparkSession, data_dir: str, table: str, text_path: str | None = None,
           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A feed's lines as a stream: the stored table, or text files (also compressed ones) that lie or
    arrive at ``text_path``, which know neither feed nor position."""
    if text_path is None:
        return stream_table(spark, data_dir, table, files_per_batch)
    return watch_text_lines(spark, text_path, files_per_batch).select(
        F.lit(None).cast("long").alias("feed_offset"), F.lit(None).cast("int").alias("source"), "arrived_at", F.col("value").alias("line"))


def _parse_events(spark: SparkSession, data_dir: str, text_path: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return parse_event_lines(_lines(spark, data_dir, "event_lines", text_path, files_per_batch))


def _events(spark: SparkSession, data_dir: str, sources: Sequence[int] | None = None, text_path: str | None = None,
            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return valid_events(_parse_events(spark, data_dir, text_path, files_per_batch), sources)


# ---------------------------------------------------------------------------------------------
# Parsed feeds: every row of a feed, its bad lines also kept whole in a reject table


def _parsed_rows(parsed: DataFrame, raw: str, store_dir: str) -> DataFrame:
    """Store the rows of a parsed stream in one table with a folder for the valid ones and one for the
    others, which keep their ``raw`` text; return both.  Running again adds only what is new."""
    kept = parsed.withColumn(raw, F.when(~F.col("is_valid"), F.col(raw)))
    stored = jobs.stage_batches(kept, lambda batch: batch, f"{store_dir}/rows", f"{store_dir}/checkpoint", partition_by=["is_valid"])
    return stored.read(parsed.sparkSession, parsed.schema).select(*(F.col(c).cast(kind) for c, kind in parsed.dtypes if c != raw))


def event_feed_rows(spark: SparkSession, data_dir: str, store_dir: str | None = None, text_path: str | None = None) -> DataFrame:
    """Every line of the event feeds, or of text files, with ``dt``, ``event`` and ``is_valid``."""
    lines = _lines(spark, data_dir, "event_lines", text_path)
    return _parsed_rows(parse_event_lines(lines, keep=("feed_offset", "source", "arrived_at", "line")), "line",
                        store_dir or new_work_dir(spark, "event-rows"))


def log_feed_rows(spark: SparkSession, data_dir: str, allow_root_path: bool = True,
                  store_dir: str | None = None, text_path: str | None = None) -> DataFrame:
    """Every line of the access-log feeds, or of text files, with its parsed fields and ``is_valid``."""
    lines = _lines(spark, data_dir, "log_lines", text_path)
    parsed = parse_access_logs(lines, allow_root_path=allow_root_path, keep=("feed_offset", "source", "arrived_at", "line"))
    return _parsed_rows(parsed, "line", store_dir or new_work_dir(spark, "log-rows"))


def rating_feed_rows(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every line of the rating feed with its typed rating, arrival stamp and ``is_valid``."""
    return _parsed_rows(_ratings_feed(spark, data_dir), "line", store_dir or new_work_dir(spark, "rating-rows"))


def event_message_rows(spark: SparkSession, data_dir: str, store_dir: str | None = None, records: DataFrame | None = None) -> DataFrame:
    """Every event-feed record of the message stream, from the oldest on, decoded.  ``records`` is a
    connector's stream to read in place of the stored table."""
    parsed = parse_event_envelopes(_envelopes(spark, data_dir, "event-feed", records),
                                   keep=("shard_id", "seq_no", "arrived_at", "data"))
    return _parsed_rows(parsed, "data", store_dir or new_work_dir(spark, "event-messages"))


def log_message_rows(spark: SparkSession, data_dir: str, store_dir: str | None = None, records: DataFrame | None = None) -> DataFrame:
    """Every log-feed record of the message stream, from the oldest on, decoded and parsed.  ``records``
    is a connector's stream to read in place of the stored table."""
    parsed = parse_log_envelopes(_envelopes(spark, data_dir, "log-feed", records),
                                 keep=("shard_id", "seq_no", "arrived_at", "partition_key", "data"))
    return _parsed_rows(parsed, "data", store_dir or new_work_dir(spark, "log-messages"))


# ---------------------------------------------------------------------------------------------
# Event feeds


def event_running_counts(spark: SparkSession, data_dir: str, sources: Sequence[int] | None = None, text_path: str | None = None) -> DataFrame:
    """All-time count per event type, kept as running state and re-emitted in full each batch."""
    d = new_work_dir(spark, "event-running-counts")
    sink = jobs.running_counts(_events(spark, data_dir, sources, text_path), ["event"], f"{d}/state", f"{d}/checkpoint")
    return sink.latest(spark, "event string, n bigint")


def event_counts_restart(spark: SparkSession, data_dir: str, runs: int = 3,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Running event counts run ``runs`` times from one checkpoint.  All runs but the last take one
    file at a time and stop after a batch, whatever remains; each goes on where the one before
    stopped, so no line is counted twice or lost."""
    d = checkpoint_dir or new_work_dir(spark, "event-counts-restart")
    sink = None
    for left in reversed(range(max(1, runs))):
        lines = _events(spark, data_dir, files_per_batch=1 if left else FILES_PER_BATCH)
        sink = jobs.running_counts(lines, ["event"], f"{d}/state", f"{d}/checkpoint", batches=1 if left else None)
    return sink.latest(spark, "event string, n bigint")


def event_interval_counts(spark: SparkSession, data_dir: str, interval: str = "1 hour",
                          sources: Sequence[int] | None = None, every: str | None = None, show_rows: int = 0) -> DataFrame:
    """Valid events per type in every arrival interval, counted batch by batch and added up.

    With ``every``, such as ``interval``, the job goes on in the background with one trigger for each,
    and the result has the counts so far.  ``show_rows`` prints that many counts of each batch."""
    d = new_work_dir(spark, "event-interval-counts")
    sink = jobs.interval_counts(_events(spark, data_dir, sources), ["event"], interval,
                                f"{d}/changes", f"{d}/checkpoint", every=every, show_rows=show_rows)
    current = sink.current(spark, ["window_start", "window_end", "event"],
                           "window_start timestamp, window_end timestamp, event string, n bigint")
    return current.select("window_start", "event", "n")


def event_counts_fan_out(spark: SparkSession, data_dir: str, interval: str = "1 hour",
                         sources: Sequence[int] | None = None) -> DataFrame:
    """Per-interval counts and running totals from one read of the feed: the stream keeps the
    interval counts; the running total of an event is the cumulative sum over its intervals."""
    return running_totals(event_interval_counts(spark, data_dir, interval, sources))


def _pair_counts(spark: SparkSession, data_dir: str, first: int, second: int) -> DataFrame:
    d = new_work_dir(spark, "event-pair-join")
    # Both feeds arrive in one table, so one stream read serves both: rows are tagged by their
    # feed and one aggregation counts each side.  Feeds arriving as separate streams are
    # combined with ``jobs.union_tagged`` instead.
    both = valid_events(_parse_events(spark, data_dir), [first, second])
    sink = jobs.tagged_counts(both, ["event"], "source", [first, second], f"{d}/state", f"{d}/checkpoint")
    counts = sink.latest(spark, "event string, n_1 bigint, n_2 bigint")
    tagged = counts.select("event", F.col("n_1").alias("a"), F.col("n_2").alias("b"))
    return (tagged.where(F.col("a") > 0)
            .select("event", F.col("a").alias("n1"), F.nullif(F.col("b"), F.lit(0)).alias("n2")))


def event_stream_pair_join(spark: SparkSession, data_dir: str, first: int = 1, second: int = 2) -> DataFrame:
    """Left join of two feeds' running counts per event: (event, n1, n2 or null)."""
    return _pair_counts(spark, data_dir, first, second)


def event_stream_pair_total(spark: SparkSession, data_dir: str, first: int = 1, second: int = 2) -> DataFrame:
    """Per event seen in the first feed: its running count plus the second feed's (0 if none)."""
    return pair_total(_pair_counts(spark, data_dir, first, second))


def event_counts_with_lookup(spark: SparkSession, data_dir: str, lookup: DataFrame | None = None) -> DataFrame:
    """Each valid event joined with a lookup table of weights per event name.  The default
    lookup is a two-row literal table and is broadcast; a caller's table is joined by Spark's
    size-based choice."""
    d = new_work_dir(spark, "event-lookup")
    if lookup is None:
        lookup = F.broadcast(spark.createDataFrame(DEFAULT_LOOKUP, "event string, weight bigint"))
    joined = _events(spark, data_dir).join(lookup, "event").select("feed_offset", "event", "weight")
    path = jobs.append_to_table(joined, f"{d}/out", f"{d}/checkpoint")
    return spark.read.schema("feed_offset bigint, event string, weight bigint").parquet(path)


def event_history(events: DataFrame, messages: DataFrame, store_dir: str) -> DataFrame:
    """Events by the hour in which they happened, from two streams of parsed rows: those of the
    feeds (with ``source``) and those of the message stream.

    Each batch stores its distinct events and their first arrival; reading adds the batches up.
    So a late event corrects its hour, and one that is sent or read again counts once.  An event
    counts for each route it came by; ``n_late`` are those that arrived after their hour."""
    spark, event = events.sparkSession, ["route", "dt", "event"]

    def distinct(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*event).agg(F.min("arrived_at").alias("arrived_at"))

    routes = [("feeds", events.withColumn("route", F.col("source").cast("string"))),
              ("messages", messages.withColumn("route", F.lit("messages")))]
    stored = []
    for name, rows in routes:
        sink = jobs.stage_batches(rows.where("is_valid"), distinct, f"{store_dir}/{name}", f"{store_dir}/{name}-checkpoint")
        stored.append(sink.read(spark, "route string, dt timestamp, event string, arrived_at timestamp")
                      .select(*event, "arrived_at"))
    hours = distinct(stored[0].unionByName(stored[1])).withColumn("hour", F.window("dt", "1 hour"))
    return hours.groupBy(F.col("hour.start").alias("event_hour"), "event").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrived_at") >= F.col("hour.end")).alias("n_late"))


def event_history_hourly(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hourly event counts by event time over all feeds and the message stream."""
    return event_history(_parse_events(spark, data_dir), parse_event_envelopes(_envelopes(spark, data_dir, "event-feed")),
                         store_dir or new_work_dir(spark, "event-history"))


def event_custom_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-defined running state per event type: here the number of valid lines and the
    latest event time seen, folded batch by batch with a plain Python function."""
    def update(key, values, state):
        n, latest = state if state is not None else (0, None)
        batch_latest = values.max()
        if latest is None or (batch_latest is not None and batch_latest > latest):
            latest = batch_latest
        return (n + len(values), latest)

    d = new_work_dir(spark, "event-custom-state")
    sink = jobs.keyed_state(_events(spark, data_dir), "event", update, "dt",
                            "n long, latest timestamp", "event string, n long, latest timestamp",
                            f"{d}/changes", f"{d}/checkpoint")
    return sink.current(spark, ["event"], "event string, n bigint, latest timestamp")


# ---------------------------------------------------------------------------------------------
# Rating feed


def _ratings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_lines(stream_table(spark, data_dir, "rating_lines", FILES_PER_BATCH),
                              keep=("feed_offset", "arrived_at", "line"))


def rating_feed_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the live feed into a stored ratings table exactly once; bad lines go to a reject
    table.  Re-running with the same ``store_dir`` resumes from its checkpoint."""
    d = store_dir or new_work_dir(spark, "rating-feed-ingest")
    valid, _ = jobs.parse_with_rejects(
        _ratings_feed(spark, data_dir),
        f"{d}/ratings", f"{d}/rejects", f"{d}/checkpoint", reject_cols=["feed_offset", "line"])
    stored = valid.read(spark, "feed_offset bigint, user_id int, movie_id int, rating float, rated_at string")
    return stored.select("feed_offset", "user_id", "movie_id", "rating", "rated_at")


def rating_sliding_windows(spark: SparkSession, data_dir: str, length: str = "4 hours",
                           slide: str = "2 hours") -> DataFrame:
    """Ratings and distinct raters per overlapping arrival window.  The stream keeps a count
    per (window, user); the report sums them per window, so distinct users are exact."""
    d = new_work_dir(spark, "rating-sliding-windows")
    valid = _ratings_feed(spark, data_dir).where("is_valid")
    sink = jobs.interval_counts(valid, ["user_id"], length, f"{d}/changes", f"{d}/checkpoint", slide=slide)
    per_user = sink.current(spark, ["window_start", "window_end", "user_id"],
                            "window_start timestamp, window_end timestamp, user_id int, n bigint")
    return per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------------------------------------
# Access-log feeds


def _logs(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return parse_access_logs(stream_table(spark, data_dir, "log_lines", files_per_batch)).where("is_valid")


def client_error_alerts(spark: SparkSession, data_dir: str, min_errors: int = 3, span: str = "1 hour", store_dir: str | None = None,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """An alert whenever a client address got ``min_errors`` error responses within ``span``; no error
    counts twice.  Running again with the same folder goes on where the last run stopped."""
    d = store_dir or new_work_dir(spark, "error-alerts")
    errors = _logs(spark, data_dir, files_per_batch).where("status >= 400")
    path = jobs.append_to_table(bursts(errors, "ip", "arrived_at", "feed_offset", "path", min_errors, span), f"{d}/alerts", f"{d}/checkpoint",
                                state_store=jobs.ROCKSDB)
    stored = spark.read.schema("key string, position long, at timestamp, first_at timestamp, labels long").parquet(path)
    return stored.toDF("ip", "feed_offset", "alerted_at", "first_error_at", "paths")


def event_follow_ups(spark: SparkSession, data_dir: str, first: int = 1, second: int = 2, within: str = "10 minutes", max_delay: str = "6 hours",
                     store_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """For every event of one feed the first of the same name that follows on another, null if none does.
    Running again with the same folder goes on where the last run stopped."""
    d = store_dir or new_work_dir(spark, "follow-ups")
    events = _events(spark, data_dir, [first, second], files_per_batch=files_per_batch)
    path = jobs.append_to_table(follow_ups(events, first, second, within, max_delay), f"{d}/found", f"{d}/checkpoint", state_store=jobs.ROCKSDB)
    stored = spark.read.schema("event string, dt timestamp, followed_at timestamp").parquet(path)
    return stored.groupBy("event", "dt").agg(F.min("followed_at").alias("followed_at"))


REQUEST = ("ip", "requested_at", "path", "status", "bytes_sent", "agent")


def request_history(streams: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Every request once, from named streams of parsed access logs that have their original text
    in ``raw``: how many rows carried it and when the first one arrived.

    Each batch stores its distinct requests by UTC day, and its rejects (lines that do not parse
    or have no proper date) with their text.  Reading adds the batches up, so late and repeated
    requests count like any other, and running again with the same folder adds only what is new."""
    def distinct(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrived_at"))
                .withColumn("day", utc_day(F.col("requested_at"))))

    schema = ("ip string, requested_at timestamp, path string, status int, bytes_sent bigint, agent string, "
              "copies bigint, first_arrived_at timestamp")
    stored = []
    for name, rows in streams.items():
        dated = rows.withColumn("requested_at", parse_utc_datetime(F.col("date")))
        checked = dated.withColumn("is_valid", F.col("is_valid") & F.col("requested_at").isNotNull())
        valid, _ = jobs.parse_with_rejects(
            checked, f"{store_dir}/{name}/requests", f"{store_dir}/{name}/rejects", f"{store_dir}/{name}/checkpoint",
            reject_cols=["arrived_at", "raw"], prepare=distinct, partition_by=["day"])
        stored.append(valid.read(rows.sparkSession, schema).select(*REQUEST, "copies", "first_arrived_at"))
    return reduce(DataFrame.unionByName, stored).groupBy(*REQUEST).agg(
        F.sum("copies").alias("copies"), F.min("first_arrived_at").alias("first_arrived_at"))


def request_history_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The typed request history of the access-log feeds and the message stream."""
    lines = parse_access_logs(stream_table(spark, data_dir, "log_lines", FILES_PER_BATCH), keep=("arrived_at", "line"))
    messages = parse_log_envelopes(_envelopes(spark, data_dir, "log-feed"), keep=("arrived_at", "data"))
    return request_history({"feeds": lines.withColumnRenamed("line", "raw"), "messages": messages.withColumnRenamed("data", "raw")},
                           store_dir or new_work_dir(spark, "request-history"))


def traffic_report(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Requests, errors, bytes, clients and response sizes by day and feed, with totals.

    Each batch stores the figures of its own requests.  Running again with the same folder adds what
    is new, and totals come from the stored figures, so old requests are never read again."""
    d = store_dir or new_work_dir(spark, "traffic")
    stored = jobs.stage_batches(_logs(spark, data_dir), daily_figures, f"{d}/figures", f"{d}/checkpoint")
    return traffic_totals(stored.read(spark, "day date, source int, requests long, errors long, bytes long, clients binary, sizes binary"))


def log_batch_archive(spark: SparkSession, data_dir: str, interval: str = "1 hour") -> DataFrame:
    """Valid log rows archived as JSON lines, one folder per arrival interval, read back."""
    d = new_work_dir(spark, "log-batch-archive")
    cols = ["feed_offset", "ip", "date", "path", "status", "bytes_sent", "agent"]
    sink = jobs.archive_batches(_logs(spark, data_dir), f"{d}/archive", f"{d}/checkpoint", interval, cols)
    schema = ("batch_start timestamp, feed_offset bigint, ip string, date string, path string, "
              "status int, bytes_sent bigint, agent string, batch string, batch_id int")
    return sink.read(spark, schema).select("batch_start", *cols)


def log_three_stream_join(spark: SparkSession, data_dir: str, column: str = "path",
                          interval: str = "1 hour", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The three-feed join per arrival interval, fed by the stream: each micro-batch stores the
    narrow columns of its valid rows once (a retried batch replaces its own folder), and the
    join runs over the stored rows by arrival interval, so an interval split across
    micro-batches still joins as a whole."""
    if column not in JOIN_COLUMNS:
        raise ValueError(f"column must be one of {JOIN_COLUMNS}")
    d = new_work_dir(spark, "log-three-feed-join")
    keep = ["feed_offset", "source", "arrived_at", column]
    sink = jobs.stage_rows(_logs(spark, data_dir, files_per_batch), f"{d}/rows", f"{d}/checkpoint", keep)
    types = {"path": "string", "ip": "string", "status": "int", "agent": "string"}
    schema = f"feed_offset bigint, source int, arrived_at timestamp, {column} {types[column]}"
    return three_feed_join(sink.read(spark, schema).select(*keep), column, interval)


def log_path_request_counts(spark: SparkSession, data_dir: str, column: str = "path",
                            interval: str = "1 hour") -> DataFrame:
    """Running per-key counts over the three-feed join: each batch stores what it adds to the
    counts (a, b, c) of an arrival interval and key; the result follows from their sums without
    building the join."""
    if column not in JOIN_COLUMNS:
        raise ValueError(f"column must be one of {JOIN_COLUMNS}")
    d = new_work_dir(spark, "log-request-counts")
    sink = jobs.partial_counts(_logs(spark, data_dir),
                               lambda batch: per_interval_feed_counts(batch, column, interval),
                               f"{d}/counts", f"{d}/checkpoint")
    return request_counts(sink.current(spark, ["window_start", "key"],
                                       "window_start timestamp, key string, a bigint, b bigint, c bigint"))


# ---------------------------------------------------------------------------------------------
# Message-stream envelopes


def _envelopes(spark: SparkSession, data_dir: str, stream: str, records: DataFrame | None = None) -> DataFrame:
    if records is not None:
        return as_envelopes(records)
    return stream_table(spark, data_dir, "envelopes", FILES_PER_BATCH).where(F.col("stream") == stream)


def envelope_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes from the oldest record -> events -> running count per type; the whole state is
    snapshotted under the batch id after each non-empty batch."""
    d = new_work_dir(spark, "envelope-event-counts")
    valid = parse_event_envelopes(_envelopes(spark, data_dir, "event-feed")).where("is_valid")
    sink = jobs.running_counts(valid, ["event"], f"{d}/snapshots", f"{d}/checkpoint")
    return sink.latest(spark, "event string, n bigint")


def envelope_log_counts(spark: SparkSession, data_dir: str, column: str = "agent",
                        state_partitions: int | None = None) -> DataFrame:
    """Running counts of valid log envelopes by a chosen log field, snapshotted per batch."""
    if column not in LOG_FIELDS_TEXT:
        raise ValueError(f"column must be one of {LOG_FIELDS_TEXT}")
    d = new_work_dir(spark, "envelope-log-counts")
    valid = parse_log_envelopes(_envelopes(spark, data_dir, "log-feed")).where("is_valid")
    keyed = valid.select(F.col(column).cast("string").alias("key"))
    # Keyed by a client address the state holds one row per address; give such a job more
    # state partitions than the default.
    sink = jobs.running_counts(keyed, ["key"], f"{d}/snapshots", f"{d}/checkpoint",
                               state_partitions=state_partitions)
    return sink.latest(spark, "key string, n bigint")


def fixed_start(spark: SparkSession, folder: str, start=None):
    """The start time of a tailing job, fixed when it first runs and kept in its checkpoint
    folder, so a restart neither moves it nor re-reads the backlog."""
    marker = f"{folder.rstrip('/')}/start"
    try:
        row = spark.read.schema("start timestamp").json(marker).first()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        row = None
    if row is not None:
        return row.start
    first = spark.createDataFrame([(start,)], "start timestamp") if start is not None else \
        spark.range(1).select(F.current_timestamp().alias("start"))
    first.coalesce(1).write.mode("append").json(marker)
    return spark.read.schema("start timestamp").json(marker).first().start


# A stored table was written before any job that reads it; its replay starts within the table.
REPLAY_START = dt.datetime(2026, 6, 4, tzinfo=dt.timezone.utc)


def envelope_tail_event_counts(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                               checkpoint_dir: str | None = None, records: DataFrame | None = None) -> DataFrame:
    """Running event counts that skip the backlog: only envelopes that arrived at or after ``start``
    count.  By default that is the moment the job first runs for a live stream of ``records``, and
    ``REPLAY_START`` for the stored table."""
    d = checkpoint_dir or new_work_dir(spark, "envelope-tail-counts")
    since = fixed_start(spark, d, start or (REPLAY_START if records is None else None))
    valid = (parse_event_envelopes(_envelopes(spark, data_dir, "event-feed", records))
             .where(F.col("is_valid") & (F.col("arrived_at") >= F.lit(since))))
    sink = jobs.running_counts(valid, ["event"], f"{d}/snapshots", f"{d}/checkpoint")
    return sink.latest(spark, "event string, n bigint")


# ---------------------------------------------------------------------------------------------
# Rating files dropped into a watched folder

LOW_USERS_SQL_TEXT = "SELECT user_id, rating FROM rating_file_stream WHERE user_id < :bound"


def rating_user_counts_from_files(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Running number of ratings per user over headerless CSV rating files arriving in
    ``folder``; the complete table is emitted on every trigger.  A null user is a group too."""
    from tessera.sources.streams import watch_rating_files

    d = work_dir or new_work_dir(spark, "rating-user-counts")
    sink = jobs.running_counts(watch_rating_files(spark, folder), ["user_id"], f"{d}/state", f"{d}/checkpoint")
    return sink.latest(spark, "user_id int, n bigint")


def low_user_ratings_from_files(spark: SparkSession, folder: str, bound: int = 481,
                                as_sql: bool = False, work_dir: str | None = None) -> DataFrame:
    """Ratings of users with ids below ``bound``, two columns, appended once each.  With
    ``as_sql`` the same filter runs as SQL text over a streaming view."""
    from tessera.sources.streams import watch_rating_files

    d = work_dir or new_work_dir(spark, "rating-low-users")
    stream = watch_rating_files(spark, folder)
    if as_sql:
        stream.createOrReplaceTempView("rating_file_stream")
        low = spark.sql(LOW_USERS_SQL_TEXT, args={"bound": bound})
    else:
        low = stream.where(F.col("user_id") < bound).select("user_id", "rating")
    path = jobs.append_to_table(low, f"{d}/out", f"{d}/checkpoint")
    return spark.read.schema("user_id int, rating float").parquet(path)


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL


def _sliding_windows_sql() -> str:
    from tessera.plans.feeds import RATING_LINES_PARSE_SQL

    # With a 4-hour window sliding by 2 hours, a row lies in the window starting at its 2-hour
    # bucket and in the one starting a slide earlier.
    return f"""
WITH v AS (SELECT arrived_at, user_id FROM ({RATING_LINES_PARSE_SQL}) WHERE is_valid),
b AS (SELECT time_bucket(INTERVAL 2 HOUR, arrived_at) AS s, user_id FROM v),
w AS (SELECT s AS ws, user_id FROM b UNION ALL SELECT s - INTERVAL 2 HOUR, user_id FROM b)
SELECT ws AS window_start, ws + INTERVAL 4 HOUR AS window_end, count(*) AS n, count(DISTINCT user_id) AS users
FROM w GROUP BY ws
"""


RATING_SLIDING_WINDOWS_SQL = _sliding_windows_sql()
