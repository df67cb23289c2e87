"""Structured Streaming jobs for the feeds.

Each job takes a streaming DataFrame (from any source: a watched folder, a table, a message
stream connector), a checkpoint folder and an output folder, runs with the sinks of
:mod:`tessera.streaming.sinks`, and has a reader for its result.  Time in these jobs is arrival
time, as the feeds define it: an interval or window is a range of ``arrived_at``, so results do
not depend on how rows fall into micro-batches, and a replay gives the same answer as the live
run.

Every job takes ``every``: left out, it processes what is available and stops (replays and
scheduled catch-up runs); given (``"1 hour"``), it starts a live query with one trigger per
interval and returns while it runs (the returned sink's ``query`` stops it).  Stateful jobs
take ``state_partitions``, fixed at the first start; by default the session's shuffle
partitions.

Running state lives in the state store behind the checkpoint (RocksDB when the session is built
with :func:`tessera.session.get_session`), so it is kept for any number of keys and survives a
restart; a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timefmt import FOLDER_TIME, utc_text
from tessera.streaming.sinks import (BatchTableSink, ChangeLogSink, PartialCountSink, SnapshotSink, fan_out,
                                     preview, run_available)


def _start(stream: DataFrame, mode: str, handler, checkpoint: str, name: str | None,
           every: str | None = None, state_partitions: int | None = None, batches: int | None = None):
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler)
    return run_available(writer, checkpoint, name, every, state_partitions, batches=batches)


# ---------------------------------------------------------------------------------------------
# Parse with a reject output


def parse_with_rejects(parsed: DataFrame, valid_path: str, reject_path: str, checkpoint: str,
                       reject_cols: Sequence[str] | None = None, valid_cols: Sequence[str] | None = None,
                       every: str | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                      partition_by: Sequence[str] = ()) -> tuple[BatchTableSink, BatchTableSink]:
    """Store valid rows and reject rows of a parsed stream in two tables, each batch once.
    ``prepare`` turns a batch's valid rows into those to store."""
    valid = BatchTableSink(
        valid_path, prepare=lambda b: prepare(b.where("is_valid").select(*(valid_cols or b.columns))), partition_by=partition_by)
    rejects = BatchTableSink(
        reject_path,
        prepare=lambda b: b.where(~F.col("is_valid")).select(*(reject_cols or b.columns)))
    valid.query = rejects.query = _start(parsed, "append", fan_out(valid, rejects), checkpoint, None, every)
    return valid, rejects


# ---------------------------------------------------------------------------------------------
# Running and interval counts


def running_counts(keyed: DataFrame, keys: Sequence[str], snapshot_path: str, checkpoint: str,
                   name: str | None = None, every: str | None = None,
                   state_partitions: int | None = None, batches: int | None = None) -> SnapshotSink:
    """All-time row count per key, the complete table emitted on every trigger (unchanged keys
    included) and snapshotted under the batch id.  With ``batches`` it stops after so many."""
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    sink = SnapshotSink(snapshot_path)
    sink.query = _start(counts, "complete", sink, checkpoint, name, every, state_partitions, batches)
    return sink


def partial_counts(stream: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   every: str | None = None, show_rows: int = 0) -> PartialCountSink:
    """Counts that add up over batches: ``count`` turns one micro-batch into its counts, which
    are stored under the batch id and summed by the reader.  The stream keeps no state, however
    many intervals and keys pass by.  With ``show_rows`` each batch's counts are also printed
    (at most that many rows) for monitoring."""
    sink = PartialCountSink(path, count)
    show = preview("interval counts", show_rows)
    handler = fan_out(sink, lambda batch, batch_id: show(count(batch), batch_id)) if show_rows else sink
    sink.query = _start(stream, "append", handler, checkpoint, None, every)
    return sink


def interval_counts(keyed: DataFrame, keys: Sequence[str], interval: str, path: str,
                    checkpoint: str, slide: str | None = None, every: str | None = None,
                    show_rows: int = 0) -> PartialCountSink:
    """Row count per arrival window and key.  ``slide`` makes the windows overlap."""
    w = F.window("arrived_at", interval, slide) if slide else F.window("arrived_at", interval)

    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n"))

    return partial_counts(keyed, count, path, checkpoint, every, show_rows)


def tagged_counts(tagged: DataFrame, keys: Sequence[str], tag: str, tags: Sequence,
                  snapshot_path: str, checkpoint: str, every: str | None = None,
                  state_partitions: int | None = None) -> SnapshotSink:
    """One aggregation over a union of several streams, each row tagged with its stream:
    ``n_<i>`` counts the rows of the i-th tag per key.
    This is how running counts of several streams are joined: Structured Streaming cannot
    join two aggregations, but one aggregation of the tagged union yields the same table."""
    counts = tagged.groupBy(*keys).agg(
        *[F.count_if(F.col(tag) == t).alias(f"n_{i + 1}") for i, t in enumerate(tags)])
    sink = SnapshotSink(snapshot_path)
    sink.query = _start(counts, "complete", sink, checkpoint, None, every, state_partitions)
    return sink


def union_tagged(streams: Sequence[DataFrame], tag: str = "side") -> DataFrame:
    """Union of streams with a tag column saying which stream each row came from (1, 2, ...)."""
    tagged = [s.withColumn(tag, F.lit(i + 1)) for i, s in enumerate(streams)]
    out = tagged[0]
    for s in tagged[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------------------------------------
# Stream-static join and append-only outputs

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_to_table(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    every: str | None = None, state_store: str | None = None) -> str:
    """Append-mode file sink: exactly-once through the sink's own commit log."""
    run_available(stream.writeStream.outputMode("append").format(fmt).option("path", path), checkpoint,
                  every=every, state_store=state_store)
    return path


def stage_batches(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                  every: str | None = None, partition_by: Sequence[str] = ()) -> BatchTableSink:
    """Store what ``prepare`` makes of each micro-batch, once, under the batch id.  ``partition_by``
    names columns of a few values: every task writes a file for each."""
    sink = BatchTableSink(path, prepare=prepare, partition_by=partition_by, gather=False)
    sink.query = _start(stream, "append", sink, checkpoint, None, every)
    return sink


def stage_rows(stream: DataFrame, path: str, checkpoint: str, columns: Sequence[str],
               every: str | None = None) -> BatchTableSink:
    """Store the given columns of each micro-batch once, as Parquet under the batch id (a
    retried batch replaces its own folder), for batch work that needs whole intervals."""
    return stage_batches(stream, lambda batch: batch.select(*columns), path, checkpoint, every)


def archive_batches(valid: DataFrame, path: str, checkpoint: str, interval: str = "1 hour",
                    columns: Sequence[str] = (), every: str | None = None) -> BatchTableSink:
    """JSON-lines archive with one folder per arrival interval (``batch=<start>``), holding one
    sub-folder per micro-batch that contributed to it; a retried micro-batch replaces its own
    sub-folder, and intervals without rows get no folder."""
    def prepare(batch: DataFrame) -> DataFrame:
        start = F.window("arrived_at", interval)["start"]
        return batch.select(start.alias("batch_start"), *columns, utc_text(start, FOLDER_TIME).alias("batch"))

    sink = BatchTableSink(path, prepare=prepare, partition_by=["batch"], fmt="json")
    sink.query = _start(valid, "append", sink, checkpoint, None, every)
    return sink


# ---------------------------------------------------------------------------------------------
# Caller-defined state per key


def keyed_state(stream: DataFrame, key: str, update: Callable, value_col: str, state_schema: str,
                output_schema: str, log_path: str, checkpoint: str,
                every: str | None = None, state_partitions: int | None = None) -> ChangeLogSink:
    """Keep caller-defined state per key across batches.

    ``update(key, values: pandas.Series, state: tuple | None) -> tuple`` folds a batch's new
    values for one key into its state.  Built on ``applyInPandasWithState``; a key with no new
    rows in a batch is not called (its state is kept as it was).  Each batch's new states are
    written to a change log keyed by ``key``.
    """
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    from tessera.session import ship_package

    ship_package(stream.sparkSession)

    def step(key_tuple, frames, state):
        current = state.get if state.exists else None
        for pdf in frames:
            current = update(key_tuple[0], pdf[value_col], current)
        state.update(current)
        yield pd.DataFrame([(key_tuple[0], *current)], columns=[f.split()[0] for f in output_schema.split(",")])

    out = stream.select(key, value_col).groupBy(key).applyInPandasWithState(
        step, outputStructType=output_schema, stateStructType=state_schema,
        outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)
    sink = ChangeLogSink(log_path)
    sink.query = _start(out, "update", sink, checkpoint, None, every, state_partitions)
    return sink


def read_change_log(spark: SparkSession, sink: ChangeLogSink, keys: Sequence[str], schema: str) -> DataFrame:
    return sink.current(spark, keys, schema)
