"""Idempotent micro-batch sinks.

A micro-batch can be retried after a failure, so every sink here writes under the batch id and
overwrites on retry: a repeated batch replaces its own output and never adds rows twice.  The
streaming checkpoint records which batches committed, so a restarted query resumes after the
last one.

* :class:`SnapshotSink` -- the whole result of each non-empty batch (complete mode), e.g. all
  running counts, under ``batch_id=N``; :meth:`SnapshotSink.latest` reads the newest one.
* :class:`ChangeLogSink` -- the rows a batch changed (update mode) under ``batch_id=N``;
  :meth:`ChangeLogSink.current` keeps the newest version of every key.
* :class:`PartialCountSink` -- what each batch adds to counts under ``batch_id=N``;
  :meth:`PartialCountSink.current` adds the batches up, so the stream itself keeps no state.
* :class:`BatchTableSink` -- append-style tables (stored ratings, archives, rejects), each
  batch in its own partition folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
                  every: str | None = None, state_partitions: int | None = None,
                  state_store: str | None = None, batches: int | None = None) -> StreamingQuery:
    """Run a streaming query with a durable checkpoint.

    Without ``every``: process everything available now, in as many micro-batches as the
    source's rate limits ask for, then stop (a replay or a scheduled catch-up run).  With
    ``every`` (e.g. ``"1 hour"``): start a live query that triggers once per interval and
    return it running.  Either way, restarting with the same checkpoint resumes after the
    last committed batch.  ``state_partitions`` sets the number of state (shuffle) partitions
    the query is created with, by default the session's shuffle partitions; it cannot change
    later for the same checkpoint.  ``state_store`` names the state store that the query needs, by
    default the session's.  With ``batches`` the run stops after so many, also while input remains."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    spark = SparkSession.getActiveSession()
    wanted = {_PARTITIONS: state_partitions, _STATE_STORE: state_store}
    previous = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, str(value or previous[name]))
    try:
        query = w.start()
    finally:
        # The query keeps the values it started with (and its checkpoint fixes them for restarts).
        for name, value in previous.items():
            spark.conf.set(name, value)
    if every:
        return query
    if batches:
        while query.isActive and len(query.recentProgress) < batches:
            query.awaitTermination(0.1)
        query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all batches below ``path``, or None when no batch is written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class SnapshotSink:
    """Writes the full result of every non-empty batch to ``{path}/batch_id={id}``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.last_written: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The emptiness check and the write share one computation of the batch.
        batch.persist()
        try:
            if batch.isEmpty():
                return
            batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
            self.last_written = batch_id
        finally:
            batch.unpersist()

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The newest snapshot: the one this process wrote last, else found by listing."""
        if self.last_written is not None:
            return spark.read.parquet(f"{self.path}/batch_id={self.last_written}")
        log = _stored(spark, self.path)
        if log is None:
            if schema is None:
                raise ValueError("no snapshot written yet")
            return spark.createDataFrame([], schema)
        newest = log.agg(F.max("batch_id")).first()[0]
        return spark.read.parquet(f"{self.path}/batch_id={newest}")


class ChangeLogSink:
    """Writes the rows each batch changed to ``{path}/batch_id={id}``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, keys: Sequence[str], schema: str) -> DataFrame:
        """The newest version of every key (one shuffle on the key)."""
        log = _stored(spark, self.path)
        if log is None:
            return spark.createDataFrame([], schema)
        values = [c for c in log.columns if c not in keys and c != "batch_id"]
        newest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


class PartialCountSink:
    """Counts each batch by itself and writes the counts to ``{path}/batch_id={id}``.

    A retried batch replaces its own counts.  Rows that arrive late for an old interval are
    simply counted by the batch that brings them."""

    def __init__(self, path: str, count: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.count = count

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.count(batch).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, keys: Sequence[str], schema: str) -> DataFrame:
        """The counts of all batches added up per key."""
        parts = _stored(spark, self.path)
        if parts is None:
            return spark.createDataFrame([], schema)
        counts = [c for c in parts.columns if c not in keys and c != "batch_id"]
        return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


class BatchTableSink:
    """Appends each batch to a table partitioned by batch; a retried batch replaces only its
    own partition (dynamic partition overwrite).  ``prepare`` turns the micro-batch into the
    rows to store and may add more partition columns."""

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: Sequence[str] = (), fmt: str = "parquet", gather: bool = True):
        self.path = path.rstrip("/")
        self.prepare = prepare
        self.partition_by = list(partition_by)
        self.fmt = fmt
        self.gather = gather

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        rows = rows.withColumn("batch_id", F.lit(batch_id))
        if self.partition_by and self.gather:
            # Group each folder's rows into few tasks (few files per folder); adaptive
            # execution splits a folder that holds too many rows for one task.
            rows = rows.hint("rebalance", *self.partition_by)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, "batch_id").format(self.fmt).save(self.path))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None and self.fmt != "parquet":
            reader = reader.schema(schema)
        try:
            return reader.format(self.fmt).load(self.path)
        except Exception as err:  # nothing stored yet
            if schema is not None and ("PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)):
                return spark.createDataFrame([], schema)
            raise


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One micro-batch handler that feeds several sinks from a single read of the source; the
    batch is persisted while the sinks run so the source is scanned once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


def preview(title: str, rows: int = 10, out: Callable[[str], None] = print) -> Callable[[DataFrame, int], None]:
    """A monitoring handler: print at most ``rows`` rows of each batch under a title.  The
    ``limit`` bounds what reaches the driver however large the batch is."""
    def show(batch: DataFrame, batch_id: int) -> None:
        out(f"--- {title} (batch {batch_id}) ---")
        for row in batch.limit(rows).collect():
            out(", ".join("" if v is None else str(v) for v in row))
    return show
