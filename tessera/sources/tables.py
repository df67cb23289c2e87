"""Stored tables: one Parquet file or folder per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of a stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _watch_pattern(path: str) -> str:
    # The file source watches folders or glob patterns.  A table stored as a single file is
    # watched through a pattern that matches exactly that file.
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded scan of a stored table: files already present form the backlog, files added
    later arrive as new micro-batches.  The schema is taken from the stored files (a metadata
    read), since a streaming source needs it declared up front."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_watch_pattern(path))
