"""Ranking without moving a whole group, or a whole table, into one task.

* :func:`top_k_per_group` relies on Spark's window group limit: with ``row_number() <= k`` the
  planner keeps at most ``k`` rows per group in every task *before* the shuffle, so a group
  holding a third of the table still ships only ``k`` rows per task.
* :func:`global_rank` numbers every row of a large result in a total order: a range
  partitioning sorts the rows in parallel, each partition's row count gives its offset, and
  ranks are offset plus position.  The sorted table is checkpointed to the shared work folder
  first, so offsets and positions come from one materialisation even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.session import work_root


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (which must break all ties), with
    ``rank`` 1..k.  Groups with fewer rows keep them all."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, ranked 1..k.  ``orderBy`` + ``limit`` plans as a
    per-task top-k followed by a merge of at most ``k`` rows per task; the final numbering runs
    over those ``k`` rows only."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Rank every row 1..N in ``order`` (which must break all ties), in parallel."""
    work_root(df.sparkSession)
    # Without an explicit count the range exchange is sized by AQE; coalesced partitions still
    # hold contiguous ranges, and ids are taken after the exchange and stored by the checkpoint.
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    staged = (spread
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: its first position and how many rows come before it.
    bounds = staged.groupBy("_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = bounds.withColumn(
        "_before",
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = staged.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
    return ranked.withColumn(
        rank_col,
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_pos", "_first", "_before")


def kth_value_cut(counts: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                  tie_col: str) -> DataFrame:
    """Per group, the value of the k-th row when rows are ordered by ``value_col`` descending;
    groups with fewer than ``k`` rows get no cut."""
    top = top_k_per_group(counts, group_cols, [F.desc(value_col), F.asc(tie_col)], k, "_r")
    return top.where(F.col("_r") == k).select(*group_cols, F.col(value_col).alias("cut"))


def exclude_top_k(counts: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                  tie_col: str) -> DataFrame:
    """Drop every row at least as large as the k-th largest of its group (ties with the k-th go
    too); a group with ``k`` or fewer rows keeps nothing.  The cut table has one row per group,
    and the join needs no collect to the driver."""
    cuts = kth_value_cut(counts, group_cols, value_col, k, tie_col)
    return (counts.join(cuts, list(group_cols))
            .where(F.col(value_col) < F.col("cut"))
            .drop("cut"))
