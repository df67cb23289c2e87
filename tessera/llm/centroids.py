"""Clusters of whole-number vectors around centroids, with the columns of the vectors dealt out.

Vectors are cut into shards: some thousand rows by a block of columns.  In each round every shard
works out the exact partial distances of its rows to its slice of the centroids; those of a row's
shards are added up, and the nearest centroid wins.  The choice goes back to the shards, each of
which updates its own slice.  A task thus holds one shard and one slice, however long the vectors.

Shards stay where they are between rounds: only partial distances and choices are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.chunks import arrow_column
from tessera.session import ship_package, work_root

SHARD_ROWS = 8192
SHARD_COLUMNS = 16
# Distances and their sums stay exact in 64 bits up to this size of a component.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """``members``: the id column, ``cluster`` and ``distance`` (squared) of each vector;
    ``centroids``: one row for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    scaled = np.floor(scale * vectors)
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise ValueError(f"a component times {scale} reaches {LARGEST}; distances would not be exact")
    return scaled.astype(np.int32)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column with one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.ravel(), kind))


def _shards(width: int, scale: int):
    """Cut rows into shards.  Only a chunk's first shard carries the ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                rows = batch.slice(start, SHARD_ROWS)
                cells = whole_numbers(_matrix(rows["vector"], width), scale)
                for block, column in enumerate(range(0, width, SHARD_COLUMNS)):
                    ids = rows["id"] if block == 0 else rows["id"].slice(0, 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([block], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                         _lists(cells[:, column:column + SHARD_COLUMNS], pa.int32())], ["chunk", "block", "ids", "cells"])
                chunk += 1

    return cut


def _slice(centroids: np.ndarray, block: int) -> np.ndarray:
    return centroids[:, block * SHARD_COLUMNS:(block + 1) * SHARD_COLUMNS]


def _partial_distances(centroids: np.ndarray):
    """Squared distances of a shard's rows to the centroids over the shard's columns."""
    @arrow_column("array<long>")
    def partial(blocks: pa.Array, cells: pa.Array) -> pa.Array:
        out = []
        for block, shard in zip(blocks.to_pylist(), cells):
            own = _slice(centroids, block)
            x = shard.values.to_numpy().astype(np.int64).reshape(-1, own.shape[1])
            out.append(np.stack([((x - c) ** 2).sum(axis=1) for c in own], axis=1).ravel())
        return pa.array(out, pa.list_(pa.int64()))

    return partial


def _nearest(clusters: int):
    """Add up a chunk's partial distances and choose the nearest centroid, or the first of several."""
    def choose(shards: pa.Table) -> pa.Table:
        total = sum(x.values.to_numpy() for x in shards["partial"]).reshape(-1, clusters)
        best = total.argmin(axis=1)
        return pa.table({"chunk": shards["chunk"][:1], "clusters": _lists(best, pa.int32()),
                         "distances": _lists(total[np.arange(len(total)), best], pa.int64())})

    return choose


def _column_sums():
    """The sum of each column of a shard over the rows of each cluster."""
    names = {"cluster": pa.int32(), "column": pa.int32(), "total": pa.int64(), "n": pa.int64()}

    @arrow_column("array<struct<cluster: int, column: int, total: long, n: long>>")
    def sums(blocks: pa.Array, cells: pa.Array, clusters: pa.Array) -> pa.Array:
        out = []
        for block, shard, chosen in zip(blocks.to_pylist(), cells, clusters):
            chosen = chosen.values.to_numpy()
            x, found = shard.values.to_numpy().reshape(len(chosen), -1), []
            for cluster in np.unique(chosen).tolist():
                own = x[chosen == cluster]
                found += [{"cluster": cluster, "column": block * SHARD_COLUMNS + k, "total": total, "n": len(own)}
                          for k, total in enumerate(own.sum(axis=0, dtype=np.int64).tolist())]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct(names)))

    return sums


def _assigned(shards: DataFrame, centroids: np.ndarray) -> DataFrame:
    """For each chunk the nearest centroid of every row and its squared distance."""
    partial = shards.select("chunk", _partial_distances(centroids)("block", "cells").alias("partial"))
    return partial.groupBy("chunk").applyInArrow(_nearest(len(centroids)), "chunk long, clusters array<int>, distances array<long>")


def _updated(shards: DataFrame, chosen: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The exact ``floor(sum / count)`` of the rows of each cluster; empty clusters stay."""
    blocks = -(-centroids.shape[1] // SHARD_COLUMNS)
    sent = chosen.select("chunk", "clusters", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = shards.join(sent, ["chunk", "block"]).select(F.inline(_column_sums()("block", "cells", "clusters")))
    means = (sums.groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
             .select("cluster", "column", F.expr("(total - pmod(total, n)) div n").alias("mean")).toArrow())  # clusters x columns
    moved = centroids.copy()
    moved[means["cluster"].to_numpy(), means["column"].to_numpy()] = means["mean"].to_numpy()
    return moved


def dealt_out(shards: DataFrame) -> DataFrame:
    """Store shards by chunk and block, so that joins on both leave them where they are.  Adaptive
    execution would forget how a stored table is dealt out, so it is off for this step."""
    conf = shards.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return shards.repartition(int(conf.get("spark.sql.shuffle.partitions")), "chunk", "block").checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Move ``clusters`` centroids for some rounds and assign every vector to the nearest one.

    Vectors count if they have ``width`` components, all finite numbers; each component x becomes
    ``floor(scale * x)``.  Centroids start as the vectors whose ``seed:id`` has the smallest
    SHA-256, in that order; equal ids go by vector, and a missing id counts as empty.  Fewer
    vectors give fewer clusters, none give an empty table.  Ties go to the smaller cluster number.
    Repeated rows count each; other columns are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") == width) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = whole_numbers(_matrix(first, width), scale).astype(np.int64)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], f"{id_col} long, cluster int, distance long"), centroids)

    shards = dealt_out(rows.mapInArrow(_shards(width, scale), "chunk long, block int, ids array<long>, cells array<int>"))
    for _ in range(rounds):
        centroids = _updated(shards, _assigned(shards, centroids), centroids)
    ids = shards.where("block = 0").select("chunk", "ids")
    members = (_assigned(shards, centroids).join(ids, "chunk")
               .select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF(id_col, "cluster", "distance"))
    return Clusters(members, centroids)
