"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a sample of the vectors is cut into balanced parts with few links
between them.  A small neural network learns to tell the part from the vector.  It files every
vector under its most probable part, and sends a query to the most probable ones, where
distances are computed exactly.  A query gets as many parts as the wanted recall takes, measured
on sample rows that the network has not seen: a few where vectors form groups, most of them
where they are spread evenly.  If those hold too few vectors, the next most probable are added.

A part's vectors, and the queries sent to it, are dealt out in blocks of bounded size, so no
task holds a whole part, whatever its share of the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tessera.llm.chunks import arrow_column
from tessera.session import new_work_dir, ship_package

SAMPLE_ROWS = 6000
PARTS = 16
RECALL = 0.95
BLOCK_ROWS = 8192
LINKS = 10
HIDDEN = 128


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite numbers, not all of them zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(x: np.ndarray, links: int = LINKS) -> np.ndarray:
    """The positions of the nearest ``links`` other rows of each row."""
    links = min(links, len(x) - 1)
    found, norms = [], (x ** 2).sum(axis=1)
    for start in range(0, len(x), 1000):
        far = norms - 2 * x[start:start + 1000] @ x.T
        far[np.arange(len(far)), start + np.arange(len(far))] = np.inf
        found.append(np.argpartition(far, links - 1, axis=1)[:, :links] if links else np.empty((len(far), 0), int))
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int = PARTS, rounds: int = 20, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) of at most ``slack`` times the mean size.

    Starts from halves along the main direction of each part.  Then nodes move to the part that
    most of their neighbours are in, those that gain most first, as long as it has room.
    """
    part = np.zeros(len(x), int)
    while part.max() + 1 < parts and len(x) >= 2 * parts:
        halves = part * 2
        for k in range(part.max() + 1):
            own = np.flatnonzero(part == k)
            centred = x[own] - x[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += 1
        part = halves
    sources = np.repeat(np.arange(len(x)), graph.shape[1])
    most = math.ceil(slack * len(x) / parts)
    for _ in range(rounds):
        around = np.zeros((len(x), parts))
        np.add.at(around, (sources, part[graph.ravel()]), 1)
        np.add.at(around, (graph.ravel(), part[sources]), 1)
        best = around.argmax(axis=1)
        gain = around[np.arange(len(x)), best] - around[np.arange(len(x)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for node in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            if sizes[best[node]] < most:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that gives the probability of each part."""

    def __init__(self, x: np.ndarray, targets: np.ndarray, hidden: int = HIDDEN, steps: int = 400, rate: float = 0.01) -> None:
        draw = np.random.default_rng(0)
        self.cover = 1.0
        self.mean, self.scale = x.mean(axis=0), x.std() or 1.0
        sizes = (x.shape[1], hidden, targets.shape[1])
        self.weights = [draw.normal(0, math.sqrt(2 / a), (a, b)) for a, b in zip(sizes, sizes[1:])]
        self.weights += [np.zeros(b) for b in sizes[1:]]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            inner, probable = self._forward(x)
            error = (probable - targets) / len(x)
            back = error @ self.weights[1].T * (inner > 0)
            slopes = [self._scaled(x).T @ back, inner.T @ error, back.sum(axis=0), error.sum(axis=0)]
            for w, slope, m, v in zip(self.weights, slopes, first, second):
                slope = slope + 1e-4 * w  # in both means, or a unit that no row reaches would run away
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(self._scaled(x) @ self.weights[0] + self.weights[2], 0)
        out = inner @ self.weights[1] + self.weights[3]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return inner, out / out.sum(axis=1, keepdims=True)

    def _ranked(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts of each row, most probable first, and the probability of all before each."""
        probable = self._forward(x)[1]
        order = np.argsort(-probable, axis=1, kind="stable")
        sorted_ = np.take_along_axis(probable, order, axis=1)
        return order, np.cumsum(sorted_, axis=1) - sorted_

    def aim(self, x: np.ndarray, targets: np.ndarray, recall: float) -> None:
        """Set the probability to cover so that rows reach ``recall`` of their targets."""
        order, before = self._ranked(x)
        found = np.take_along_axis(targets, order, axis=1)
        covers = 1 - np.geomspace(0.5, 1e-5, 100)
        reached = [(found * (before < c)).sum() / max(len(x), 1) for c in covers]
        self.cover = float(next((c for c, r in zip(covers, reached) if r >= recall), 1.0))

    def route(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All parts for each row, most probable first, and how many of them to search."""
        order, before = self._ranked(x)
        return order.astype(np.int32), (before < self.cover).sum(axis=1).astype(np.int32)


def fit_router(x: np.ndarray, parts: int = PARTS, recall: float = RECALL) -> Router:
    """Learn the partition of a sample.  A row's target is the share of its neighbours in each
    part, so that the network knows where else neighbours may be.  A fifth of the rows is held
    out to set how much a query must cover."""
    graph = neighbour_graph(x)
    part = balanced_parts(x, graph, parts)
    near = graph if graph.shape[1] else np.arange(len(x))[:, None]
    targets = np.eye(parts)[part[near]].mean(axis=1)
    held = np.arange(len(x)) % 5 == 4
    router = Router(x[~held], (targets[~held] + np.eye(parts)[part[~held]]) / 2)
    router.aim(x[held], targets[held], recall)
    return router


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _routed(router: Router):
    @arrow_column("parts array<int>, covered int")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            order, covered = router.route(_matrix(batch)) if len(batch) else ([], [])
            yield pa.StructArray.from_arrays([pa.array([*order], pa.list_(pa.int32())), pa.array(covered, pa.int32())], ["parts", "covered"])

    return parts


def _enough(parts: Column, covered: Column, sizes: dict[int, int], least: int) -> Column:
    """The first ``covered`` parts, and as many more as it takes to hold ``least`` vectors."""
    held = F.array(*(F.lit(sizes.get(k, 0)).cast("long") for k in range(max(sizes, default=0) + 1)))

    def add(state: Column, part: Column) -> Column:
        more = (state["held"] < least).cast("int")
        return F.struct((state["n"] + more).alias("n"), (state["held"] + more * F.coalesce(F.get(held, part), F.lit(0))).alias("held"))

    needed = F.aggregate(parts, F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("held")), add, lambda s: s["n"])
    return F.slice(parts, F.lit(1), F.greatest(covered, needed))


def _search(k: int):
    """The nearest ``k`` vectors of one block for each query of one block."""
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            ids, x = vectors["id"].to_numpy(), _matrix(vectors["vector"].combine_chunks())
            norms = (x ** 2).sum(axis=1)
            for query, q in zip(queries["id"].to_pylist(), _matrix(queries["vector"].combine_chunks())):
                rough = np.where(ids == query, np.inf, norms - 2 * (x @ q))
                near = rough
                if len(x) > k:  # rounding may change the order of almost equal distances
                    limit = np.partition(rough, k - 1)[k - 1]
                    near = np.flatnonzero(rough <= limit + 1e-9 * (q @ q + norms.max()))
                else:
                    near = np.arange(len(x))
                near = near[np.isfinite(rough[near])]
                far = np.sqrt(((x[near] - q) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], far))[:k]
                out += zip([query] * len(best), ids[near][best].tolist(), far[best].tolist())
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "found_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return search


def _one_of_each_id(rows: DataFrame) -> DataFrame:
    """Of rows with the same id that with the smallest vector, a query if any of them is one.  Only
    ids are shuffled to find repeated ones, and vectors only for those."""
    again = rows.groupBy("id").count().where("count > 1").select("id")
    chosen = rows.join(again, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    return rows.join(again, "id", "left_anti").unionByName(chosen)


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
            parts: int = PARTS, recall: float = RECALL, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest vectors found for each row where ``is_query`` holds, among all others:
    ``query_id``, ``rank`` from 1, the id column and ``score``, the Euclidean distance.

    Ties go to the smaller id.  Vectors that are null or zero, hold null or non-finite
    components, or differ in length from most others take no part, nor do rows without an id.
    Rows with the same id count as one, with the smallest of their vectors.
    Other columns are left out.  The partition is learned from ``sample_rows`` vectors, drawn by
    a hash of their ids; every vector is filed.  For larger data raise ``parts`` with it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows = _one_of_each_id(rows.where(F.size("vector") == sizes["size"]))
    share = min(1.0, 1.2 * sample_rows / sizes["count"])
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").limit(sample_rows).toArrow()
    sample = drawn if drawn.num_rows else rows.select("vector").limit(1).toArrow()
    router = fit_router(_matrix(sample["vector"].combine_chunks()), parts, recall)

    path = new_work_dir(spark, "vector-parts")
    (rows.withColumn("route", _routed(router)("vector"))
     .select("id", "vector", "is_query", "route.covered", F.when(F.col("is_query"), F.col("route.parts")).otherwise(F.slice("route.parts", 1, 1)).alias("parts"))
     .write.parquet(path))
    filed = spark.read.parquet(path)
    sizes = {r["part"]: r["count"] for r in filed.groupBy(F.col("parts")[0].alias("part")).count().collect()}  # one row for each part
    held = filed.groupBy(F.col("parts")[0].alias("part")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    sent = filed.where("is_query").select("id", "vector", F.explode(_enough(F.col("parts"), F.col("covered"), sizes, k + 1)).alias("part"))
    asked = sent.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("query_blocks"))
    blocks = F.broadcast(held.join(asked, "part"))  # one row for each part

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    queries = sent.join(blocks, "part").select(  # named anew, as both sides come from the same rows
        F.col("id").alias("id"), F.col("vector").alias("vector"), F.col("part").alias("part"),
        own("query_blocks").alias("query_block"), every("blocks").alias("block"))
    stored = (filed.select("id", "vector", F.col("parts")[0].alias("part")).join(blocks, "part")
              .select("id", "vector", "part", own("blocks").alias("block"), every("query_blocks").alias("query_block")))
    keys = ["part", "block", "query_block"]
    found = (queries.groupBy(*keys).cogroup(stored.groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, found_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "found_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found_id").alias(id_col), "score"))
