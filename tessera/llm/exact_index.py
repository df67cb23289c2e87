"""Exact duplicates by an extendible-hash index in shared files.

Texts are filed by a 64-bit hash.  A directory maps the leading bits of a hash to a bucket; it
doubles until no bucket holds more than its capacity of distinct hashes.  Each owner task takes
a range of buckets, so a range of hashes, and reads its texts in hash order.  Texts of equal
hash form a chain and are compared byte by byte.  The entries are stored with their texts, and
later documents can be looked up in them.

Copies do not fill buckets: each reading task sends one entry for the copies that it has seen,
with their number and smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunks import slices
from tessera.session import new_work_dir, ship_package

CAPACITY = 1024
MAX_DEPTH = 20
COPIES_BYTES = 32 << 20

_ENTRY = "bucket int, key long, text binary, keep_id long, group_size long"


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split_overfull(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The directory for a histogram over all prefixes of some depth: the bucket of each prefix.

    Starts with one bucket.  While a bucket holds more than ``capacity``, the directory doubles
    and the bucket splits in two by its next bit.  Buckets are numbered in hash order.
    """
    depth = len(counts).bit_length() - 1
    first = np.zeros(1, np.int64)  # the first prefix of the bucket that each entry points to
    for bits in range(depth):
        width = len(counts) >> bits
        held = counts.reshape(-1, width).sum(axis=1)
        starts = np.arange(len(first)) * width
        overfull = (first == starts) & (held > capacity)
        # An entry that shares its bucket with others was not overfull before, nor is it now.
        shared = np.bincount(first // width, minlength=len(first))[first // width] > 1
        overfull &= ~shared
        if not overfull.any():
            return np.unique(first, return_inverse=True)[1].astype(np.int32)
        first = np.repeat(first, 2)
        first[1::2] += np.where(overfull, width // 2, 0)
    return np.unique(first, return_inverse=True)[1].astype(np.int32)


def directory(keys: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> np.ndarray:
    """The bucket of each hash prefix.  The driver sees counts of at most ``2 ** max_depth``
    prefixes; buckets that are still overfull at that depth stay so and are only read longer."""
    distinct = keys.select("key").distinct()
    depth = min(8, max_depth)
    while True:
        prefix = F.shiftrightunsigned("key", 64 - depth)
        found = distinct.groupBy(prefix.alias("prefix")).count().toPandas()
        counts = np.zeros(1 << depth, np.int64)
        counts[found["prefix"].to_numpy(np.int64)] = found["count"]
        if depth == max_depth or counts.max() <= capacity:
            return split_overfull(counts, capacity)
        depth = min(depth + 4, max_depth)


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _fold_copies(buckets: np.ndarray):
    """Of the copies that a task reads, one entry for each distinct text."""
    shift = 64 - (len(buckets).bit_length() - 1)
    names, types = ["bucket", "key", "text", "keep_id", "group_size"], [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def entries(seen: dict[bytes, list]) -> pa.RecordBatch:
        keys = np.array([x[0] for x in seen.values()], np.int64).view(np.uint64)
        at = buckets[(keys >> np.uint64(shift)).astype(np.int64)] if shift < 64 else np.zeros(len(keys), np.int32)
        return _batch([(b, x[0], text, x[1], x[2]) for b, (text, x) in zip(at.tolist(), seen.items())], names, types)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = {}, 0
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                rows = batch.slice(at, len(part))
                at += len(part)
                for doc, key, text in zip(*(rows[x].to_pylist() for x in ("id", "key", "text"))):
                    entry = seen.get(text)
                    if entry is None:
                        seen[text] = [key, doc, 1]
                        held += len(text) + 200
                    else:
                        entry[1], entry[2] = _smaller(entry[1], doc), entry[2] + 1
                if held > COPIES_BYTES:
                    yield entries(seen)
                    seen, held = {}, 0
        if seen:
            yield entries(seen)

    return fold


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each hash, which come one after another, and add up their copies."""
    names = ["bucket", "key", "chain", "keep_id", "group_size", "text_sha256", "text"]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    current, chain = None, {}
    ready, held = [], 0

    def link() -> int:
        for k, (text, (keep, n)) in enumerate(chain.items()):
            ready.append((*current, k, keep, n, hashlib.sha256(text).hexdigest(), text))
        return sum(map(len, chain))

    for batch in batches:
        at = 0
        for part in slices(batch["text"]):
            rows = batch.slice(at, len(part))
            at += len(part)
            for bucket, key, text, keep, n in zip(*(x.to_pylist() for x in rows.columns)):
                if (bucket, key) != current:
                    held += link() if chain else 0
                    current, chain = (bucket, key), {}
                if text in chain:
                    chain[text] = (_smaller(chain[text][0], keep), chain[text][1] + n)
                else:
                    chain[text] = (keep, n)
            if held > 4 << 20:
                yield _batch(ready, names, types)
                ready, held = [], 0
    if chain:
        link()
    if ready:
        yield _batch(ready, names, types)


def build_index(docs: DataFrame, keys: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> None:
    """Write the index of all texts to ``path``: ``entries``, in bucket and hash order within
    each owner's file, and ``directory``, the bucket of each hash prefix."""
    spark = docs.sparkSession
    ship_package(spark)
    buckets = directory(keys, capacity, max_depth)
    spark.createDataFrame(pa.table({"prefix": np.arange(len(buckets)), "bucket": buckets})).write.parquet(f"{path}/directory")
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owner = F.expr(f"cast(bucket * {owners}L div {int(buckets.max()) + 1} as int)")
    text = normalised(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key"), text.cast("binary").alias("text"))
    (rows.mapInArrow(_fold_copies(buckets), _ENTRY)
     .repartitionById(owners, owner)
     .sortWithinPartitions("bucket", "key")
     .mapInArrow(_chain, "bucket int, key long, chain int, keep_id long, group_size long, text_sha256 string, text binary")
     .write.option("compression", "zstd").parquet(f"{path}/entries"))


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the hash that files a text in the index, and the SHA-256 of the normalised text."""
    text = normalised(text_col)
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.xxhash64(text).alias("key"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))


def look_up(spark: SparkSession, keys: DataFrame, path: str) -> DataFrame:
    """Add to rows of :func:`text_keys` the entry of their text in the index at ``path``:
    ``keep_id`` and ``group_size``, null for texts that it does not hold."""
    entries = spark.read.parquet(f"{path}/entries").select("key", "text_sha256", "keep_id", "group_size")
    return keys.join(entries, ["key", "text_sha256"], "left")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """For every row the id of the copy to keep, the number of copies and whether the row stays.

    Texts are equal if they are identical after each run of ASCII white space has become one
    space; a null text counts as empty.  The row with the smallest id stays.  Rows that repeat
    an id with an equal text are one document: they stay or go together, and each is counted.
    Rows without an id go if a copy has one.  Other columns are left out.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "exact-index")
    text_keys(docs, id_col, text_col).write.option("compression", "zstd").parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    build_index(docs, keys, path, id_col, text_col, capacity, max_depth)
    return look_up(spark, keys, path).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
