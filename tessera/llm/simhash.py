"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Each bit of a fingerprint has a non-zero code of ``distance + 1`` bits.  For each non-zero
vector v there is a mask of the bits whose code has an odd product with v, and a table in which
fingerprints that agree on the mask share a bucket.  The codes of up to ``distance`` differing
bits always leave a v that is orthogonal to them all, so such a pair meets in some table: no
link is missed.

A bucket with many members is dealt out again by masks over its remaining bits, which keeps the
guarantee.  Each time about half of the remaining bits are fixed, so buckets end up small
whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tessera.llm.chunks import arrow_column
from tessera.llm.components import components
from tessera.session import new_work_dir, ship_package

BITS = 64
BUCKET_ROWS = 1024


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half the hashes set it."""
    words = (text or b"").lower().split()  # both touch ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    spans = zip((ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int):
    """A column function: the fingerprint of a binary text as a signed 64-bit integer."""
    @arrow_column("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(x.as_py(), shingle_words) for x in batch], pa.int64())

    return prints


def covering_masks(free: int, distance: int) -> list[int]:
    """Masks over the bits of ``free``: any ``distance`` of these bits miss one mask."""
    bits = [k for k in range(BITS) if free >> k & 1]
    vectors = range(1, 1 << (distance + 1))
    return [sum(1 << bit for k, bit in enumerate(bits) if ((k % len(vectors) + 1) & v).bit_count() % 2) for v in vectors]


@arrow_column(ArrayType(LongType()))
def _bucket_links(buckets: pa.Array, distances: pa.Array) -> pa.Array:
    """For each member of a bucket the smallest one that it reaches by links in the bucket."""
    out = []
    for bucket, distance in zip(buckets, distances.to_pylist()):
        x = np.sort(bucket.values.to_numpy(zero_copy_only=False))
        near = np.bitwise_count((x[:, None] ^ x[None, :]).view(np.uint64)) <= distance
        first = np.arange(len(x))
        while True:
            reached = np.where(near, first, len(x)).min(axis=1)
            if (reached == first).all():
                break
            first = reached
        out.append(np.stack([x, x[first]], axis=1).ravel())
    return pa.array(out, pa.list_(pa.int64()))


def links(prints: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)``, ``a > b``, that connect what pairs within ``distance`` bits connect.

    ``prints`` has distinct ``fingerprint`` values.  Within a bucket every pair is compared, but
    only one link for each member is returned.
    """
    spark, path = prints.sparkSession, new_work_dir(prints.sparkSession, "covering")
    rows, tables, found = prints.select("fingerprint", F.lit(0).alias("table")), [0], None
    while True:
        masks = [(t, fixed | m) for t, fixed in enumerate(tables) for m in covering_masks(~fixed & (1 << BITS) - 1, distance)]
        tables = [m for _, m in masks]
        signed = np.array(tables, np.uint64).view(np.int64).tolist()
        level = spark.createDataFrame([(t, k, m) for k, ((t, _), m) in enumerate(zip(masks, signed))], "table int, next int, mask long")
        dealt = rows.join(F.broadcast(level), "table").select(
            "fingerprint", F.col("next").alias("table"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
        counts = dealt.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
        shared = f"{path}/{len(tables)}"
        (dealt.join(counts, ["table", "key"]).withColumn("overfull", F.col("n") > bucket_rows)
         .write.option("compression", "zstd").parquet(shared))
        stored = spark.read.parquet(shared)
        members = (stored.where("not overfull").groupBy("table", "key").agg(F.collect_list("fingerprint").alias("members"))
                   .select(_bucket_links("members", F.lit(distance)).alias("pairs")))
        at = F.explode(F.sequence(F.lit(0), F.size("pairs") - 2, F.lit(2)))
        new = (members.select("pairs", at.alias("k"))
               .select(F.expr("pairs[k]").alias("a"), F.expr("pairs[k + 1]").alias("b")).where("a > b"))
        found = new if found is None else found.union(new)
        rows = stored.where("overfull").select("fingerprint", "table")
        if rows.isEmpty():
            return found.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The fingerprint of every text and its component: the id column, ``fingerprint`` (signed
    64-bit) and ``component_id``, the smallest id reachable over links.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a text
    of fewer words than a shingle counts as one shingle.  Null texts and texts without words
    have fingerprint 0 and link like any other.  Rows without an id have a component but never
    name one; repeated rows are kept.  Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "fingerprints")
    (docs.select(F.col(id_col).alias("id"), fingerprints(shingle_words)(F.col(text_col).cast("binary")).alias("fingerprint"))
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    distinct = stored.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(links(distinct, distance, bucket_rows)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return stored.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def hex_fingerprint(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
