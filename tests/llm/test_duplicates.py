"""Exact and near duplicates against brute force."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from tessera.llm import exact_index, simhash
from tessera.llm.components import components

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (7, None), (8, ""), (4, "c"), (4, "c"), (None, "d"), (None, "a b"), (11, "a b")]


def test_exact_groups(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, keep_id string").repartition(3)
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_index.exact_duplicates(docs, capacity=1, max_depth=4).collect()}
    assert found == {(5, 3, 4, False), (3, 3, 4, True), (9, 3, 4, False), (None, 3, 4, False), (7, 7, 2, True), (8, 7, 2, False),
                     (4, 4, 2, True), (None, None, 1, True), (11, 11, 1, True)}
    assert exact_index.exact_duplicates(docs.where("false")).count() == 0


def test_only_overfull_buckets_split():
    assert exact_index.split_overfull(np.array([1, 1, 1, 1, 9, 1, 9, 9]), 9).tolist() == [0, 0, 0, 0, 1, 2, 3, 4]
    assert exact_index.split_overfull(np.array([50, 0, 0, 0]), 9).tolist() == [0, 1, 2, 2]


def test_equal_hashes_are_told_apart_by_bytes():
    import pyarrow as pa

    names = ["bucket", "key", "text", "keep_id", "group_size"]
    batch = pa.RecordBatch.from_arrays([pa.array([0, 0, 0], pa.int32()), pa.array([1, 1, 1]), pa.array([b"x", b"y", b"x"]),
                                        pa.array([4, 5, 2]), pa.array([1, 1, 3])], names)
    rows = [r for b in exact_index._chain(iter([batch])) for r in b.to_pylist()]
    assert [(r["chain"], r["text"], r["keep_id"], r["group_size"]) for r in rows] == [(0, b"x", 2, 4), (1, b"y", 5, 1)]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = {p: p for p in prints}
    for _ in prints:
        new = {p: min(root[q] for q in prints if ((p ^ q) & (1 << 64) - 1).bit_count() <= 3) for p in prints}
        if new == root:
            break
        root = new
    return root


def test_fingerprints(spark):
    texts = ["One two\tthree FOUR five", "É È one", "x", "", None, "a a a a a a", "one two"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = simhash.near_duplicates(docs).withColumn("fingerprint", simhash.hex_fingerprint("fingerprint")).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{plain_fingerprint(t):016x}" for k, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows}[4] == 3
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_covering_tables_miss_no_link(spark):
    draw = np.random.default_rng(0)
    centre = int(draw.integers(-2**62, 2**62))
    near = [centre ^ sum(1 << int(b) for b in draw.choice(24, draw.integers(0, 6), replace=False)) for _ in range(250)]
    prints = sorted({*near, *draw.integers(-2**62, 2**62, 100).tolist()})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.a: r.b for r in components(simhash.links(df, 3, bucket_rows=20)).collect()}
    assert {p: found.get(p, p) for p in prints} == plain_components(prints)
