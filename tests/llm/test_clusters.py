"""Clusters against a plain calculation in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

from tessera.llm import centroids


def plain_clusters(rows, clusters, rounds, width):
    """Lists of Python integers, one vector at a time."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    means = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(means))

    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in kept]
        means = [[sum(column) // len(own) for column in zip(*own)] if (own := [v for (_, v), c in zip(kept, chosen) if c == k]) else m
                 for k, m in enumerate(means)]
    return [(i, *reversed(nearest(v))) for i, v in kept], means


def test_clusters_equal_a_plain_calculation(spark):
    draw = random.Random(5)
    width = 20  # two shards, the second one narrower
    rows = [(k, [draw.uniform(-1, 1) + 3 * (k % 3) for _ in range(width)]) for k in range(200)]
    rows += [(0, rows[0][1]), (None, [0.5] * width), (900, None), (901, [1.0]), (902, [None] * width), (903, [math.nan] * width),
             (904, [math.inf] * width), (905, [0.0] * width), (906, [-0.01] * width)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, block string").repartition(3)
    found = centroids.cluster(table, clusters=5, rounds=3, width=width)
    members, means = plain_clusters(rows, 5, 3, width)
    assert sorted(map(repr, map(tuple, found.members.collect()))) == sorted(map(repr, members))
    assert found.centroids.tolist() == means


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [9.0, 9.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster(table, clusters=16, width=2)
    assert len(found.centroids) == 3
    assert {(r.distance, r.vec_id == 3) for r in found.members.collect()} == {(0, True), (0, False)}
    assert len({r.cluster for r in found.members.collect()}) == 2  # equal centroids: the first one gets both
    assert centroids.cluster(table.where("false"), width=2).members.count() == 0


def test_shards_are_not_shuffled_again(spark, capsys):
    shards = centroids.dealt_out(spark.range(50).selectExpr("id as chunk", "cast(id % 3 as int) as block", "id as cells"))
    sent = spark.range(50).selectExpr("id as chunk", "cast(id % 3 as int) as block", "id as clusters")
    shards.join(sent.hint("shuffle_hash"), ["chunk", "block"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
