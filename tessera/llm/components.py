"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each ``(a, b)`` the smallest ``b`` that ``a`` links to."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    return (_with_smallest(both).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    found = _with_smallest(links)
    return (found.select("a", "low").union(found.where("b > low").select("b", "low"))
            .toDF("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links (a, b)``, with ``a > b``, the smallest node reachable: ``(a, b)``.

    Smallest nodes themselves are left out.  Links are rewired to smaller nodes in alternation
    from above and from below until every component is a star; the number of rounds grows with
    the logarithm of the component size.  Each round is written to shared storage, which cuts
    the lineage.  No round gathers a component in one task.
    """
    spark, path = links.sparkSession, new_work_dir(links.sparkSession, "components")
    before, k = None, 0
    while True:
        links.write.parquet(f"{path}/{k}")
        links = spark.read.schema("a long, b long").parquet(f"{path}/{k}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before, k = state, k + 1
        links = _hook_smaller(_hook_larger(links))
