"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes. The large-star step links every
node's larger neighbours to its smallest one; the small-star step does so for
the smaller neighbours and the node itself. Each keeps the components and
shortens the paths, so the rounds grow with the logarithm of the longest
chain, not with its length. Every step is a minimum per node, combined before
the shuffle, and a join; a hot node's links never meet in one task unless the
join can't be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.sources.workspace import shared_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_m"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("_m"))
    moved = links.join(least, "a").where(F.col("b") != F.col("_m")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return moved.unionByName(least.select("a", F.col("_m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (a, b) with the smallest node it is connected to.

    Links may repeat, point either way or join a node to itself; those with a
    NULL end are ignored. Each round is checkpointed to the shared folder, so
    a lost executor costs one round at most.
    """
    shared_folder(links.sparkSession)
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    alone = known.where(F.col("a") == F.col("b")).select("a")
    edges = known.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == state:
            break
        state = mark
    ends = edges.select("b").unionByName(alone.withColumnRenamed("a", "b")).distinct().join(edges.select(F.col("a").alias("b")), "b", "left_anti")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        ends.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
