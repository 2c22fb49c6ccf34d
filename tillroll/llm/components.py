"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours, the larger or the smaller ones, at the least node it knows."""
    known = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = known.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    pointed = known.join(least, "a")
    if larger:
        found = pointed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = pointed.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint); a component is named by its
    least node.

    Alternates large and small stars until nothing changes, which takes a number of steps that
    grows with the logarithm of the number of nodes. Minima are taken before each shuffle and the
    joins can be split, so a node with very many neighbours is no burden. Every step is
    checkpointed. Loops and repeated edges do no harm; NULL ends are left out.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
