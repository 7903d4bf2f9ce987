"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorwatch.llm.staging import Stages


def _earlier(a: str, b: str) -> F.Column:
    """Of two nodes the one that comes first in a random but fixed order."""
    x, y = F.struct(F.xxhash64(a), F.col(a)), F.struct(F.xxhash64(b), F.col(b))
    return F.when(x < y, F.col(a)).otherwise(F.col(b))


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``); a component is its smallest node.

    Each round points every node at its first neighbour in a random order and
    merges it into that one. The nodes left shrink by a constant factor, so
    long chains take a number of rounds that grows with the logarithm of their
    length. A node's neighbours are combined before the shuffle, so a node
    with very many links is no hot spot.
    """
    links = stages.write(links.select("a", "b").where("a <> b").distinct())
    maps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b"), F.col("b")))["b"].alias("b"))
        into = stages.write(first.select(F.col("a").alias("node"), _earlier("a", "b").alias("root")))
        maps.append(into)
        merged = (
            links.join(into.toDF("a", "x"), "a")
            .join(into.toDF("b", "y"), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        links = stages.write(merged)
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = maps[0]
    for into in maps[1:]:
        found = found.join(into.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = stages.write(found)
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return stages.write(found.join(smallest, "root").select("node", "component"))
