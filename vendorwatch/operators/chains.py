"""Chains and groups of linked rows, in rounds that grow with the logarithm of the longest chain.

Every round is written under ``scratch`` and read back, so the lineage stays
one round deep and a lost executor costs a re-read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorwatch.sources.sinks import stage


def chain_heads(links: DataFrame, scratch: str) -> DataFrame:
    """(node, head): where each chain of ``links`` (node, parent) ends.

    Every node has one row, with a parent that is not null; parents that are no nodes
    themselves are heads. Nodes that lie in a circle, or lead into one, have
    no head and are left out.

    Each round replaces a node's link by the link of the node it points to,
    which doubles its reach. The nodes before an arriving one arrive no
    later, so once a round brings no node to its head, the others never get there.
    """
    waiting = stage(links.select("node", F.col("parent").alias("to")), os.path.join(scratch, "links"))
    arrived = waiting.where("false")
    step = 0
    while True:
        known = waiting.withColumn("end", F.lit(False)).unionByName(arrived.withColumn("end", F.lit(True)))
        known = known.select(F.col("node").alias("to"), F.col("to").alias("further"), "end")
        moved = waiting.join(known, "to", "left").select(
            "node", F.coalesce("further", "to").alias("to"), F.coalesce("end", F.lit(True)).alias("arrives")
        )
        moved = stage(moved, os.path.join(scratch, f"step_{step}"))
        if not moved.where("arrives").limit(1).count():
            return arrived.withColumnRenamed("to", "head")
        arrived = arrived.unionByName(moved.where("arrives").drop("arrives"))
        waiting = moved.where("not arrives").drop("arrives")
        step += 1


def connected_components(edges: DataFrame, scratch: str) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); ``component`` is one of the component's nodes.

    In each round, every node joins the first of its neighbours in an order that
    is drawn anew for the round, if that comes before itself. The resulting
    trees shrink to one node each, which leaves a part of the nodes at most.
    """
    both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a"))).distinct()
    both = stage(both, os.path.join(scratch, "edges_0"))
    found = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    both = both.where("a != b")
    step = 0
    while both.limit(1).count():

        def rank(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(step), node).alias("drawn"), F.col(node).alias("node"))

        first = both.groupBy("a").agg(F.min(rank("b")).alias("first")).where(F.col("first") < rank("a"))
        links = first.select(F.col("a").alias("node"), F.col("first.node").alias("parent"))
        heads = chain_heads(links, os.path.join(scratch, f"trees_{step}"))

        def joined(df: DataFrame, column: str) -> DataFrame:
            to = heads.select(F.col("node").alias(column), "head")
            return df.join(to, column, "left").withColumn(column, F.coalesce("head", column)).drop("head")

        step += 1
        found = stage(joined(found, "component"), os.path.join(scratch, f"found_{step}"))
        both = stage(joined(joined(both, "a"), "b").where("a != b").distinct(), os.path.join(scratch, f"edges_{step}"))
    return found
