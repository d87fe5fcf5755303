"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.session import checkpointed


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them instead.

    With ``both_ways`` only larger neighbours move, else all smaller ones and the
    node itself.  Alternating the two keeps components and shortens paths.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = links.select(high.alias("a"), low.alias("b"))
    if both_ways:
        edges = edges.unionByName(links.select(low.alias("a"), high.alias("b")))
    smallest = F.least(F.min("b").over(Window.partitionBy("a")), "a")
    edges = edges.withColumn("m", smallest)
    moved = (edges.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if both_ways else
             edges.select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
             .select(F.col("e.b").alias("a"), F.col("e.m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with a link.

    ``links`` has two columns of node ids.  Each step is a distributed job over the
    links; their number grows with the logarithm of the longest path.
    """
    first, second = links.columns
    links = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b").distinct()
    state = None
    while True:
        links = checkpointed(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False))
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
