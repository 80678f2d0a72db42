"""Connected components of a graph given as links, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.words import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour `b` of a node `a`, and the node, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) of every node in `links` (columns `a`, `b`).

    Links are replaced by links to ever smaller nodes, alternating between
    larger and smaller neighbours, until every node hangs on the smallest one of
    its component. The number of rounds grows with the logarithm of the longest
    chain. Only minima per node are gathered, so a node with very many links is
    no burden. Links with a null end are ignored; a self-link makes a component of one.
    """
    links = stored(links.select("a", "b").where("a is not null and b is not null"), "links")
    alone = links.where("a = b").select("a", "b")
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _to_smallest(larger)
        smaller = near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.select("a", F.col("low").alias("b")))
        edges = stored(smaller.distinct(), "links")
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    low = edges.select("b", F.col("b").alias("c")).union(alone.join(edges.select("a"), "a", "left_anti").join(edges.select(F.col("b").alias("a")), "a", "left_anti")).distinct()
    return edges.toDF("node", "component").union(low.toDF("node", "component"))
