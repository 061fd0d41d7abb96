"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns a and b; direction, repeats and loops do not matter. Returns
    (node, component) for every node with a link to another one. Links are rewired in turns
    towards the smallest neighbour among all neighbours and among the smaller ones, until
    each node hangs directly on its component's smallest node; that takes about as many
    turns as the logarithm of the longest path. Neighbour lists are never gathered: each
    turn is an aggregate and a join on the node, and its result is a table in the shared
    folder.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.where("a <> b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = (wide.join(least, "a").where("b <> m").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b"))
                  .union(least).distinct())
        edges = saved(narrow, "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _settled(edges: DataFrame) -> bool:
    """Whether every link leads from a node with no other link to a node that leads nowhere."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
