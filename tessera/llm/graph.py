"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, for undirected edges ``(a, b)`` of longs.

    Returns ``(node, component)`` for every node that has an edge to another node. Alternates
    two steps that hang each node's neighbours under its smallest neighbour, until nothing moves;
    the number of rounds grows with the logarithm of the longest path. A node with very many
    edges is only ever aggregated and joined, never collected.
    """
    pairs = stored(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = (both.join(smallest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        lifted = (hung.join(lowest, "a").where("b <> m")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")))
        pairs = stored(lifted.union(lowest).distinct(), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.union(nodes.select(F.col("component").alias("node"), "component").distinct())
