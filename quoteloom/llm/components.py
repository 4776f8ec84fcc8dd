"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node) for every node of the links ``a``, ``b`` (longs).

    Every node moves to its smallest neighbour in a hashed order, links between the
    nodes left are the next, smaller graph, and so on until no link is left. Only
    aggregates and joins are used, so a node with very many links needs no task of its
    own. Each round's tables are checkpointed, which keeps the work after a lost
    executor small.
    """
    # The hash of a long is one-to-one, so it can name the node itself.
    links = edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).where("a <> b")
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.xxhash64("node"))
    links, moves = links.distinct().checkpoint(), []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("at"), F.least("a", "b").alias("to")).checkpoint()
        moves.append(to)
        links = (links.join(to.select(F.col("at").alias("a"), F.col("to").alias("x")), "a")
                 .join(to.select(F.col("at").alias("b"), F.col("to").alias("y")), "b")
                 .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct().checkpoint())
    for to in moves:
        names = names.join(to, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
    smallest = names.groupBy("at").agg(F.min("node").alias("component"))
    return names.join(smallest, "at").select("node", "component")
