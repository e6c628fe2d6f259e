"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours, or the node itself, to the smallest node next to it.

    ``links`` has columns a > b. First every node passes its smallest neighbour on to its larger ones,
    then every node ties its smaller neighbours and itself to the smallest of them. Neither step
    changes which nodes are connected. The minimum of a node is combined before the shuffle and stored before
    the join back to the links, whose rows can then be split, so a node with very many links does not load
    one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).checkpoint()
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    larger = larger.where("a > b").distinct().checkpoint()
    least = larger.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns a and b of every node that is linked to a smaller one: the node, and the smallest node
    that it can reach. ``links`` has two columns of one type, in any direction, with repeats."""
    x, y = links.columns
    edges = (links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b")
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        edges = attach_to_smallest(edges).checkpoint()
