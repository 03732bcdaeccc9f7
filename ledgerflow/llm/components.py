"""Connected components of a large graph, by joins that turn each component into a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.store import stored


def star(links: DataFrame, name: str) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them; ``links`` are ``node, to``."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return stored(links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
                  .union(least.select("node", F.col("least").alias("to")))
                  .where("node <> to").distinct(), name)


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the smallest node it can reach.

    Rounds alternate between hanging larger neighbours and smaller neighbours on the smallest one,
    until nothing moves. The number of rounds grows with the logarithm of the graph's size, and
    each round joins rows of two ids, so no component is gathered in one place.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (both.join(least, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        links = star(larger, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))
