"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the least node reachable, for all nodes of links (a, b).

    Each round links all greater neighbours of a node to its least one, then its
    other neighbours, until nothing changes: every component is then a star around
    its least node. Rounds grow with the logarithm of the graph's diameter. A node
    that is its own component is left out.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = small.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        now = tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
