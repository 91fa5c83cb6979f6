"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that its links reach.

    ``edges`` has columns ``a`` and ``b``. Rounds of two steps re-hang every node
    on the least node known near it until nothing changes; the number of rounds
    grows with the logarithm of the longest chain. A node's links are only ever
    aggregated and joined, never gathered, so a node may have any number of them.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        # Greater neighbours hang on the least node around the node between them.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        # Then the node and its lesser neighbours hang on the least of these.
        large = stored(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        links = stored(small)
