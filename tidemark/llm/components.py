"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Links are rewired in turn from each node's larger and smaller neighbours to the smallest one
    it knows, until only stars remain.  The number of turns grows with the logarithm of the
    longest chain.  A node's neighbours are never gathered: the smallest one is an
    aggregate, joined back to the links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), "links")
    while True:
        # Larger neighbours of every node point to its smallest neighbour.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest")
        links = stored(both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .filter("u > v").distinct(), "links")
        # A node and its smaller neighbours point to the smallest of them.
        lowest = stored(links.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n")), "lowest")
        if lowest.filter("n > 1").isEmpty():
            stars = lowest.select(F.col("u").alias("node"), F.col("low").alias("component"))
            if stars.join(stars.select(F.col("node").alias("component")), "component", "left_semi").isEmpty():
                return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        links = stored(links.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                                        F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
                       .select("e.*").filter("u > v").distinct(), "links")
