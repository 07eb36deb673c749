"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, and that to a node without a smaller neighbour."""
    several = links.groupBy("node").count().where("count > 1").select("node")
    inner = links.join(links.select(F.col("node").alias("low")).distinct(), "low", "left_semi").select("node")
    return several.union(inner).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the components' smallest, which name them.

    Takes links (a, b) in either order. Large-star and small-star steps alternate until each
    component is one star around its smallest node, in a number of rounds that grows with the
    logarithm of the longest chain. Neighbours are never collected: each step is a minimum for each
    node, joined back, so a node with very many links is only a skewed join key.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    while not _settled(links):
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (both.where("low > node").join(least, "node")
                 .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = stored(small.union(least.select("node", F.col("least").alias("low"))).distinct(), "links")
    return links.select("node", F.col("low").alias("component"))
