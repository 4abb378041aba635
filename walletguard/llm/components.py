"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links (a, b) between long ids.

    Returns node and root, the smallest node of its component; nodes without
    links to others are absent.  Links are rewired in turns, first towards the
    smallest neighbour of each node and then towards the smallest of the lower
    ones, until every node hangs on its root.  The number of turns grows with the
    logarithm of a component's size, not with its length.  Each turn is written to
    the shared folder, so a lost executor never leads back past the last one.
    """
    a, b = F.col("a"), F.col("b")
    edges = staged(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while before != (now := _state(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """The number of links and two sums over their hashes: equal states are equal sets of links."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first())
