"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceworks.session import shared_dir


def _to_smallest(pairs: DataFrame, include_self: bool) -> DataFrame:
    """The smallest neighbour of each node ``a`` (or the node itself, if smaller)."""
    smallest = F.min("b")
    return pairs.groupBy("a").agg((F.least("a", smallest) if include_self else smallest).alias("least_b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node in ``links`` (a, b).

    Each round first hangs the larger neighbours of every node on its
    smallest neighbour, then the smaller ones.  The rounds grow with the
    logarithm of the longest chain.  Each is checkpointed to the shared
    folder, so a lost executor never sends the job back to the start.
    """
    shared_dir(links.sparkSession)
    pairs = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where(F.col("b") > F.col("a")).join(_to_smallest(both, True), "a")
                 .select(F.col("b").alias("a"), F.col("least_b").alias("b")).distinct())
        smallest = _to_smallest(large, False)
        pairs = (large.join(smallest, "a").where(F.col("b") != F.col("least_b"))
                 .select(F.col("b").alias("a"), F.col("least_b").alias("b"))
                 .unionByName(smallest.select("a", F.col("least_b").alias("b"))).distinct().checkpoint())
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
