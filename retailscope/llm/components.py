"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored


def smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes with the smallest node of their component, from links (a, b) of longs.

    Every node is linked to the smallest of its neighbours in turns of larger
    and smaller ones, which turns each component into a star in few rounds,
    whatever its shape. Minima are combined before the shuffle, so a node with
    very many links costs no more than its rows. Nodes without links are left out.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest_neighbours(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        large = stored(large, "links")
        small = large.join(smallest_neighbours(large), "a")
        links = stored(small.select("a", F.col("least").alias("b")).unionByName(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
