"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.sources.checkpoints import write_shared


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, its smallest reachable node, of every node in ``links`` (a, b).

    Each round links the larger neighbours of every node to its smallest
    neighbour, then its smaller ones, until only stars around the smallest
    nodes are left; the number of rounds grows with the logarithm of the
    graph. A node with very many links is safe: minima are combined before the
    shuffle, and both sides of each join are written tables, so that Spark can
    split the node's rows over tasks.
    """
    higher, lower = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = write_shared(links.filter("a != b").select(higher, lower).distinct())
    before = None
    while before != (before := _state(links)):
        both = links.union(links.select("b", "a"))
        least = write_shared(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        large = write_shared(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = write_shared(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = write_shared(small.union(least).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
