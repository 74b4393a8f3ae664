"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of edges(a, b): node, component.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the smallest neighbour it knows. Chains
    shorten to a fraction each time, so a few repeats are enough. Nothing but the
    number of changes comes to the driver.
    """
    links = staged(_ordered(edges), "links")
    while True:
        linked = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = linked.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = linked.join(least, "a").where("b > a").select("b", "least")
        stars = _ordered(larger.select(F.col("least").alias("a"), "b"))
        least = stars.groupBy("b").agg(F.min("a").alias("least"))
        smaller = stars.join(least, "b").select("least", "a", "b")
        after = staged(_ordered(smaller.select(F.col("least").alias("a"), F.col("a").alias("b"))
                                .unionByName(smaller.select(F.col("least").alias("a"), "b"))), "links")
        changed = after.join(links, ["a", "b"], "left_anti").limit(1).count() + links.join(after, ["a", "b"], "left_anti").limit(1).count()
        links = after
        if not changed:
            roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the smaller to the larger node."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
