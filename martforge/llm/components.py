"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component: the smallest node that each linked node can reach.

    ``links`` holds pairs (a, b) of longs, in either direction, repeats allowed. Each round every
    node points all its larger, then all its smaller neighbours at the smallest of them, until
    only stars are left; the number of rounds grows with the logarithm of a component's size.
    Every round is a stored table. Links with a null end are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.where("a > b").distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = _point_at_smallest(both, larger_only=True)
        pairs = stored(_point_at_smallest(pairs, larger_only=False), "links")
        now = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select("b", "b").distinct())


def _point_at_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node, to the smallest among them."""
    smallest = pairs.groupBy(F.col("a").alias("_node")).agg(F.least(F.min("b"), F.min("a")).alias("_smallest"))
    joined = pairs.join(smallest, pairs["a"] == smallest["_node"])
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_smallest").alias("b"))
    else:
        own = smallest.select(F.col("_node").alias("a"), F.col("_smallest").alias("b"))
        moved = joined.select(F.col("b").alias("a"), F.col("_smallest").alias("b")).union(own)
    return moved.where("a > b").distinct()
