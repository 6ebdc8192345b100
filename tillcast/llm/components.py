"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import written


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with each node's smallest neighbour or itself as ``least``."""
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(least, "node")


def _to_least_above(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's least neighbour."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _least_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _to_least_below(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them."""
    hung = _least_neighbour(links)
    return hung.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where("node <> other").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of whole numbers; repeats and links of a node to
    itself do no harm. Alternating star steps halve the depth of each group's
    tree, and no step gathers a group in one place. Each step is written to the
    shared folder.
    """
    a, b = links.columns
    links = written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select("node", F.col("other").alias("group")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("group")).distinct())
        state = found
        links = written(_to_least_below(_to_least_above(links)), "links")
