"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its least node.

    Nodes take the least name among their neighbours' names, then the name of
    the node they are named after, until nothing changes. Following names twice
    per round makes the rounds grow with the logarithm of the longest chain.
    Each step aggregates before it shuffles, so a node with many links is no
    bottleneck.
    """
    rows = 2 * edges.count()
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges", rows)
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    names = stored(names, "components", rows)
    while True:
        near = (
            both.join(names, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("at"))
            .agg(F.min("component").alias("near"))
        )
        least = names.join(near, F.col("node") == F.col("at")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("to")
        )
        least = stored(least, "components", rows)
        root = least.select(F.col("node").alias("root"), F.col("to").alias("top"))
        step = stored(
            least.join(root, F.col("to") == F.col("root"), "left").select(
                "node", "old", F.least("to", F.coalesce("top", "to")).alias("component")
            ),
            "components",
            rows,
        )
        names = step.select("node", "component")
        if step.where("old != component").isEmpty():
            return names
