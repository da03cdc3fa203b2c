"""Connected components as iterated DataFrame joins.

Each round links every node's neighbours to the smallest node among them, first for the
larger neighbours, then for the smaller ones. This keeps the components as they are and
roughly halves the longest path, so the number of rounds grows with the logarithm of it.
In the end every node is linked to the smallest node of its component, and nothing
changes any more. Each round's links are checkpointed to the shared folder, so a lost
executor costs one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest_of_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _towards_smallest_of_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(moved).distinct()


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that a link ``(a, b)`` joins to another one.

    The component is its smallest node. Links with a null end or to the same node are
    ignored, so nodes without other links are absent.
    """
    links = (links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        links = _towards_smallest_of_smaller(_towards_smallest_of_larger(links)).checkpoint()


def connected_components(pairs: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, component)`` where nodes with the same ``group`` value are linked."""
    edges = pairs.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    least = edges.groupBy("g").agg(F.min("n").alias("m"))
    found = components_of_links(edges.join(least, "g"), "n", "m").withColumnRenamed("node", "n")
    return (edges.select("n").distinct().join(found, "n", "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))


def with_component_sizes(labels: DataFrame, node: str = "node") -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
