"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging


def connected_components(staging: Staging, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    In each round every node joins the smallest of its neighbours and itself, and links are drawn
    between what is left. Node ids should be spread like random numbers; then the nodes shrink by a
    constant share a round. Sums per node are combined before the shuffle, so hubs do no harm.
    """
    links = staging.write(links.where("a <> b").distinct())
    joined = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = staging.write(
            both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        )
        of_a, of_b = parents.toDF("a", "parent_a"), parents.toDF("b", "parent_b")
        rest = staging.write(
            links.join(of_a, "a").join(of_b, "b").where("parent_a <> parent_b")
            .select(F.least("parent_a", "parent_b").alias("a"), F.greatest("parent_a", "parent_b").alias("b")).distinct()
        )
        staging.drop(links)
        links = rest
        joined.append(parents)
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined[0].toDF("node", "component")
    for parents in joined[1:]:
        found = found.join(parents.toDF("component", "parent"), "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")
        )
    return staging.write(found)
