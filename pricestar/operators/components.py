"""Connected components of graphs of any shape, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.session import checkpointed


def _linked_to_smallest(pairs: DataFrame) -> DataFrame:
    """One round: every node passes its smallest neighbour on to its other neighbours.

    First each node links its larger neighbours to the smallest node it knows, then its smaller ones and itself.
    Components stay whole and end as stars around their smallest node.
    """
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    known = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    larger = both.join(known, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
    others = larger.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge (src, dst) to another; the component is its smallest node.

    Runs until nothing changes; the rounds grow with the logarithm of a chain's length. Each round is
    checkpointed, so the plan stays short and a lost executor costs one round at most.
    """
    pairs = checkpointed(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    state = None
    while True:
        # decimal(38, 0) holds the sum of any number of 64-bit hashes.
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
        state = found
        pairs = checkpointed(_linked_to_smallest(pairs))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, component_size): each node labelled with the smallest node reachable from it."""
    labels = nodes.select("node").distinct().join(smallest_reachable(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
