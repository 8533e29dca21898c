"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.session import materialize_observed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    Large-star and small-star steps alternate: every node hands its neighbours
    over to its smallest neighbour until only stars are left. The number of
    steps grows with the logarithm of the graph's size, the links never outgrow
    the input, and each step is written to the shared checkpoint folder. Null
    nodes and links of a node to itself are left out.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .where(f"node > near and {a} is not null and {b} is not null").distinct())
    before = None
    while True:
        edges, state = materialize_observed(
            _small_star(_large_star(edges)), "components",
            [F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "near")).alias("hash")])
        if state == before or not state["n"]:
            return edges.select("node", F.col("near").alias("component")).union(
                edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        before = state


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    smallest = edges.groupBy("node").agg(F.min("near").alias("best"))
    # A node without a smaller neighbour is its own smallest: its links stay as they are.
    return (edges.join(smallest.withColumnRenamed("node", "near"), "near", "left")
            .select("node", F.coalesce("best", "near").alias("near"))
            .union(smallest.select("node", F.col("best").alias("near"))).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("near").alias("best"))
    moved = edges.join(smallest, "node").where("near > best").select(F.col("near").alias("node"), F.col("best").alias("near"))
    return moved.union(smallest.select("node", F.col("best").alias("near"))).distinct()


def smallest_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """For every node of ``members`` (node, id), the smallest id in its component, as (node, smallest).

    A node without links is a component of its own. Ids are first reduced to
    one for each node, so a node with any number of members stays small.
    """
    nodes = (members.groupBy("node").agg(F.min("id").alias("id"))
             .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = nodes.groupBy("component").agg(F.min("id").alias("smallest"))
    return nodes.join(smallest, "component").select("node", "smallest")
