"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.llm.lineage import checkpointed


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or not larger) neighbours to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = around.join(smallest, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b"))
        )
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) that is not the smallest of its component, with that smallest: node, root.

    Two steps alternate until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node near it.  Every step keeps the components, no node's
    neighbours are ever gathered in one place, and the number of steps grows with the logarithm of
    the graph's size.  NULL ends and loops are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = checkpointed(_towards_smallest(_towards_smallest(edges, larger=True), larger=False))
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
