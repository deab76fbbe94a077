"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself.

    A large-star step ties the neighbours above the node, a small-star step
    those below it, and the node too.  Minima are combined before the shuffle,
    and a node of many edges is split by the join.
    """
    if large:
        ends = edges.union(edges.select("b", "a"))
    else:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = ends.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    tied = ends.join(low, "a")
    if large:
        tied = tied.where("b > a").select("b", "low")
    else:
        tied = tied.select("b", "low").union(low.select("a", "low"))
    return tied.toDF("a", "b").where("a != b")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every edge (a, b) ties a node to its component's smallest, so nothing is left to do."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("center")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    loose = roles.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("center").alias("center"))
    return loose.where("tied > 1 or (tied = 1 and center = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node that has an edge (a, b)."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    while not _is_settled(edges):
        edges = stored(_star(_star(edges, large=True), large=False).distinct(), "edges")
    tied = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(edges.select("b", "b").distinct())
