"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeat.llm.tables import settled


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest one.

    The large step moves a node's larger neighbours, the small step its smaller
    ones and the node itself.  A node with many neighbours costs a partial
    minimum and a join whose large side can be split.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    moved = edges.join(least, "u")
    if large:  # as many edges as before: the small step removes the repeated ones
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())


def _finished(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller one, or only edges from larger ones."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.max("end.up").alias("up"))
            .where("down + up > 1").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (u, v); component: its smallest node.

    Self-links, repeated links and rows with nulls are allowed and add nothing.
    Every step is written, so lost executors cost one step at most.
    """
    edges = settled(edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                 F.least("u", "v").alias("v")).distinct(),
                    "components")
    while not _finished(edges):
        edges = settled(_star(_star(edges, large=True), large=False), "components")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def with_edges(components: DataFrame, edges: DataFrame) -> DataFrame:
    """``components`` after the edges (u, v) have joined some of them.

    Only the components that the edges touch take part in the search.
    """
    ends = edges.select("u", "v")
    for end in ("u", "v"):
        place = components.select(F.col("node").alias(end), F.col("component").alias("_to"))
        ends = ends.join(place, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
    joined = connected_components(ends)
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("_to"))
    return (components.join(moved, "component", "left")
            .select("node", F.coalesce("_to", "component").alias("component"))
            .unionByName(joined).distinct())
