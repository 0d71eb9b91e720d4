"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Each iteration reconnects a node's other smaller neighbours to its smallest one and
    applies pointer jumping to every edge, halving the length of a chain. The edge count never grows. Neighbours are
    only ever aggregated to a minimum and a count, so high-degree nodes do not cause skew.
    """
    edges = _orient_edges(edges, *map(F.col, edges.columns))
    while True:
        endpoints = edges.union(edges.select("root", F.lit(None)))
        degrees = endpoints.groupBy("node").agg(
            F.min("root").alias("parent"), F.count("*").alias("degree")
        )
        inner_nodes = stored(
            degrees.filter("parent IS NOT NULL AND degree > 1").drop("degree"),
            "inner-nodes",
        )
        if inner_nodes.isEmpty():
            return edges
        joined = edges.join(inner_nodes, "node", "left").join(
            inner_nodes.toDF("root", "grandparent"), "root", "left"
        )
        src = F.when(F.col("parent") != F.col("root"), F.col("parent")).otherwise(
            F.col("node")
        )
        edges = _orient_edges(joined, src, F.coalesce("grandparent", "root"))


def with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``root`` for each row's ``node``. An isolated node is its own root."""
    return (
        df.drop("root")
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return stored(edges.distinct(), "links")
