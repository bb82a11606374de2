"""Connected components via iterative joins, based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms" (2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    when,
)

from retrolens.llm.frames import salted_lookup_join, stored, with_group_aggregates
from retrolens.operators.skew import MAX_BROADCAST_ROWS


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``input_edges`` has two integer columns. Self-loops, duplicates and edges with a null endpoint are ignored. Each
    iteration takes a node's smallest neighbour as its parent, links the node to its grandparent, and rewires its other
    edges to their endpoints' parents. Iterations are checkpointed, and their number is logarithmic in the graph size.
    """
    oriented_edges = input_edges.dropna().select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    )
    edges = stored(oriented_edges.filter("node != root"))
    num_edges = num_changed = edges.count()
    while num_changed:
        edges = stored(_contract_edges(edges.select("node", "root"), num_edges))
        num_edges, num_changed = edges.agg(count("*"), count_if("changed")).first()
    return edges.select("node", "root")


def _contract_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    parent = F.min("root").alias("parent")
    parents = edges.groupBy("node").agg(parent)
    root_parents = parents.toDF("root", "onward")
    if num_edges <= MAX_BROADCAST_ROWS:
        joined = edges.join(broadcast(parents), "node").join(
            broadcast(root_parents), "root", "left"
        )
    else:
        joined = salted_lookup_join(
            with_group_aggregates(edges, "node", "root", [parent]),
            root_parents,
            "root",
            "node",
            "left",
        )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("onward", "root")
    rewired_edges = joined.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("root"),
        expr("root != parent OR onward IS NOT NULL").alias("changed"),
    )
    return rewired_edges.groupBy("node", "root").agg(F.max("changed").alias("changed"))
