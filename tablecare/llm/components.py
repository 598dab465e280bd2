"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tablecare.operators.joins import lookup_join
from tablecare.sources.working import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``left``, ``right``) with its ``component``'s representative node.

    Uses randomized contraction. Each iteration gives the nodes random priorities, maps every node to the one with
    the lowest value among itself and its neighbors, and relabels the edges. This removes a constant fraction of the
    nodes for any graph shape, so the number of iterations is logarithmic in the size of the largest component.
    Priorities are hashes, so task retries are deterministic. Representatives are chosen by aggregation and
    high-degree nodes are salted in joins, so no task receives all the edges of a node.

    Self-loops and edges with a null endpoint are ignored, and nodes that have only such edges are omitted.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = _assign_random_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        left_mapped = lookup_join(
            edges, mapping.toDF("left", "new_left"), ["left"], "inner"
        )
        mapped = lookup_join(
            left_mapped,
            mapping.toDF("right", "new_right"),
            ["right"],
            "inner",
            skewed_like=edges,
        )
        edges = _normalize_edges(
            mapped.select(
                col("new_left").alias("left"), col("new_right").alias("right")
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), ["component"]
        )
        components = materialize(
            joined.select("node", coalesce("later", "component").alias("component"))
        )
    return components


def _assign_random_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(
        hash_node("left") <= hash_node("right"), col("left")
    ).otherwise(col("right"))
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_hash_node.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("offer", hash_node("offer")).alias("component")
        )
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("left") != col("right"))
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return materialize(valid_edges.select(*endpoints).distinct())
