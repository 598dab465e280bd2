"""Graph traversal to arbitrary depth.

The operators use path doubling: each iteration doubles the distance covered, so a chain of a million edges
takes twenty iterations. Every iteration is materialized to shared storage, which truncates lineage and lets
a job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tablecare.operators.joins import fan_out_join, lookup_join
from tablecare.operators.reports import union_all
from tablecare.sources.working import materialize

REACHES_TOP, BROKEN, LOOP = "ok", "broken", "loop"


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Follow every node's parent chain to its end.

    ``nodes`` has a unique ``node``, its ``parent``, a ``weight``, and ``is_top``, which flags the root nodes
    where a chain is expected to end. The result has one row per ``node``:

    - ``outcome``: 'ok' if the chain reaches a root, 'broken' if it reaches a non-root node whose parent is null or
      unknown, and 'loop' if it enters a cycle;
    - ``last_node``, ``length`` and ``total_weight``: the chain's last existing node, its node count and its
      total weight, including both endpoints. They are null for cycles.
    """
    initial_outcome = when(col("is_top"), REACHES_TOP).when(isnull("parent"), BROKEN)
    walks = materialize(
        nodes.select(
            "node",
            initial_outcome.alias("outcome"),
            col("node").alias("last_node"),
            lit(1).cast("bigint").alias("length"),
            col("weight").alias("total_weight"),
            col("parent").alias("next_node"),
        )
    )
    is_active = isnull("outcome")
    completed_walks = []
    prev_active_count = None
    # Each iteration completes the active walk closest to its end. If none completes, only cycles remain.
    while (active_count := walks.filter(is_active).count()) not in (
        0,
        prev_active_count,
    ):
        all_walks = union_all([walks, *completed_walks])
        completed_walks.append(walks.filter(~is_active))
        walks = materialize(_extend_walks(walks.filter(is_active), all_walks))
        prev_active_count = active_count

    stats = [
        when(~is_active, col(name)).alias(name)
        for name in ("last_node", "length", "total_weight")
    ]
    return union_all([walks, *completed_walks]).select(
        "node", coalesce("outcome", lit(LOOP)).alias("outcome"), *stats
    )


def _extend_walks(active_walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Extend each active walk with the walk that starts at its next node."""
    next_walks = all_walks.select(
        col("node").alias("next_node"),
        struct(*all_walks.drop("node").columns).alias("on"),
    )
    return lookup_join(active_walks, next_walks, ["next_node"]).select(
        "node",
        when(isnull("on"), BROKEN).otherwise(col("on.outcome")).alias("outcome"),
        coalesce("on.last_node", "last_node").alias("last_node"),
        coalesce(col("length") + col("on.length"), "length").alias("length"),
        coalesce(col("total_weight") + col("on.total_weight"), "total_weight").alias(
            "total_weight"
        ),
        col("on.next_node").alias("next_node"),
    )


def mark_ancestors(nodes: DataFrame) -> DataFrame:
    """Propagate ``is_marked`` along ``parent`` links to all ancestors of marked nodes. ``node`` must be unique."""
    marks = materialize(nodes.select("node", "parent", "is_marked"))
    prev_marked_count = None
    # After n iterations ``parent`` is 2**n hops away, and all closer ancestors of initially marked nodes are marked.
    while (marked_count := marks.filter("is_marked").count()) != prev_marked_count:
        reached = marks.filter("is_marked").select(
            col("parent").alias("node"), lit(True).alias("is_reached")
        )
        with_next = lookup_join(
            marks,
            marks.select(col("node").alias("parent"), col("parent").alias("next")),
            ["parent"],
        )
        joined = with_next.join(reached.distinct(), "node", "left")
        is_marked = coalesce("is_reached", "is_marked").alias("is_marked")
        marks = materialize(
            joined.select("node", col("next").alias("parent"), is_marked)
        )
        prev_marked_count = marked_count
    return marks.drop("parent")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target`` in the same ``graph``.

    The iterations only cover sources that are also targets. The remaining sources, such as the many users in a
    graph with few roles, can only start a path, so they are joined once at the end.
    """
    direct_paths = (
        edges.filter(col("source") != col("target"))
        .select("graph", "source", "target")
        .distinct()
    )
    direct_paths = materialize(direct_paths.withColumn("hops", lit(1)))
    targets = direct_paths.select("graph", col("target").alias("source")).distinct()
    inner_paths = materialize(
        lookup_join(direct_paths, targets, ["graph", "source"], "left_semi")
    )

    # All shortest paths of up to ``max_hops`` hops are known. Any longer one has a prefix of exactly that length.
    max_hops = 1
    while not (frontier := inner_paths.filter(col("hops") == max_hops)).isEmpty():
        inner_paths = materialize(
            _keep_shortest(inner_paths.unionByName(_join_paths(frontier, inner_paths)))
        )
        max_hops *= 2
    return _keep_shortest(
        direct_paths.unionByName(_join_paths(direct_paths, inner_paths))
    )


def _join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
    prefixes = left.withColumnRenamed("target", "via")
    suffixes = right.withColumnsRenamed({"source": "via", "hops": "further_hops"})
    paths = fan_out_join(prefixes, suffixes, ["graph", "via"]).filter(
        col("source") != col("target")
    )
    return paths.select(
        "graph", "source", "target", (col("hops") + col("further_hops")).alias("hops")
    )


def _keep_shortest(paths: DataFrame) -> DataFrame:
    return paths.groupBy("graph", "source", "target").agg(F.min("hops").alias("hops"))
