"""Join-based graph algorithms whose iteration count is logarithmic in the longest path.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and
survives executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.operators.joins import skew_aware_join
from funnel_analytics.sources.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for undirected `(a, b)` edges, labeled by the minimum node.

    The minimum node of each component is omitted. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond". Neighborhoods are only
    aggregated to their minimum, so a high-degree node's edges are never collected in one task.
    """
    checkpointer = IterationCheckpointer("components")
    current_edges = checkpointer.advance(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(_small_star(_large_star(current_edges)))
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood."""
    min_neighbors = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_aware_join(edges, min_neighbors, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of its neighborhood."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_aware_join(edges, _min_neighbours(edges), "high", "inner")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve `(node, parent)` pointers to `(node, root, depth)` by pointer jumping.

    A node whose parent is null or not in `nodes` is a root. Nodes that are in or lead to a cycle
    are omitted. Each iteration doubles the distance covered and only updates unresolved nodes.
    """
    valid_parents = nodes.select(F.col("node").alias("parent"), F.lit(1).alias("depth"))
    state = materialize(
        nodes.filter(F.col("parent").isNotNull())
        .join(valid_parents, "parent")
        .select(
            "node",
            F.col("parent").alias("root"),
            "depth",
            F.lit(False).alias("arrived"),
        ),
        "ancestors",
    )
    roots = nodes.join(state, "node", "left_anti").select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    )

    resolved: list[DataFrame] = []
    while True:
        pending = state.filter("NOT arrived")
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            "root", "beyond", "more", "ends"
        )
        state = materialize(
            pending.join(ancestors, "root", "left").select(
                "node",
                F.coalesce("beyond", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("ends", F.lit(True)).alias("arrived"),
            ),
            "ancestors",
        )
        resolved.append(state.filter("arrived"))
        resolved_count, total_count = state.agg(
            F.count_if("arrived"), F.count("*")
        ).first()
        # A pending acyclic path resolves a node every iteration, so no progress means only cycles.
        if resolved_count in (0, total_count):
            return reduce(
                DataFrame.union, (df.drop("arrived") for df in resolved), roots
            )
