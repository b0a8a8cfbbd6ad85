"""Ancestor lookups and subtree sums for parent-child tables of any depth.

A node whose parent is not in the table is a root, and nodes in a cycle are each other's ancestors.
Both operations use pointer doubling, so a depth of n takes log(n) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailerlake.execution import materialize


def find_ancestors(
    nodes: DataFrame, node_col: str, parent_col: str, starts: DataFrame | None = None
) -> DataFrame:
    """Return all (`node`, `ancestor`) pairs, including self-pairs, with their minimum `depth`.

    If `starts` is given, pairs are built only for its nodes; every other node adds just one
    intermediate row.
    """
    start_nodes = (
        nodes
        if starts is None
        else nodes.join(starts.select(node_col), node_col, "left_semi")
    )
    self_pairs = start_nodes.selectExpr(node_col, node_col, "0", "false").toDF(
        "node", "ancestor", "depth", "jump"
    )
    parent_pointers = _build_parent_pointers(nodes, node_col, parent_col).filter(
        "node != target"
    )
    paths = materialize(
        self_pairs.union(parent_pointers.selectExpr("node", "target", "1", "true"))
    )

    # Invariant: pairs are complete up to depth `stride - 1`, and each jump spans `stride` levels.
    stride = 1
    while not paths.filter(f"NOT jump AND depth = {stride - 1}").isEmpty():
        next_hops = paths.filter("jump").selectExpr(
            "node AS ancestor", "ancestor AS target"
        )
        extended_paths = paths.join(next_hops, "ancestor").selectExpr(
            "node", "target AS ancestor", f"depth + {stride} AS depth", "jump"
        )
        grouped = extended_paths.unionByName(paths.filter("NOT jump")).groupBy(
            "node", "ancestor", "jump"
        )
        paths = materialize(grouped.agg(F.min("depth").alias("depth")))
        stride *= 2
    return paths.filter("NOT jump").drop("jump")


def compute_subtree_sums(
    nodes: DataFrame, node_col: str, parent_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Sum `value_cols` over each node and its descendants, returning one row per node.

    Each iteration adds a node's partial sums to its pointer's target. Pointers that never pass a
    root end up in a cycle, whose members all get the totals of their connected component.
    """
    sums = [
        F.sum(name).cast(nodes.schema[name].dataType).alias(name) for name in value_cols
    ]
    initial = materialize(
        _build_parent_pointers(nodes, node_col, parent_col, *value_cols).selectExpr(
            "*", "node AS least"
        )
    )
    # The active pointer count drops on every iteration while any tree is unfinished. A cycle needs
    # a stride at least as large as its number of descendants.
    state = initial
    stride = 1
    prev_active_count = None
    while active_count := state.filter("target IS NOT NULL").count():
        if active_count == prev_active_count and active_count <= stride:
            break
        contributions = state.filter("target IS NOT NULL").selectExpr(
            "target AS node", *value_cols
        )
        totals = (
            contributions.union(state.select("node", *value_cols))
            .groupBy("node")
            .agg(*sums)
        )
        next_hops = state.selectExpr(
            "node AS target", "target AS next", "least AS least_ahead"
        )
        pointers = state.join(next_hops, "target").selectExpr(
            "node", "next AS target", "least(least, least_ahead) AS least"
        )
        state = materialize(totals.join(pointers, "node", "left"))
        stride = 2 * stride
        prev_active_count = active_count

    # Identify each cycle by its smallest node ID, which every member has visited by now.
    targets = state.selectExpr("target AS node").distinct()
    cycle_members = state.join(targets, "node", "left_semi").selectExpr(
        "node", "least AS cycle"
    )
    descendants = state.select("node", "target").join(
        cycle_members.toDF("target", "cycle"), "target"
    )
    cycle_totals = (
        initial.join(descendants.drop("target"), "node").groupBy("cycle").agg(*sums)
    )
    cyclic_sums = cycle_members.join(cycle_totals, "cycle").select("node", *value_cols)
    acyclic_sums = state.join(targets, "node", "left_anti").select("node", *value_cols)
    return acyclic_sums.union(cyclic_sums).withColumnRenamed("node", node_col)


def _build_parent_pointers(
    nodes: DataFrame, node_col: str, parent_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return each `node` with its parent as `target`, or null if the parent is not in the table."""
    parents = nodes.selectExpr(f"{node_col} AS {parent_col}", f"{node_col} AS target")
    return nodes.join(parents, parent_col, "left").selectExpr(
        f"{node_col} AS node", "target", *passthrough_cols
    )
