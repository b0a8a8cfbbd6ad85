"""Distributed connected components using random-mate graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from trailerlake.execution import snapshot

MAX_EDGES_PER_TASK = 1_000_000


def component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node in `range(num_nodes)`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(
    edges_df: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the component `label` of each `node` with an edge (`left`, `right`) to another node.

    Each iteration randomly splits nodes into sources and targets, then merges each source into an
    adjacent target. This removes at least a quarter of the nodes on average for any graph, without
    building adjacency lists. Once at most `max_edges` edges remain, a single task labels the rest.
    """
    merges: list[DataFrame] = []
    while (edges_df := _snapshot_distinct_edges(edges_df)).count() > max_edges:
        merges.append(snapshot(_choose_merge_targets(edges_df, seed=len(merges))))
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "left", merges[-1]), "right", merges[-1]
        )

    labels_df = edges_df.coalesce(1).mapInArrow(
        _label_remaining_components, "node long, label long"
    )
    for merge_df in reversed(merges):
        targets_df = merge_df.select(col("label").alias("node"), "label").distinct()
        relabelled_df = _relabel_nodes(
            merge_df.unionByName(targets_df), "label", labels_df
        )
        labels_df = snapshot(labels_df.unionByName(relabelled_df).distinct())
    return labels_df


def _snapshot_distinct_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return snapshot(
        edges_df.filter(col("left") != col("right")).select(*endpoints).distinct()
    )


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    symmetric_df = edges_df.union(edges_df.select("right", "left")).toDF(
        "node", "neighbour"
    )
    is_source = xxhash64("node", lit(seed)) < 0
    is_target = xxhash64("neighbour", lit(seed)) >= 0
    return (
        symmetric_df.filter(is_source & is_target)
        .groupBy("node")
        .agg(F.min("neighbour").alias("label"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    joined_df = df.join(labels_df.toDF(node_col, "new_name"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("new_name", node_col)).select(
        *df.columns
    )


def _label_remaining_components(batches):
    endpoints = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    if endpoints:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = component_roots(len(nodes), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
