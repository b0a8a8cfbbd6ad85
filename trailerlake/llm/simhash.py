"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated and then assigned to buckets of bounded size; those that share no
bucket are not searched. Buckets are grouped into shards, each indexed by a few BK-trees. The trees
are broadcast if their node count is within the threshold, and joined by shard otherwise. Each
search returns a spanning forest of its matches rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trailerlake.execution import snapshot
from trailerlake.llm.batches import limit_arrow_batch_size, map_text_batches
from trailerlake.llm.bk_tree import BKTree
from trailerlake.llm.components import component_roots, connected_components
from trailerlake.llm.groups import member, keep_representatives, add_salt
from trailerlake.llm.hamming_buckets import find_candidate_buckets

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42

SHARD_NODES = 256
TREE_NODES = 4096
TREES_PER_SHARD = 4
# 32 MB at 16 bytes per node.
MAX_BROADCAST_NODES = 2_000_000
_SHINGLE_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 256


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's id, signed `fingerprint`, `component_id` and `kept` flag.

    Fingerprints within Hamming distance `radius` are connected. `component_id` is the minimum id in
    the connected component, and is null only if all its ids are null. Exactly one row per component
    is kept, even with duplicate rows. Null, empty and blank texts share the fingerprint 0.
    """
    return _assign_components(docs, key, text, shingle_words, radius).select(
        col("member.id").alias(key),
        "fingerprint",
        col("keeper.id").alias("component_id"),
        (col("member.row") == col("keeper.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the input rows that `near_duplicate_groups` marks as kept, unchanged."""
    return keep_representatives(
        docs, _assign_components(docs, key, text, shingle_words, radius), key, text
    )


def simhash(content: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    Lowercases A-Z and splits on ASCII whitespace. A text with fewer than `shingle_words` words is
    treated as a single shingle.
    """
    words = content.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + k : start + k + _SHINGLE_BATCH_SIZE] for k in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tree_nodes: int = TREE_NODES,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (`left`, `right`) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    bucketed, num_nodes = find_candidate_buckets(
        fingerprints, radius, TREES_PER_SHARD * tree_nodes
    )

    # Small buckets share shards. A large bucket gets its own shard, with as many trees as it needs.
    shared_shard = pmod("bucket", lit(num_nodes // SHARD_NODES + 1))
    shard_id = when(
        col("count") > min(SHARD_NODES, tree_nodes), col("bucket")
    ).otherwise(shared_shard)
    tree_id = pmod(xxhash64("fingerprint"), ceil(col("count") / tree_nodes))
    trees = snapshot(
        bucketed.groupBy(shard_id.alias("shard"), tree_id.alias("tree"))
        .agg(collect_set("fingerprint").alias("nodes"))
        .mapInArrow(
            _build_trees, "shard long, tree long, nodes array<long>, edges array<long>"
        )
    )

    probes = trees.select(
        "shard", col("tree").alias("home"), col("nodes").alias("probes")
    )
    queries = probes.select(
        "shard", "probes", explode(sequence(lit(0), "home")).alias("tree")
    )
    tree_lookup = broadcast(trees) if num_nodes <= max_broadcast_nodes else trees
    return queries.join(tree_lookup, ["shard", "tree"]).mapInArrow(
        lambda batches: _search_trees(batches, radius), "left long, right long"
    )


def _assign_components(
    docs: DataFrame, key: str, text: str, shingle_words: int, radius: int
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(doc, shingle_words) for doc in texts.to_pylist()], pa.int64()
        )

    content = coalesce(col(text).cast("binary"), lit(b""))
    fingerprint = map_text_batches(content, lambda: hash_batch, "long").alias(
        "fingerprint"
    )
    hashed = limit_arrow_batch_size(docs).select(
        member(key, text).alias("member"), fingerprint
    )
    members = add_salt(snapshot(hashed))
    fingerprints = snapshot(
        members.groupBy("fingerprint").agg(
            _min_by_id("member"), collect_set("salt").alias("salts")
        )
    )

    labels = connected_components(find_spanning_edges(fingerprints, radius)).toDF(
        "fingerprint", "label"
    )
    labelled = fingerprints.join(labels, "fingerprint", "left")
    matched = labelled.filter(col("label").isNotNull())
    representatives = matched.groupBy("label").agg(_min_by_id("keeper"))
    assignments = labelled.filter(col("label").isNull()).unionByName(
        matched.drop("keeper").join(representatives, "label")
    )
    lookup = assignments.select("fingerprint", "keeper", explode("salts").alias("salt"))
    return members.join(lookup, ["fingerprint", "salt"])


def _min_by_id(col_name: str) -> Column:
    return min_by(col_name, struct(isnull(f"{col_name}.id"), col_name)).alias("keeper")


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.build(np.sort(nodes.values)) for nodes in batch["nodes"]]
        nodes, edges = (
            pa.array(column, pa.list_(pa.int64())) for column in zip(*trees)
        )
        yield batch.set_column(2, "nodes", nodes).append_column("edges", edges)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for row in zip(batch["probes"], batch["nodes"], batch["edges"]):
            probes, nodes, edges = (field.values.to_numpy() for field in row)
            forests.append(_spanning_forest(BKTree(nodes, edges), probes, radius))
        yield pa.record_batch(list(np.hstack(forests)), ["left", "right"])


def _spanning_forest(tree: BKTree, probes: np.ndarray, radius: int) -> np.ndarray:
    fingerprints, vertex_ids = np.unique(
        np.concatenate([probes, tree.nodes]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    is_self_join = np.array_equal(probes, tree.nodes)
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        probe_idx, node_idx = tree.search(
            probes[batch_idx], radius, batch_idx + 1 if is_self_join else None
        )
        left = vertex_ids[start + probe_idx]
        right = vertex_ids[len(probes) + node_idx]
        roots = component_roots(len(roots), roots[left], roots[right])[roots]
    edges = np.stack([fingerprints, fingerprints[roots]])
    return edges[:, edges[0] != edges[1]]
