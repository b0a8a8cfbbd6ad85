"""Tests for SimHash, BK-trees and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import get_physical_plan
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, prose, table
from trailerlake.llm import queries, simhash
from trailerlake.llm.bk_tree import BKTree
from trailerlake.llm.components import connected_components
from trailerlake.llm.hamming_buckets import routing_masks, find_candidate_buckets

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return set(components.values())


def near_duplicate_components(fingerprints) -> set[frozenset]:
    near_pairs = (
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= 3
    )
    return reference_components(fingerprints, near_pairs)


def make_fingerprint_clusters(seed: int) -> list[int]:
    """Generate one dense cluster and many small ones with Hamming distances near the search radius."""
    rng, fingerprints = random.Random(seed), set()
    for size, bits in [(400, range(0, 64, 3)), *[(4, range(64))] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            fingerprints.add((centre ^ flip_mask) - 2**63)
    return sorted(fingerprints)


@given(st.text(alphabet="abABé É\t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    tree = BKTree.build(np.array(make_fingerprint_clusters(1)[::2]))
    probes = make_fingerprint_clusters(1)[::3]
    expected = {
        (i, j)
        for i, probe in enumerate(probes)
        for j, node in enumerate(tree.nodes.tolist())
        if distance(probe, node) <= radius
    }
    assert set(zip(*tree.search(np.array(probes), radius))) == expected


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_self_join_returns_each_pair_once(radius):
    # The second node differs from the root in every bit.
    tree = BKTree.build(np.array([0, -1, -2, *make_fingerprint_clusters(4)[::3]]))
    nodes = tree.nodes.tolist()
    expected = [
        (i, j)
        for i, probe in enumerate(nodes)
        for j, node in enumerate(nodes[: i + 1])
        if distance(probe, node) <= radius
    ]
    assert (
        sorted(zip(*tree.search(tree.nodes, radius, np.arange(len(nodes)) + 1)))
        == expected
    )


@pytest.mark.parametrize(("count", "tables"), [(100, 4), (10**6, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_a_routing_mask_unaffected(count, tables):
    masks = routing_masks(count, 3)
    assert len(masks) == tables
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(("radius", "max_size"), [(3, 40), (1, 1)])
def test_splitting_oversized_buckets_preserves_near_duplicate_pairs(
    spark, radius, max_size
):
    # All combinations of nine bits within one routing block, including the sign bit.
    hypercube = [
        sum((n >> k & 1) << 63 - 4 * k for k in range(9)) - 2**63 for n in range(2**9)
    ]
    fingerprints = sorted([*hypercube, *make_fingerprint_clusters(3)])
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    bucketed_df, total = find_candidate_buckets(fingerprints_df, radius, max_size)

    buckets = (
        bucketed_df.groupBy("bucket", "count")
        .agg({"fingerprint": "collect_list"})
        .collect()
    )
    assert total == sum(count for _, count, _ in buckets)
    assert all(
        2 <= count == len(members) <= max(max_size, 2**radius)
        for _, count, members in buckets
    )
    candidate_pairs = {
        pair for _, _, members in buckets for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= {
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    }


@pytest.mark.parametrize(("tree_nodes", "broadcast_nodes"), [(4096, 10**6), (16, 0)])
def test_connectivity_is_independent_of_tree_size_and_join_strategy(
    spark, tree_nodes, broadcast_nodes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fingerprints = make_fingerprint_clusters(2)
    fingerprints_df = session.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges_df = simhash.find_spanning_edges(
        fingerprints_df, 3, tree_nodes, broadcast_nodes
    )
    assert ("Broadcast" in get_physical_plan(edges_df)) == bool(broadcast_nodes)
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == near_duplicate_components(fingerprints)


@pytest.mark.parametrize("task_links", [10**6, 150])
def test_connected_components_of_chain_star_and_cycle(spark, task_links):
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [(1000, 1001), (1001, 1002), (1002, 1000), (1000, 1001), (2000, 2001)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "left long, right long"), task_links
    )
    nodes = {node for edge in edges for node in edge}
    assert labels_df.count() == len(nodes)
    components = labels_df.groupBy("label").agg({"node": "collect_list"}).collect()
    assert {frozenset(row[1]) for row in components} == reference_components(
        nodes, edges
    )


def test_component_id_is_min_doc_id_for_edge_case_docs(spark):
    long_text = prose(9, 3000)
    docs = [
        *edge_case_docs(),
        (31, f"{long_text} a"),
        (30, f"{long_text} b"),
        (None, long_text),
    ]
    fingerprints = [reference_simhash(text) for _, text in docs]
    assert len(set(fingerprints[-3:])) > 1
    expected = []
    for component in near_duplicate_components(fingerprints):
        members = [
            (doc_id, fp)
            for (doc_id, _), fp in zip(docs, fingerprints)
            if fp in component
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_id) for member in members]

    actual = simhash.near_duplicate_groups(table(spark, docs)).collect()
    assert sort_rows((row[0], row[1] % 2**64, row[2]) for row in actual) == sort_rows(
        expected
    )
    retained_ids = sort_rows((row.component_id,) for row in actual if row.kept)
    assert len(retained_ids) == len(near_duplicate_components(fingerprints))
    assert (
        collect_sorted(simhash.drop_near_duplicates(table(spark, docs)), "doc_id")
        == retained_ids
    )


def test_empty_input_returns_no_components(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    expected = []
    for component in near_duplicate_components(list(fingerprints.values())):
        ids = [doc_id for doc_id in fingerprints if fingerprints[doc_id] in component]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids)) for doc_id in ids
        ]
    result_df = queries.near_duplicates(spark, sample_dir)
    assert collect_sorted(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
