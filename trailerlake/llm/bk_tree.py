"""A Burkhard-Keller tree (BK-tree) over 64-bit fingerprints, stored in two arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trailerlake.llm.batches import expand_ranges

# Edges are encoded as `parent * _STRIDE + distance`.
_STRIDE = 256
# Child keys are stored as a bitmask in which bit d - 1 represents distance d.
_KEYS_UP_TO = np.array([2**distance - 1 for distance in range(65)], np.uint64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree stored in breadth-first order. Edge i leads to node i + 1, so edges are sorted."""

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree level by level from a non-empty array of distinct fingerprints."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            candidate_edges = parents * _STRIDE + hamming_distance(
                pending, nodes[parents]
            )
            new_edges, first_idx, child_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_idx, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def search(
        self, probes: np.ndarray, radius: int, node_limits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and node indexes of all pairs within Hamming distance `radius`.

        By the triangle inequality, a probe at distance d from a node can only match in subtrees
        whose keys are within `radius` of d. `node_limits` restricts each probe to the first n
        nodes (n >= 1), so that a self-join finds each pair only once.
        """
        first_child, child_keys = self._children()
        below_range_masks = _KEYS_UP_TO.take(np.arange(65) - radius - 1, mode="clip")
        in_range_masks = (
            _KEYS_UP_TO.take(np.arange(65) + radius, mode="clip") ^ below_range_masks
        )

        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(probe_idx):
            distance = hamming_distance(probes[probe_idx], self.nodes[node_idx])
            match_idx = np.flatnonzero(distance <= radius)
            matches.append(np.stack([probe_idx[match_idx], node_idx[match_idx]]))

            candidate_keys = child_keys[node_idx] & in_range_masks[distance]
            active_idx = np.flatnonzero(candidate_keys != 0)
            probe_idx = probe_idx[active_idx]
            node_idx = node_idx[active_idx]
            distance = distance[active_idx]
            starts = first_child[node_idx] + np.bitwise_count(
                child_keys[node_idx] & below_range_masks[distance]
            )
            counts = np.bitwise_count(candidate_keys[active_idx]).astype(np.int64)
            if node_limits is not None:
                counts = np.clip(node_limits[probe_idx] - starts, 0, counts)
            range_idx, node_idx = expand_ranges(starts, counts)
            probe_idx = probe_idx[range_idx]
        return tuple(np.hstack(matches))

    def _children(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first child index and the bitmask of its child keys."""
        parent, key = np.divmod(self.edges, _STRIDE)
        child_keys = np.zeros(len(self.nodes), np.uint64)
        np.bitwise_or.at(child_keys, parent, _KEYS_UP_TO[key] ^ _KEYS_UP_TO[key - 1])
        return np.searchsorted(parent, np.arange(len(self.nodes))) + 1, child_keys
