"""Conditional random field (CRF) with inference by loopy belief propagation.

All edges of one kind share a Potts potential that rewards equal labels on both endpoints. It is
the same for every label, so repeating a token does not by itself provide evidence for any label.

Scores are in log space. Arrays have one row per label and one column per node or message.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from trailerlake.llm.optimizer import Adam

PROPAGATION_ITERATIONS = 6
# Sentinel for a feature that doesn't apply.
NO_FEATURE = 0


class Graph(NamedTuple):
    """64-bit features with one column per node, and a (2, edges) node index array per edge kind."""

    features: np.ndarray
    edges: list[np.ndarray]

    def edge_kinds(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.edges)), [pairs.shape[1] for pairs in self.edges]
        )


class Potentials(NamedTuple):
    """The feature vocabulary, its per-label scores, and the agreement weight of each edge kind.

    `scores` has an extra column of zeros for out-of-vocabulary features.
    """

    features: np.ndarray
    scores: np.ndarray
    agreement: np.ndarray


def label_probabilities(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Return the marginal probability of each label for each node."""
    return _propagate_beliefs(_index_features(graph, potentials.features), potentials)[
        0
    ]


def fit_potentials(
    graph: Graph,
    labels: np.ndarray,
    num_labels: int,
    num_steps: int = 80,
    learning_rate: float = 0.8,
    l2_penalty: float = 0.1,
    min_count: int = 6,
) -> Potentials:
    """Fit the potentials by maximising the L2-regularised log likelihood of the labels.

    The gradient is expected minus observed counts, with expectations from belief propagation.
    Features that occur fewer than `min_count` times are dropped to avoid overfitting.
    """
    unique_features, counts = np.unique(graph.features, return_counts=True)
    vocabulary = unique_features[
        (counts >= min_count) & (unique_features != NO_FEATURE)
    ]
    graph = _index_features(graph, vocabulary)
    scores = np.zeros((num_labels, len(vocabulary) + 1), np.float32)
    fitted = Potentials(vocabulary, scores, np.zeros(len(graph.edges), np.float32))
    node_opt = Adam(scores[:, :-1], learning_rate)
    edge_opt = Adam(fitted.agreement, learning_rate)

    feature_idx = graph.features[graph.features >= 0]
    node_idx = np.nonzero(graph.features >= 0)[1]
    observed = np.eye(num_labels, dtype=np.float32)[:, labels]
    same_label = np.equal(*labels[np.hstack(graph.edges)])
    for _ in range(num_steps):
        expected, agreement_probs = _propagate_beliefs(graph, fitted)
        node_grad = [
            np.bincount(feature_idx, error[node_idx]) for error in expected - observed
        ]
        edge_grad = np.bincount(
            graph.edge_kinds(), agreement_probs - same_label, len(graph.edges)
        )
        node_opt.descend(np.array(node_grad) + l2_penalty * scores[:, :-1])
        edge_opt.descend(edge_grad + l2_penalty * fitted.agreement)
    return fitted


def _index_features(graph: Graph, vocabulary: np.ndarray) -> Graph:
    feature_idx = pd.Index(vocabulary).get_indexer(graph.features.ravel())
    return Graph(feature_idx.reshape(graph.features.shape), graph.edges)


def _propagate_beliefs(
    graph: Graph, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing along all edges in both directions.

    Return each node's marginals and, for each edge, the probability that its endpoints agree.
    """
    senders = np.hstack(graph.edges)
    receivers = senders[::-1].ravel()
    coupling = np.expm1(potentials.agreement)[graph.edge_kinds()]

    unary = np.stack(
        [scores.take(graph.features).sum(axis=0) for scores in potentials.scores]
    )
    beliefs = unary
    messages = np.zeros((len(unary), *senders.shape), np.float32)
    for _ in range(PROPAGATION_ITERATIONS):
        # Each outgoing message excludes the incoming message from the same neighbour.
        cavity_probs = _softmax(beliefs.take(senders, axis=1) - messages[:, ::-1])
        messages = np.log1p(coupling * cavity_probs)
        incoming = [
            np.bincount(receivers, row.ravel(), unary.shape[1]) for row in messages
        ]
        beliefs = unary + np.array(incoming, np.float32)
    chance_agreement = cavity_probs.prod(axis=1).sum(axis=0)
    return _softmax(beliefs), (1 + coupling) * chance_agreement / (
        1 + coupling * chance_agreement
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -40))
    return weights / weights.sum(axis=0)
