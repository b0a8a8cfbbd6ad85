"""Skip-chain CRF graph construction for a batch of texts.

Every token is a node. A node is "plain" if it has no capital or digit and overlaps no regex match.
Chain edges connect adjacent nodes. Skip edges connect each later mention to the first one in its
text, at any distance, so they never outnumber the nodes. Plain mentions connect to the first plain
mention, which has a single edge to the non-plain group. This stops many occurrences of "will" from
outweighing one "Dr. Will".

Plain nodes separated by a space get no chain edge. Otherwise, the ordinary words around each bare
mention of a name would together outweigh the single cue phrase that identifies it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from trailerlake.llm.characters import (
    SPACE,
    CharacterTable,
    SubstringHashes,
    to_code_points,
    hash_combine,
    runs,
)
from trailerlake.llm.crf import NO_FEATURE, Graph
from trailerlake.llm.pii_patterns import PATTERN_KINDS, Span

# Numbers are similar if they share this many trailing digits, as in "the card ending in 1111".
SHARED_DIGITS = 4

_LOWER, _CAPITAL, _DIGIT = 1, 2, 4
_CLASS_BITS = 3
_CONTEXT_ROWS = slice(4, 8)


class Nodes(NamedTuple):
    """Per-node arrays: text index, start and end offsets in that text, and whether it is plain.

    `joined` indicates, for every node except the last, whether it can form one entity with the next.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    plain: np.ndarray | None = None
    joined: np.ndarray | None = None

    def covered_by(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each node with the 1-based index in `kinds` of an overlapping span, or 0 if none."""
        labels = np.zeros(len(self.text), np.int8)
        node_offsets = np.searchsorted(self.text, np.arange(len(spans) + 1))
        for text_idx, text_spans in enumerate(spans):
            text_nodes = slice(node_offsets[text_idx], node_offsets[text_idx + 1])
            for kind, start, end in text_spans:
                if kind in kinds:
                    start_node = np.searchsorted(
                        self.end[text_nodes], start, side="right"
                    )
                    end_node = np.searchsorted(self.start[text_nodes], end)
                    labels[text_nodes][start_node:end_node] = kinds.index(kind) + 1
        return labels


class GraphBuilder:
    """Builds graphs with four edge types: chain (space, punctuation) and skip (exact, similar)."""

    def __init__(self) -> None:
        self._describe = CharacterTable(_describe)

    def __call__(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> tuple[Graph, Nodes]:
        code_points, bounds = to_code_points(texts)
        char_info = self._describe(code_points)
        char_classes = (char_info % 2**_CLASS_BITS).astype(np.uint8)
        hashes = SubstringHashes(char_info >> _CLASS_BITS)
        start, end = runs(char_classes > 0)
        node_offsets = np.searchsorted(start, bounds)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(node_offsets))
        text_start = bounds[text_idx] + 1
        tokens = Nodes(text_idx, start - text_start, end - text_start)

        pattern_label = tokens.covered_by(pattern_spans, PATTERN_KINDS)
        class_mask = np.bitwise_or.reduceat(char_classes, start)
        is_plain = (class_mask == _LOWER) & (pattern_label == 0)
        node_idx = np.arange(len(start))
        position = node_idx - node_offsets[text_idx]

        def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
            """Return the value `offset` tokens earlier in the same text, or 0 if there is none."""
            return np.roll(values, offset) * (position >= offset)

        word = hashes(start, end)
        shape = hash_combine(class_mask, char_classes[start], pattern_label)
        length_bucket = np.minimum(end - start, 4) + np.log2(end - start).astype(
            np.int64
        )
        prev_word, prev_word2, prev_word3 = (lag(word, offset) for offset in (1, 2, 3))
        prev_class_mask = lag(class_mask)
        prev_gap = hashes(lag(end), start) * (position > 0)

        is_number = class_mask == _DIGIT
        match_key = np.where(
            is_number, hashes(np.maximum(end - SHARED_DIGITS, start), end), word
        )
        group_id = _first_occurrence_indices(
            hash_combine(text_idx, match_key, is_plain)
        )
        is_leader = group_id == node_idx
        leaders = np.concatenate(
            [node_idx[is_leader & ~is_plain], node_idx[is_leader & is_plain]]
        )
        anchor = group_id.copy()
        anchor[leaders] = leaders[
            _first_occurrence_indices(
                hash_combine(text_idx[leaders], match_key[leaders])
            )
        ]
        is_repeat = (anchor != node_idx) & (
            end - start >= np.where(is_number, SHARED_DIGITS, 2)
        )
        # Shape features count only at a token's first mention; each distinct context counts once.
        shape_features = [
            hash_combine(0, 0),
            hash_combine(1, shape),
            hash_combine(2, shape, length_bucket),
        ]
        context_features = [
            hash_combine(4, is_number, is_plain * prev_class_mask, prev_gap, prev_word),
            hash_combine(5, is_number, is_plain, prev_gap, prev_word, prev_word2),
            hash_combine(6, shape, prev_gap, prev_class_mask, prev_word2),
            hash_combine(7, shape, prev_gap, prev_class_mask, prev_word2, prev_word3),
        ]
        features = [
            np.where(is_repeat, NO_FEATURE, feature) for feature in shape_features
        ]
        features.append(
            np.where(
                is_leader | ~is_repeat, hash_combine(3, word, is_plain), NO_FEATURE
            )
        )
        for context in context_features:
            is_duplicate = pd.Index(hash_combine(group_id, context)).duplicated()
            features.append(
                np.where(is_duplicate | (prev_word == 0), NO_FEATURE, context)
            )
        features.append(
            np.where(pattern_label > 0, hash_combine(8, pattern_label), NO_FEATURE)
        )

        # Adjacent words in an entity differ and are separated by one character, or ") " in a number.
        gap_length = start[1:] - end[:-1]
        separator = code_points[end[:-1]]
        can_join = (gap_length == 1) | (gap_length == 2) & (
            separator == ord(")")
        ) & is_number[1:]
        can_join &= (is_plain[1:] == is_plain[:-1]) & (separator != ord("\n"))
        can_join &= (word[1:] != word[:-1]) | is_number[1:]
        is_space = separator == SPACE
        chain_masks = is_space & ~is_plain[1:], ~is_space
        chain_edges = [
            np.flatnonzero(can_join & mask) + [[0], [1]] for mask in chain_masks
        ]

        is_exact = (word == word[anchor]) & (shape == shape[anchor])
        skip_edges = [
            np.stack([anchor, node_idx])[:, is_repeat & mask]
            for mask in (is_exact, ~is_exact)
        ]

        graph = Graph(np.array(features), chain_edges + skip_edges)
        return graph, tokens._replace(plain=is_plain, joined=can_join)


def keep_predictive_contexts(graph: Graph, nodes: Nodes, labels: np.ndarray) -> Graph:
    """Prune the training graph so plain nodes keep only contexts that usually precede an entity.

    A common word has thousands of other contexts in a long text, whose noisy weights would add up.
    """
    features = graph.features.copy()
    for row in features[_CONTEXT_ROWS]:
        context_ids = pd.factorize(row)[0]
        is_predictive = (
            np.bincount(context_ids, labels > 0) > np.bincount(context_ids) / 2
        )
        row[nodes.plain & ~is_predictive[context_ids]] = NO_FEATURE
    return graph._replace(features=features)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    codes = pd.factorize(keys)[0]
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _describe(character: str) -> int:
    """Pack the lowercased, unaccented code point (high bits) and character class (low bits)."""
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        character_class = _CAPITAL
    else:
        character_class = {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category[0], 0)
    return (
        ord(unicodedata.normalize("NFD", character.lower())[0]) << _CLASS_BITS
        | character_class
    )
