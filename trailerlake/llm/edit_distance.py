"""Myers' bit-parallel edit distance between a pattern and its best-matching substring of a text.

See "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming"
(1999). Each column of the distance matrix is encoded as two bit vectors, its positive and negative
vertical deltas (`vp`, `vn`). The horizontal deltas (`hp`, `hn`) are relative to the previous column.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def _next_column(
    match_mask: Bits, vp: Bits, vn: Bits, full_mask: Bits
) -> tuple[Bits, ...]:
    """Compute the next column's vertical and horizontal deltas as (vp, vn, hp, hn)."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    vp = (hn << 1) | ~(diagonal_zero | (hp << 1))
    return vp & full_mask, (hp << 1) & diagonal_zero & full_mask, hp, hn


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`."""
    match_masks: dict[str, int] = {}
    for row, character in enumerate(pattern):
        match_masks[character] = match_masks.get(character, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1

    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        vp, vn, hp, hn = _next_column(match_masks.get(character, 0), vp, vn, full_mask)
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def batch_min_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute `best_match` distances for many (pattern, text) pairs at once.

    Patterns are limited to 64 characters. For each text position, `match_masks` yields one bitmask
    per pair, marking the pattern positions that match the current character.
    """
    last_row_mask = np.uint64(1) << (lengths - 1).astype(np.uint64)
    full_mask = last_row_mask | (last_row_mask - np.uint64(1))
    vp, vn = full_mask, np.zeros_like(full_mask)
    distances = lengths.astype(np.int8)
    min_distances = distances.copy()
    for match_mask in match_masks:
        vp, vn, hp, hn = _next_column(match_mask, vp, vn, full_mask)
        distances += (hp & last_row_mask) != 0
        distances -= (hn & last_row_mask) != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances
