"""Vectorised text normalisation, splitting and hashing on arrays of Unicode code points."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
_BASE = 0x9E3779B97F4A7C15


class CharacterTable:
    """Lazily populated lookup table that maps arrays of code points to non-negative integers."""

    def __init__(self, map_char: Callable[[str], int]) -> None:
        self._describe = map_char
        self._values = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]):
            self._values[code_point] = self._describe(chr(code_point))
        return self._values.take(code_points)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in newlines and return the concatenated code points and text offsets."""
    joined = "".join(f"\n{text}\n" for text in texts)
    offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), offsets


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


class NormalizedText(NamedTuple):
    """Lowercase words surrounded by single spaces. `origins` holds pre-normalisation positions."""

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def text(self) -> str:
        return self.codes.astype("<i4", copy=False).tobytes().decode("utf-32-le")


class TextNormalizer:
    """Lowercases text and collapses characters outside the given Unicode categories to a space."""

    def __init__(self, categories: str = "LMN") -> None:
        def normalize_char(char: str) -> int:
            is_word_char = unicodedata.category(char)[0] in categories
            return ord(char.lower()[0]) if is_word_char else SPACE

        self._fold = CharacterTable(normalize_char)

    def __call__(self, texts: Sequence[str]) -> NormalizedText:
        code_points, offsets = to_code_points(texts)
        code_points = self._fold(code_points)
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        origins = np.flatnonzero(keep_mask)
        return NormalizedText(
            code_points[origins], np.searchsorted(origins, offsets), origins
        )


def hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays or scalars element-wise into well-distributed 64-bit hashes."""
    hashes = np.zeros(1, np.uint64)
    for part in parts:
        hashes = (
            hashes + np.asarray(part).astype(np.uint64) + np.uint64(1)
        ) * np.uint64(_BASE)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class SubstringHashes:
    """Polynomial hashes of arbitrary array ranges, computed from precomputed prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * powers, out=self._sums[1:])
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
