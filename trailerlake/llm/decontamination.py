"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 seeds, so any match contains at least one exact seed.
An Aho-Corasick automaton finds the seeds, and Myers' algorithm verifies each hit in two stages
(Navarro and Baeza-Yates, 1999): first the section of up to 64 characters around the seed, vectorized
over all hits, then the whole item. The first stage has no false negatives, because some section of
n seeds must have fewer than n edits.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from trailerlake.execution import snapshot
from trailerlake.llm.batches import (
    bounded_slices,
    expand_ranges,
    limit_arrow_batch_size,
    map_text_batches,
    sanitize_text,
)
from trailerlake.llm.characters import NormalizedText, TextNormalizer, find_text_indices
from trailerlake.llm.edit_distance import best_match, batch_min_distances

_LEAK_FIELDS = ("item_id", "distance", "start", "end")
_LEAKS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"
_WORD_BITS = 64
# Section matching compares only the low bits of characters. Collisions can only lower a distance.
_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 2**14
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u31f0-\u31ff\u3400-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
# In these scripts any position is a word boundary, and up to four characters count as one word.
_WORD_PATTERN = re.compile(
    f"[{_UNSPACED_SCRIPT_RANGES}]{{1,4}}|[^ {_UNSPACED_SCRIPT_RANGES}]+"
)
_INSIDE_WORD_PATTERN = re.compile(
    f"(?<=[^ {_UNSPACED_SCRIPT_RANGES}])[^ {_UNSPACED_SCRIPT_RANGES}]"
)

BenchmarkItem = tuple[int | None, str]


class MatchConfig(NamedTuple):
    """Match thresholds and the size, in characters, of the item block each task holds in memory.

    Lengths and edits are measured in characters after normalizing case, punctuation and whitespace.
    Items shorter than `min_item_chars` must match exactly and on word boundaries. Those that also
    have fewer than `min_item_words` words (e.g. "yes") are no evidence of a leak and are skipped.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_chars: int = 2_000_000
    min_item_words: int = 2


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add a `leaks` column listing the benchmark `items` (`item_id`, `text`) found in each row.

    Each leak has the `item_id`, the edit `distance`, and the `start` and `end` of the first best
    match in code points. Leaks are sorted by distance and item. Null or empty texts and items never
    match, and duplicate items count once. Null or duplicate ids do not affect matching. The number
    of items skipped as empty or trivial is logged as a warning.

    The documents are scanned once per item block, and a single block needs no shuffle. With multiple
    blocks, only the leaks are materialized and then joined to the final scan.
    """
    if not 0 <= config.error_rate < 0.5:
        raise ValueError("The error rate must be at least 0 and below 0.5.")
    texts = sanitize_text(text)
    # Include the id so that duplicate texts do not share a join key.
    join_key = struct(col(key).alias("id"), xxhash64(texts).alias("digest"))
    keyed_df = limit_arrow_batch_size(docs).select(join_key, texts, struct("*"))
    keyed_df = keyed_df.toDF("identity", "text", "doc")

    leaks = array().cast(_LEAKS_SCHEMA)
    leak_dfs = []
    for block_idx, block in enumerate(_iter_item_blocks(items, config)):
        if block_idx:
            leak_dfs.append(
                snapshot(keyed_df.select("identity", explode(leaks).alias("leak")))
            )
        leaks = _match_items(col("text"), block, config)
    matches_df = keyed_df.select("identity", "doc", leaks.alias("leaks"))
    if leak_dfs:
        matches_df = _with_stored_leaks(matches_df, reduce(DataFrame.union, leak_dfs))

    sorted_leaks = sort_array(
        transform("leaks", lambda x: struct(x["distance"], x.alias("leak")))
    )
    doc_cols = (
        col("doc")[name].alias(name) for name in docs.columns if name.lower() != "leaks"
    )
    return matches_df.select(*doc_cols, sorted_leaks["leak"].alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a benchmark item, leaving the rest unchanged."""
    nested_df = docs.select(struct("*").alias("doc"))
    matches_df = find_leaks(nested_df, items, config, f"doc.{text}", f"doc.{key}")
    return matches_df.filter(size("leaks") == 0).select("doc.*")


def _with_stored_leaks(matches_df: DataFrame, stored_leaks_df: DataFrame) -> DataFrame:
    prior_leaks_df = snapshot(
        stored_leaks_df.groupBy("identity").agg(collect_set("leak").alias("earlier"))
    )
    joined_df = matches_df.join(prior_leaks_df, "identity", "left")
    return joined_df.withColumn("leaks", concat("leaks", coalesce("earlier", array())))


def _iter_item_blocks(
    items: DataFrame, config: MatchConfig
) -> Iterator[list[BenchmarkItem]]:
    normalizer = TextNormalizer()
    block, block_chars, num_skipped = [], 0, 0
    for item_id, text in (
        items.select("item_id", sanitize_text("text")).distinct().toLocalIterator()
    ):
        pattern = normalizer([text]).text().strip()
        is_short = len(pattern) < config.min_item_chars
        if not pattern or (
            is_short and len(_WORD_PATTERN.findall(pattern)) < config.min_item_words
        ):
            num_skipped += 1
            continue
        if block and block_chars + len(pattern) > config.block_chars:
            yield block
            block, block_chars = [], 0
        block.append((item_id, pattern))
        block_chars += len(pattern)
    if num_skipped:
        logging.getLogger(__name__).warning(
            "Skipped %d empty or trivial benchmark items.", num_skipped
        )
    if block:
        yield block


def _match_items(
    texts: Column, items: list[BenchmarkItem], config: MatchConfig
) -> Column:
    error_rate = config.error_rate
    min_fuzzy_chars = config.min_item_chars
    return map_text_batches(
        texts, lambda: ItemMatcher(items, error_rate, min_fuzzy_chars), _LEAKS_SCHEMA
    )


class ItemMatcher:
    """Matches a block of normalized benchmark items against batches of texts.

    Items shorter than `min_fuzzy_chars` must match exactly and on word boundaries.
    """

    def __init__(
        self, items: list[BenchmarkItem], error_rate: float, min_fuzzy_chars: int = 0
    ) -> None:
        self._items = items
        self._exact_below = min_fuzzy_chars
        self._budgets = [
            0 if len(pattern) < min_fuzzy_chars else int(error_rate * len(pattern))
            for _, pattern in items
        ]
        self._fold = TextNormalizer()

        sections, seed_postings = [], defaultdict(list)
        for item_idx, ((_, pattern), max_edits) in enumerate(zip(items, self._budgets)):
            seed_bounds = [
                len(pattern) * seed // (max_edits + 1) for seed in range(max_edits + 2)
            ]
            seeds_per_section = max(_WORD_BITS // (seed_bounds[1] + 1), 1)
            for first_seed in range(0, max_edits + 1, seeds_per_section):
                bounds = seed_bounds[first_seed : first_seed + seeds_per_section + 1]
                for start, end in pairwise(bounds):
                    seed_postings[pattern[start:end]].append(
                        (len(sections), end - bounds[0])
                    )
                sections.append(
                    (
                        item_idx,
                        bounds[0],
                        min(bounds[-1] - bounds[0], _WORD_BITS),
                        len(bounds) - 2,
                    )
                )
        self._item, self._offset, self._length, self._edits = np.array(sections).T

        self._equal = np.zeros((len(sections), _ALPHABET_SIZE), np.uint64)
        for section_idx, (item_idx, offset, length, _) in enumerate(sections):
            char_codes = [
                ord(char) % _ALPHABET_SIZE
                for char in items[item_idx][1][offset:][:length]
            ]
            np.bitwise_or.at(
                self._equal[section_idx],
                char_codes,
                1 << np.arange(length, dtype=np.uint64),
            )

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_idx, seed in enumerate(seed_postings):
            self._pieces.add_word(seed, seed_idx)
        self._pieces.make_automaton()
        self._use_count = np.array(
            [len(postings) for postings in seed_postings.values()]
        )
        self._first_use = np.cumsum(self._use_count) - self._use_count
        self._use_section, self._use_end = np.array(
            list(chain.from_iterable(seed_postings.values()))
        ).T

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = self._fold(texts.to_pylist())
        text = normalized.text()
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), starts in self._candidates(normalized, text).items():
            doc_start, doc_end = normalized.bounds[doc_idx : doc_idx + 2].tolist()
            if match := self._verify(
                item_idx, sorted(starts), text, doc_start + 1, doc_end - 1
            ):
                distance, start, end = match
                span = (
                    normalized.origins[[start, end - 1]]
                    - normalized.origins[doc_start]
                    - [1, 0]
                )
                leaks[doc_idx].append(
                    (self._items[item_idx][0], distance, *span.tolist())
                )
        return pa.array(
            leaks, pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))
        )

    def _candidates(
        self, normalized: NormalizedText, text: str
    ) -> dict[tuple[int, int], set[int]]:
        """Map (document, item) indices to the item start offsets of hits whose section matches."""
        hits = np.fromiter(chain.from_iterable(self._pieces.iter(text)), np.int64)
        hit_ends, seed_idx = hits[::2], hits[1::2]
        char_codes = (normalized.codes % _ALPHABET_SIZE).astype(np.uint8)

        candidates = defaultdict(set)
        for chunk in bounded_slices(self._use_count[seed_idx], _HIT_BATCH_SIZE):
            hit_idx, posting_idx = expand_ranges(
                self._first_use[seed_idx[chunk]], self._use_count[seed_idx[chunk]]
            )
            section_idx = self._use_section[posting_idx]
            seed_ends = hit_ends[chunk][hit_idx]
            starts = seed_ends + 1 - self._use_end[posting_idx]
            is_match = self._sections_match(section_idx, starts, char_codes)
            section_idx = section_idx[is_match]
            pairs = zip(
                find_text_indices(normalized.bounds, seed_ends[is_match]).tolist(),
                self._item[section_idx].tolist(),
            )
            for pair, item_start in zip(
                pairs, (starts[is_match] - self._offset[section_idx]).tolist()
            ):
                candidates[pair].add(item_start)
        return candidates

    def _sections_match(
        self, section_idx: np.ndarray, starts: np.ndarray, char_codes: np.ndarray
    ) -> np.ndarray:
        lengths = self._length[section_idx]
        max_edits = self._edits[section_idx]
        row_offsets = section_idx * _ALPHABET_SIZE
        window_starts = starts - max_edits
        match_masks = (
            self._equal.take(
                row_offsets + char_codes.take(window_starts + step, mode="clip")
            )
            for step in range((lengths + 2 * max_edits).max())
        )
        return batch_min_distances(lengths, match_masks) <= max_edits

    def _verify(
        self, item_idx: int, starts: list[int], text: str, doc_start: int, doc_end: int
    ) -> tuple[int, int, int] | None:
        """Return (distance, start, end) of the best match in `text[doc_start:doc_end]`, or None."""
        pattern = self._items[item_idx][1]
        max_edits = self._budgets[item_idx]
        if len(pattern) < self._exact_below:
            # The whole item is a single seed, so every hit is already an exact match.
            for start in starts:
                end = start + len(pattern)
                if not (
                    _INSIDE_WORD_PATTERN.match(text, start)
                    or _INSIDE_WORD_PATTERN.match(text, end)
                ):
                    return 0, start, end
            return None

        windows: list[list[int]] = []
        for start in starts:
            low, high = max(start - max_edits, doc_start), min(
                start + len(pattern) + max_edits, doc_end
            )
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])

        matches = ((best_match(pattern, text[low:high]), low) for low, high in windows)
        distance, low, end = min(
            (distance, low, low + end) for (distance, end), low in matches
        )
        if distance > max_edits:
            return None
        match_window = text[max(low, end - len(pattern) - distance) : end]
        return distance, end - best_match(pattern[::-1], match_window[::-1])[1], end
