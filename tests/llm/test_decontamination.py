"""Tests for pigeonhole matching against a dynamic programming edit distance reference."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import get_physical_plan, values
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, prose, table
from trailerlake.llm import queries
from trailerlake.llm.decontamination import (
    ItemMatcher,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from trailerlake.llm.edit_distance import best_match, batch_min_distances
from trailerlake.session import allocate_scratch_folder

# A synthetic benchmark question.
QUESTION = (
    "Which of the nine lighthouses on the northern coast was painted green in 1907?"
)


def reference_edit_distance(pattern: str, text: str) -> int:
    """Compute the minimum edit distance to any substring of `text` by dynamic programming."""
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), str)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt the text with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_myers_distance_equals_dynamic_programming(pattern, text):
    assert best_match(pattern, text)[0] == reference_edit_distance(pattern, text)
    prefix = pattern[:64]
    match_masks = [
        [sum(1 << i for i, char in enumerate(prefix) if char == text_char)]
        for text_char in text
    ]
    distances = batch_min_distances(
        np.array([len(prefix)]), np.array(match_masks, np.uint64)
    )
    assert distances.tolist() == [reference_edit_distance(prefix, text)]


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_finds_all_and_only_matches_within_error_rate(error_rate):
    rng = random.Random(3)
    items = [(i, prose(i, num_words)) for i, num_words in enumerate([5, 12, 30, 60])]
    texts = []
    for i in range(120):
        item = items[i % 4][1]
        num_edits = max(int(error_rate * len(item)) + rng.randint(-2, 3), 0)
        prefix = prose(-i, rng.choice([0, 20]))
        suffix = prose(9, i % 3)
        texts.append(
            " ".join(
                f"{prefix} {apply_random_edits(item, num_edits, rng)} {suffix}".split()
            )
        )

    matches = ItemMatcher(items, error_rate)(pa.array(texts)).to_pylist()
    assert 0 < sum(map(bool, matches)) < len(texts)
    for text, leaks in zip(texts, matches):
        distances = (
            (key, reference_edit_distance(item, text), len(item)) for key, item in items
        )
        expected = {
            key: dist for key, dist, length in distances if dist <= error_rate * length
        }
        assert {leak["item_id"]: leak["distance"] for leak in leaks} == expected


@pytest.mark.parametrize(
    "block_chars", [10**6, 1], ids=["one block", "a block per item"]
)
def test_finds_leaks_with_edge_case_docs_and_items(spark, block_chars):
    # The changes to the question's case, formatting and spelling are intentional.
    perturbed = "WHICH of the nine light-houses\n on the northen coast was painted green, in 1907"
    contaminated = [(50, f"😀 Intro: {perturbed}!"), (None, f"{prose(77)} {QUESTION}")]
    clean = [*edge_case_docs(), (51, QUESTION[:45])]
    items = benchmark(
        spark,
        (1, QUESTION),
        (1, QUESTION),
        (None, prose(77)),
        (2, None),
        (3, ""),
        (4, "a"),
    )
    docs = table(spark, clean + contaminated)
    config = MatchConfig(block_chars=block_chars)

    leaks_df = find_leaks(docs, items, config).selectExpr("doc_id", "inline(leaks)")
    end = len(prose(77))
    assert collect_sorted(leaks_df, *leaks_df.columns) == [
        (50, 1, 2, 9, 9 + len(perturbed)),
        (None, 1, 0, end + 1, end + len(QUESTION)),
        (None, None, 0, 0, end),
    ]
    clean_df = drop_contaminated(docs, items, config)
    expected = sort_rows((*doc, "extra") for doc in clean)
    assert collect_sorted(clean_df, "doc_id", "text", "leaks") == expected


def test_multi_block_matching_writes_leaks_without_document_text(spark):
    scratch_dir = Path(allocate_scratch_folder(spark).removeprefix("file:")).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    items = [(i, prose(i, 20)) for i in range(4)]
    joined_items = " and ".join(item for _, item in items)
    docs = [
        (1, joined_items),
        (1, joined_items),
        (1, items[2][1]),
        (None, joined_items),
        (1, prose(9, 200_000)),
    ]

    leaks_df = find_leaks(
        table(spark, docs), benchmark(spark, *items), MatchConfig(block_chars=1)
    )
    all_item_ids = [0, 1, 2, 3]
    expected = [
        (1, all_item_ids),
        (1, all_item_ids),
        (1, [2]),
        (None, all_item_ids),
        (1, []),
    ]
    assert collect_sorted(leaks_df, "doc_id", "leaks.item_id") == sort_rows(expected)
    new_files = set(scratch_dir.rglob("*.parquet")) - existing_files
    assert 0 < sum(file.stat().st_size for file in new_files) < 50_000


@pytest.mark.parametrize(
    "block_chars", [10**6, 1], ids=["one block", "a block per item"]
)
def test_short_items_require_exact_whole_word_match(spark, block_chars):
    # Synthetic benchmark questions. The clean documents are intentional near misses.
    english = "Who built the pier?"
    chinese = "北方海岸的哪座灯塔被漆成了绿色"
    contaminated = [
        (1, "Quiz: WHO built  the pier"),
        (2, f"请问{chinese}呢"),
        (3, "who built the piers, who built the pier?"),
    ]
    clean = [
        (4, "who built the piers"),
        (5, "xwho built the pier"),
        (6, "who bilt the pier"),
    ]
    clean += [(7, chinese[:-1]), (8, "who built"), (9, "the pier")]
    docs = table(spark, contaminated + clean)
    items = benchmark(spark, (1, english), (2, chinese))
    config = MatchConfig(block_chars=block_chars)

    leaks_df = find_leaks(docs, items, config).selectExpr("doc_id", "inline(leaks)")
    assert collect_sorted(leaks_df, *leaks_df.columns) == [
        (1, 1, 0, 6, 25),
        (2, 2, 0, 2, 17),
        (3, 1, 0, 21, 39),
    ]
    assert (
        collect_sorted(drop_contaminated(docs, items, config), "doc_id", "text")
        == clean
    )


def test_skips_trivial_items_with_warning_unless_threshold_is_lowered(spark, caplog):
    docs = table(spark, [(1, "Yes, it is."), (2, "是的"), (3, "eyes")])
    items = benchmark(spark, (1, "yes"), (2, "是的"), (3, "?"), (4, QUESTION))
    assert drop_contaminated(docs, items).count() == 3
    assert "Skipped 3 empty or trivial benchmark items." in caplog.messages
    assert values(
        drop_contaminated(docs, items, MatchConfig(min_item_words=1)), "doc_id"
    ) == [3]


def test_matches_do_not_cross_document_boundaries():
    item = prose(1, 30)
    assert ItemMatcher([(1, item)], 0.1)(
        pa.array([item[:90], item[90:]])
    ).to_pylist() == [[], []]


def test_empty_tables(spark):
    assert find_leaks(table(spark, []), benchmark(spark, (1, QUESTION))).isEmpty()
    assert (
        drop_contaminated(table(spark, [(1, QUESTION)]), benchmark(spark)).count() == 1
    )


def test_benchmark_leaks_flags_contaminated_docs_without_shuffle(spark, sample_dir):
    docs = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    items = values(spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "text")
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert values(leaks_df, "doc_id", "contaminated") == [
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    ]
