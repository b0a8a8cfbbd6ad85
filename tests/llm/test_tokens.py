"""Tests for vectorized BPE, token counts and sequence packing against the `tokenizers` library."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import values
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, prose, table
from trailerlake.llm import bpe, queries
from trailerlake.llm.bpe import ArrayTokenizer, MergeTable, Vocabulary, tokenizer_path
from trailerlake.llm.packing import (
    PackingConfig,
    bin_pack_pieces,
    pack_sequences,
    explode_sequence_pieces,
)
from trailerlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from trailerlake.llm.token_counts import count_tokens

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
    ),
    *(
        "the",
        "The",
        "aaaaa",
        "'s",
        "'LL",
        "'",
        ".",
        "!?",
        '"',
        ")",
        "$",
        "12",
        "½",
        "😀",
        "漢字",
    ),
    *(
        "é",
        "e\u0301",
        "\u0338",
        "İ",
        "ΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def arrays(name: str) -> ArrayTokenizer:
    return ArrayTokenizer(Vocabulary(tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=1000)
@example(["\n\n", "the  ", "end"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference(name, texts):
    ids, offsets = arrays(name).encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(name, text) for text in texts]


def test_merges_apply_per_word_by_lowest_rank_then_left_to_right():
    merge_table = MergeTable(
        np.array([(2, 3, 10), (1, 2, 11), (1, 1, 12), (12, 12, 13)])
    )
    symbols = np.array([1, 2, 3, 1, 2, 3, 1, 1, 1, 1, 1], np.int32)
    merged, word_ids = merge_table.apply(symbols, np.repeat([0, 1, 2, 3], [3, 2, 1, 5]))
    assert list(zip(word_ids, merged)) == [
        (0, 1),
        (0, 10),
        (1, 11),
        (2, 3),
        (3, 13),
        (3, 1),
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 1)
    for text in (prose(1), prose(2)):
        ids, _ = arrays(PACKING_TOKENIZER).encode(pa.array([text]))
        assert ids.tolist() == reference_token_ids(PACKING_TOKENIZER, text)


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(
        Path(tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="word boundaries"):
        Vocabulary(str(tmp_path / "other.json"))


def test_count_tokens_handles_edge_case_docs(spark):
    counts_df = count_tokens(
        table(spark, edge_case_docs()), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in edge_case_docs()
    )


def test_token_counts_query_matches_reference(spark, sample_dir):
    docs = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(reference_token_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text in docs
    ]
    actual = values(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == [(doc_id, count, count > 2048) for doc_id, count in counts]


def test_bin_packing_prefers_lowest_cost_over_most_free_space():
    # With sequences [6] and [4, 3], the second holds more tokens but costs less (25 vs. 36).
    placements = bin_pack_pieces(
        np.array([2, 6, 3, 4]), PackingConfig(capacity=10, linear=0, quadratic=1)
    )
    assert placements[:, [0, 4]].tolist() == [[0, 6], [1, 4], [1, 3], [1, 2]]


def test_bin_packing_splits_piece_that_fits_no_sequence():
    placements = bin_pack_pieces(np.array([7, 7, 6]), PackingConfig(capacity=10))
    assert placements.tolist() == [
        [0, 0, 0, 0, 7],
        [0, 7, 2, 0, 3],
        [1, 0, 1, 0, 7],
        [1, 7, 2, 3, 3],
    ]


def assert_packed(pieces: list, docs: list, capacity: int, least_fill: float) -> None:
    """Assert that every token is packed exactly once, with no gaps between pieces.

    No sequence may exceed `capacity`, and the overall fill ratio must be at least `least_fill`.
    """
    expected = Counter()
    for doc_id, text in docs:
        ids = [*reference_token_ids(PACKING_TOKENIZER, text), 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert (len(ids), zlib.crc32(piece.token_ids)) == (
            piece.length,
            piece.ids_crc32,
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    assert expected.total() >= least_fill * capacity * len(sequence_lengths)


def test_packing_preserves_all_tokens_of_edge_case_docs(spark):
    config = PackingConfig(capacity=100, pool_bytes=50_000)
    sequences_df = pack_sequences(
        table(spark, edge_case_docs()), tokenizer_path(PACKING_TOKENIZER), config
    )
    assert_packed(
        explode_sequence_pieces(sequences_df).collect(),
        edge_case_docs(),
        100,
        least_fill=0.99,
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    docs = [(doc_id, prose(doc_id % 7, 5 + doc_id % 40)) for doc_id in range(200)]
    config = PackingConfig(capacity=128, pool_bytes=5000)
    path = tokenizer_path(PACKING_TOKENIZER)
    docs_df = table(spark, docs, 1)
    reordered_df = table(spark, docs[::-1]).repartition(5)
    first_df, second_df = (
        pack_sequences(df, path, config) for df in (docs_df, reordered_df)
    )
    assert collect_sorted(first_df, *first_df.columns) == collect_sorted(
        second_df, *first_df.columns
    )


def test_packing_query_leaves_minimal_padding(spark, sample_dir):
    docs = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*reference_token_ids(PACKING_TOKENIZER, text), 0], "<u4")
        for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.997 * 1024 * len({piece.sequence_id for piece in pieces})


def test_empty_input_returns_no_counts_or_sequences(spark):
    assert count_tokens(table(spark, []), tokenizer_path(COUNTING_TOKENIZER)).isEmpty()
    assert pack_sequences(table(spark, []), tokenizer_path(PACKING_TOKENIZER)).isEmpty()
