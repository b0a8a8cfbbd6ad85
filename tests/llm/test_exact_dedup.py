"""Tests for exact deduplication against a reference that groups all texts directly."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, prose, table
from trailerlake.llm import exact_dedup, groups, queries
from trailerlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups


def reference_duplicate_groups(docs: list) -> list[tuple]:
    ids_by_content = defaultdict(list)
    for doc_id, text in docs:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    rows = []
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(content).hexdigest()
        rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(rows)


@given(st.lists(st.integers(0, 2**62 - 1) | st.integers(0, 9), min_size=1))
def test_golomb_codes_round_trip(numbers):
    values = np.sort(np.array(numbers))
    assert exact_dedup.golomb_decode(
        exact_dedup.golomb_encode(values)
    ).tolist() == sorted(numbers)


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 2**30, 2**14))
    assert 8 * len(exact_dedup.golomb_encode(values)) / len(values) < 16 + 2


@pytest.mark.parametrize(
    "spare_bits", [10, -64], ids=["usual", "all fingerprints collide"]
)
def test_groups_edge_case_docs_by_content_bytes(spark, spare_bits):
    docs = [*edge_case_docs(), (20, "É"), (21, "é"), (22, "a b"), (23, "a  b")]
    groups_df = exact_duplicate_groups(table(spark, docs), spare_bits=spare_bits)
    assert collect_sorted(groups_df, *groups_df.columns) == reference_duplicate_groups(
        docs
    )


def test_screening_retains_content_only_for_duplicate_candidates(spark):
    docs = [(doc_id, prose(doc_id if doc_id % 3 else 0, 8)) for doc_id in range(900)]
    screened_df = exact_dedup.screen_duplicate_candidates(
        table(spark, docs), "doc_id", "text"
    )
    assert 300 <= screened_df.filter("content IS NOT NULL").count() < 310


def test_content_is_shuffled_once_after_partial_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = [(doc_id, prose(doc_id % 2)) for doc_id in range(300)]
    groups_df = exact_duplicate_groups(table(session, docs))
    (exchange,) = re.findall(
        r"\) Exchange\nInput .*content#.*", get_physical_plan(groups_df)
    )
    assert "count#" in exchange
    assert collect_sorted(groups_df, *groups_df.columns) == reference_duplicate_groups(
        docs
    )


def test_partition_with_missing_mailbox_marks_all_rows_as_candidates(tmp_path):
    batch = pa.record_batch(
        {"member": [1, 2], "sender": [7, 7], "content": [b"A", b"b"]}
    )
    (screened,) = exact_dedup._mark_duplicate_candidates(
        iter([batch]), str(tmp_path), bits=20, span=2**18
    )
    assert screened["content"].to_pylist() == [b"a", b"b"]


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_keeps_one_full_row_per_duplicate_group(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", broadcast_keys)
    texts = ["x", "X", "X", None, "", "y", "y", "z", "w"]
    docs_df = table(
        spark, list(zip([1, 2, 2, 3, None, None, None, 1, 1], texts))
    ).repartition(4)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (1, "w"),
        (1, "z"),
        (2, "X"),
        (3, None),
        (None, "y"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(table(spark, [])).isEmpty()


def test_exact_duplicates_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
