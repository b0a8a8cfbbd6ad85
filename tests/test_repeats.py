"""Tests for deduplicating and writing wide rows without a full sort."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, values
from tests.shuffles import count_shuffled_rows
from trailerlake.operators import repeats


def test_shuffles_only_duplicate_rows(spark):
    df = spark.range(1010).selectExpr("id % 1000 AS key", "md5(string(key)) AS payload")
    deduplicated_df = repeats.deduplicate_wide_rows(df, "key")
    assert 10 <= count_shuffled_rows(deduplicated_df, "payload") <= 20
    assert values(deduplicated_df, "key") == list(range(1000))


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_deduplication_handles_bitmap_collisions_and_null_keys(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    df = spark.range(540).selectExpr("nullif(id % 500, 7) AS key", "-key AS payload")
    assert_same_rows(repeats.deduplicate_wide_rows(df, "key"), df.distinct())


def test_known_keys_are_duplicate_candidates(spark):
    new_df, candidates_df = repeats.split_duplicate_candidates(
        spark.range(5), ["id"], known=spark.range(3, 9)
    )
    assert (values(new_df, "id"), values(candidates_df, "id")) == ([0, 1, 2], [3, 4])


def test_partitioned_write_plan_has_no_sort(spark):
    spark.sql(
        "CREATE TABLE unsorted (id bigint, day bigint) USING parquet PARTITIONED BY (day)"
    )
    (plan,) = spark.sql(
        "EXPLAIN INSERT INTO unsorted SELECT id, id % 3 FROM range(9)"
    ).first()
    assert "WriteFiles" in plan and "Sort " not in plan
