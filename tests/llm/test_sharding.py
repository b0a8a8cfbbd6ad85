"""Tests for Feistel sharding against a scalar reference implementation of the permutation."""

from __future__ import annotations

import re
import struct

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import get_physical_plan, values
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, table
from trailerlake.llm import queries
from trailerlake.llm.sharding import (
    FEISTEL_ROUNDS,
    assign_shards,
    add_global_row_number,
    permute,
    write_shards,
)


def reference_position(index: int, total: int, seed: int = 42) -> int:
    bits = max((total - 1).bit_length(), 1)
    low_bits, high_bits = bits // 2, bits - bits // 2
    while True:
        for round_number in range(FEISTEL_ROUNDS):
            high, low = divmod(index, 2**low_bits)
            round_hash = 42
            for hash_input in (seed, round_number, low):
                round_hash = xxhash.xxh64_intdigest(
                    struct.pack("<q", hash_input), round_hash
                )
            index = low << high_bits | (high ^ round_hash) % 2**high_bits
        if index < total:
            return index


@pytest.mark.parametrize("total", [1, 2, 3, 64, 65, 1000])
def test_permutation_is_bijective(spark, total):
    permuted_df = spark.range(total).select(
        "id", permute(col("id"), total, seed=7).alias("to")
    )
    positions = [position for _, position in values(permuted_df, "id", "to")]
    assert positions == [reference_position(index, total, 7) for index in range(total)]
    assert sorted(positions) == list(range(total))


def test_permutation_supports_indices_over_32_bits(spark):
    total = 2**40 + 1
    permuted_df = spark.range(total - 50, total).select(
        permute(col("id"), total).alias("to")
    )
    assert values(permuted_df, "to") == sorted(
        reference_position(total - n, total) for n in range(1, 51)
    )


def test_edge_case_docs_get_contiguous_slots_regardless_of_partitioning(spark):
    docs = edge_case_docs()
    sharded_df = assign_shards(table(spark, docs), 4)
    assert collect_sorted(sharded_df, "doc_id", "text", "row") == sort_rows(
        (*doc, "extra") for doc in docs
    )
    assert values(sharded_df, "slot", "shard") == [
        divmod(position, 4) for position in range(len(docs))
    ]

    columns = ("doc_id", "text", "shard", "slot")
    reordered_df = table(spark, docs[::-1]).repartition(7)
    assert collect_sorted(assign_shards(reordered_df, 4), *columns) == collect_sorted(
        sharded_df, *columns
    )
    assert collect_sorted(
        assign_shards(reordered_df, 4, seed=1), *columns
    ) != collect_sorted(sharded_df, *columns)


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    numbered_df, total = add_global_row_number(
        session.range(50_000).selectExpr("id % 2 * id AS doc_id")
    )
    pdf = numbered_df.select(
        "number", "row.doc_id", spark_partition_id().alias("task")
    ).toPandas()
    pdf = pdf.sort_values("number")
    assert (
        pdf["number"].tolist() == list(range(total))
        and pdf["doc_id"].is_monotonic_increasing
    )
    assert pdf["task"].value_counts().max() < total / 8


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 4).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(table(spark, []), 0)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        table(spark, [(doc_id, str(doc_id)) for doc_id in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    (path,) = tmp_path.glob("shards/shard=1/block=2/*.parquet")
    assert pq.ParquetFile(path).read()["slot"].to_pylist() == [20, 21, 22, 23, 24]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, *sharded_df.columns) == collect_sorted(
        sharded_df, *sharded_df.columns
    )


def test_sharding_query_assigns_slots_by_rank_without_python_udfs(spark, sample_dir):
    docs = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    sharded_df = queries.shuffled_shards(spark, sample_dir)
    assert not re.findall(
        "Python|Pandas|Arrow|SinglePartition|ExistingRDD", get_physical_plan(sharded_df)
    )
    assert values(sharded_df, "doc_id", "size", "slot", "shard") == [
        (
            doc_id,
            len(text.encode()) + 16,
            *divmod(reference_position(rank, len(docs)), 40),
        )
        for rank, (doc_id, text) in enumerate(docs)
    ]
