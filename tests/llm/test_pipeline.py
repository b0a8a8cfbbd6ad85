"""Integration tests for the five-stage corpus pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.comparison import values
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, prose, table
from trailerlake.execution import snapshot

BENCHMARK_ITEM = prose(500, 25)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(docs: list) -> str:
        lang = when(col("doc_id") != 13, "north")
        table(spark, docs).withColumn("lang", lang).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_its_target_docs(spark, corpus):
    long_text = prose(9, 3000)
    cases = [
        None,
        "1 2 3",
        "",
        prose(1, 60, "east"),
        prose(0).upper(),
        f"{long_text} a",
        f"{long_text} b",
    ]
    corpus_dir = corpus(
        [*enumerate([*map(prose, range(10)), *cases, f"{prose(20)} {BENCHMARK_ITEM}"])]
    )
    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = snapshot(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == original_df.dtypes
        removed_ids[name], docs_df = (
            values(docs_df.exceptAll(filtered_df), "doc_id"),
            filtered_df,
        )
    assert removed_ids == {
        "language_id": [10, 11, 12, 13],
        "exact_dedup": [0],
        "near_dedup": [16],
        "decontamination": [17],
    }
    packed_df = corpus_pipeline.run(spark, corpus_dir).filter("start = 0")
    assert (
        values(packed_df, "doc_id")
        == values(docs_df, "doc_id")
        == [*range(1, 10), 14, 15]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 2, None, None, 6, 6, -7, 8, 9]),
        ("exact_dedup", [2, 4, 5, None, 6, 6, -7, 8, 9, 2**62]),
        ("near_dedup", [1, 3, None, 6, 6, -7, 8, 9, 2**62]),
        ("decontamination", [doc_id for doc_id, _ in edge_case_docs()]),
        ("packing", [doc_id for doc_id, _ in edge_case_docs()]),
    ],
)
def test_each_stage_handles_edge_case_docs(spark, corpus, name, kept):
    corpus_dir = corpus(edge_case_docs())
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    assert collect_sorted(result_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in kept
    )


def test_empty_corpus_returns_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()
