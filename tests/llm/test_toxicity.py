"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import values
from tests.llm.corpus import edge_case_docs, prose, table
from trailerlake.llm import queries
from trailerlake.llm.tables import held_out
from trailerlake.llm.toxicity import (
    SparseMatrix,
    TrainingConfig,
    fit_from_labels,
    fit_toxicity,
    minimize_risk,
    score_toxicity,
)

INSULTS = ("grumblewit", "Snarfhead", "blotface")


def make_text(seed: int) -> str:
    """Generate a text that is toxic when `seed` is a multiple of five."""
    insults = f"{INSULTS[seed % 3]}! {INSULTS[seed % 2]}," * (seed % 5 == 0)
    return f"{prose(seed, 40)} {insults} {prose(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    positive_df = table(spark, [(n, make_text(n)) for n in range(1000, 1200, 5)])
    unlabelled_df = table(
        spark, [(n, make_text(n)) for n in range(400)] + edge_case_docs()
    )
    return fit_toxicity(positive_df, unlabelled_df, prior=0.2)


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    scored_df = score_toxicity(
        table(spark, [(n, make_text(n)) for n in range(2000, 2100)]), model
    )
    assert values(scored_df.filter("score >= 0.5"), "doc_id") == list(
        range(2000, 2100, 5)
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(1, 100_000)
    docs_df = table(spark, [(1, long_text), (2, long_text + " blotface" * 3000)])
    assert values(score_toxicity(docs_df, model).filter("score >= 0.5"), "doc_id") == [
        2
    ]


def test_edge_case_docs_score_as_non_toxic(spark, model):
    scores = values(score_toxicity(table(spark, edge_case_docs()), model), "score")
    assert len(scores) == len(edge_case_docs()) and 0 <= scores[0] <= scores[-1] < 0.5
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_overfitting_positives_does_not_drive_risk_negative():
    # Each positive has a unique feature, so flagging only those would give a risk of -0.3.
    is_positive = np.arange(100) < 20
    matrix = SparseMatrix(np.arange(20), np.arange(20), np.ones(20))
    weights, bias = minimize_risk(matrix, is_positive, prior=0.3)
    scores = 1 / (1 + np.exp(-matrix.times(weights, 100) - bias))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.05


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = table(spark, [(n, make_text(n)) for n in range(600)])
    labels_df = spark.range(0, 600, 2).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic"
    )
    config = TrainingConfig(max_toxic=30, max_unlabelled=200, max_cues=5)
    model_a, model_b = (
        fit_from_labels(df, labels_df, config)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert len(model_a.cues) == 5
    assert (model_a.weights.tolist(), model_a.bias) == (
        model_b.weights.tolist(),
        model_b.bias,
    )


@pytest.mark.parametrize("copied", [0, 1], ids=["toxic", "harmless"])
def test_training_is_robust_to_heavily_duplicated_text(spark, copied):
    seeds = [*range(600), *[copied] * 600]
    docs_df = table(
        spark, [(doc_id, make_text(seed)) for doc_id, seed in enumerate(seeds)]
    )
    labels = [
        (doc_id, int(seed % 5 == 0))
        for doc_id, seed in enumerate(seeds)
        if doc_id % 7 < 3
    ]
    model = fit_from_labels(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored_df = score_toxicity(
        table(spark, [(n, make_text(n)) for n in range(2000, 2100)]), model
    )
    assert values(scored_df.filter("score >= 0.5"), "doc_id") == list(
        range(2000, 2100, 5)
    )


@pytest.mark.parametrize(
    ("marks", "prior"),
    [
        ([], 0),
        ([(1, None), (None, 0), (2, 0)], 0),
        ([(3, 1), (3, 0), (3, 1), (4, 0)], 0.5),
    ],
)
def test_scores_fall_back_to_prior_without_features(spark, marks, prior):
    docs_df = table(spark, [(1, "a"), (2, "b"), (3, None), (4, "")])
    model = fit_from_labels(
        docs_df, spark.createDataFrame(marks, "doc_id long, toxic int")
    )
    assert values(score_toxicity(docs_df, model), "score") == pytest.approx(
        [prior] * 4, abs=1e-6
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, sample_dir)
    outcomes = values(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert outcomes.count((1, 1)) >= 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )

    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert values(rescored_df, "doc_id", "score") == values(
        scored_df, "doc_id", "score"
    )
