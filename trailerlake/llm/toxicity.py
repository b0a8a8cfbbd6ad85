"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Based on Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Unlabelled data contains a known fraction of toxic texts, the class prior, so the
negative-class risk is the loss on unlabelled texts minus the prior times the loss on toxic texts.
A negative estimate indicates overfitting, in which case training takes a gradient ascent step.

The model is linear in the words and word prefixes that are overrepresented in toxic texts. These
features are stored as `cues` in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    map_entries,
    sqrt,
    xxhash64,
)

from trailerlake.execution import snapshot
from trailerlake.llm.batches import (
    SLICE_BYTES,
    TextFunction,
    limit_arrow_batch_size,
    map_text_batches,
    text_slices,
    sanitize_text,
)
from trailerlake.llm.characters import SPACE, SubstringHashes, TextNormalizer, runs
from trailerlake.llm.optimizer import Adam
from trailerlake.llm.tables import sample_training_texts

STEM_LENGTHS = (5, 7)
# A feature reaches half its maximum value at one occurrence per this many words. Word counts are
# padded by EXTRA_WORDS to smooth very short texts.
HALF_VALUE_WORDS = 300
EXTRA_WORDS = 50
# Maximum occurrences of a feature counted per text during feature selection.
MAX_VOTES = 8


class TrainingConfig(NamedTuple):
    """Sample size limits, feature selection thresholds and optimizer settings.

    The sparse training matrix has at most `max_toxic + max_unlabelled` rows and `max_cues` columns.
    A feature must be overrepresented by at least `min_significance` standard errors and have an
    estimated precision (fraction of occurrences in toxic texts) of at least `min_precision`.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 15_000
    max_cues: int = 2048
    min_significance: float = 2.5
    min_precision: float = 0.25
    steps: int = 300
    rate: float = 0.1


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], num_rows)


class ToxicityModel(NamedTuple):
    """Linear model consisting of feature hashes, their weights and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on `docs` (`doc_id`, `text`), given `labels` (`doc_id`, `toxic`) for a random subset.

    A document is positive if any of its labels is 1; null labels are ignored. Labels of 0 are only
    used to estimate the prior, and their documents are treated as unlabelled. As in training,
    duplicates count once in the prior, so a heavily duplicated text cannot bias it.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("toxic")).dropna()
    )
    positives, negatives = (
        doc_labels.where(condition).orderBy(xxhash64("doc_id")).limit(config.max_toxic)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_labels = broadcast(positives.union(negatives))
    texts = snapshot(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))

    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    distinct_ratio = count_distinct(xxhash64("text")) / F.count("*")
    distinct_ratios = dict(texts.groupBy("toxic").agg(distinct_ratio).collect())
    num_toxic, num_nontoxic = (
        class_counts.get(label, 0) * distinct_ratios.get(label, 0)
        for label in (True, False)
    )
    prior = num_toxic / (num_toxic + num_nontoxic) if num_toxic else 0.0
    return fit_toxicity(texts.where("toxic"), docs, prior, config)


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on bounded samples of each input's `text`; `prior` is the toxic fraction of `unlabelled`.

    Duplicates count once. If either input is empty or no feature is selected, the model predicts
    the prior for every text.
    """
    sample = snapshot(
        sample_training_texts(limit_arrow_batch_size(toxic), config.max_toxic)
        .withColumn("toxic", lit(True))
        .union(
            sample_training_texts(unlabelled, config.max_unlabelled).withColumn(
                "_", lit(False)
            )
        )
    )
    vocabulary = _select_features(sample, prior, config)
    if not len(vocabulary):
        clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
        return ToxicityModel(
            vocabulary, np.zeros(0), float(np.log(clipped_prior / (1 - clipped_prior)))
        )

    def make_vectorizer() -> TextFunction:
        extractor = FeatureExtractor()

        def vectorize(texts: pa.Array) -> pa.Array:
            row, column, value = extractor.values(texts, vocabulary)
            offsets = np.searchsorted(row, range(len(texts) + 1))
            return pa.MapArray.from_arrays(
                offsets, column.astype(np.int32), np.float32(value)
            )

        return vectorize

    features = map_text_batches(col("text"), make_vectorizer, "map<int, float>")
    features_df = sample.select("toxic", xxhash64("text"), map_entries(features))
    sorted_df = features_df.toDF("toxic", "hash", "entries").orderBy(
        desc("toxic"), "hash"
    )
    table = sorted_df.limit(config.max_toxic + config.max_unlabelled).toArrow()
    entries = table["entries"].combine_chunks()
    coo_arrays = (entries.value_parent_indices(), *entries.flatten().flatten())
    matrix = SparseMatrix(*(array.to_numpy() for array in coo_arrays))
    return ToxicityModel(
        vocabulary, *minimize_risk(matrix, table["toxic"].to_numpy(), prior, config)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1. Null and empty texts are scored as having no features."""

    def make_scorer() -> TextFunction:
        extractor = FeatureExtractor()

        def score(texts: pa.Array) -> pa.Array:
            weighted_sums = extractor.values(texts, model.cues).times(
                model.weights, len(texts)
            )
            return pa.array(_sigmoid(weighted_sums + model.bias))

        return score

    scores = map_text_batches(sanitize_text(text_col), make_scorer, "double")
    return limit_arrow_batch_size(docs).withColumn("score", scores)


def minimize_risk(
    matrix: SparseMatrix,
    is_positive: np.ndarray,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under the sigmoid loss.

    Rows where `is_positive` is false are unlabelled. A row's loss is its score for the negative
    class and 1 minus its score for the positive class. Weights are clipped at 0, so a feature never
    lowers a score. There is no weight decay, because a feature only seen alongside others would
    then carry no signal on its own.
    """
    parameters = np.append(np.full(matrix.column.max() + 1, 4.0), -2.0)
    weights = parameters[:-1]
    optimizer = Adam(parameters, config.rate)
    pos_risk_coef = prior * is_positive / is_positive.sum()
    neg_risk_coef = ~is_positive / (~is_positive).sum() - pos_risk_coef

    for _ in range(config.steps):
        scores = _sigmoid(matrix.times(weights, len(is_positive)) + parameters[-1])
        is_overfitting = neg_risk_coef @ scores < 0
        logit_grads = (
            scores
            * (1 - scores)
            * (-neg_risk_coef if is_overfitting else neg_risk_coef - pos_risk_coef)
        )
        weight_grads = np.bincount(
            matrix.column, matrix.value * logit_grads[matrix.row]
        )
        optimizer.descend(np.append(weight_grads, logit_grads.sum()))
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


class FeatureExtractor:
    """Extracts hashed word and word-prefix features from texts."""

    def __init__(self) -> None:
        self._fold = TextNormalizer()

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and feature hash of each occurrence, and each text's word count."""
        codes, offsets, _ = self._fold(texts.to_pylist())
        starts, ends = runs(codes != SPACE)
        word_counts = np.diff(np.searchsorted(starts, offsets))
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        hasher = SubstringHashes(codes)
        features = [(text_indices, hasher(starts, ends + 1))]
        for stem_length in STEM_LENGTHS:
            word_indices = np.flatnonzero(ends - starts >= stem_length)
            stem_starts = starts[word_indices]
            features.append(
                (
                    text_indices[word_indices],
                    hasher(stem_starts, stem_starts + stem_length),
                )
            )
        text_indices, feature_hashes = (
            np.concatenate(arrays) for arrays in zip(*features)
        )
        return text_indices, feature_hashes.view(np.int64), word_counts

    def values(self, texts: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
        """Return a document-term matrix of saturated term frequencies between 0 and 1."""
        text_indices, feature_hashes, word_counts = self.occurrences(texts)
        column = pd.Index(vocabulary).get_indexer(feature_hashes)
        row, column, count = _build_count_matrix(
            text_indices[column >= 0], column[column >= 0]
        )
        half_saturation = (word_counts[row] + EXTRA_WORDS) / HALF_VALUE_WORDS
        return SparseMatrix(row, column, count / (count + half_saturation))


def _build_count_matrix(row: np.ndarray, column: np.ndarray) -> SparseMatrix:
    packed_indices, counts = np.unique(row << 32 | column, return_counts=True)
    return SparseMatrix(*np.divmod(packed_indices, 2**32), counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = FeatureExtractor()
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for text_slice in text_slices(batch["text"], 4 * SLICE_BYTES):
            text_indices, feature_hashes, _ = extractor.occurrences(
                batch["text"][text_slice]
            )
            feature_indices, unique_hashes = pd.factorize(feature_hashes)
            row, column, count = _build_count_matrix(text_indices, feature_indices)
            capped_counts, toxic_mask = (
                np.minimum(count, MAX_VOTES),
                is_toxic[text_slice][row],
            )
            sums = [
                np.bincount(column, capped_counts * mask).astype(np.int32)
                for mask in (toxic_mask, ~toxic_mask)
            ]
            yield pa.record_batch(
                [unique_hashes, *sums], ["cue", "toxic", "unlabelled"]
            )


def _select_features(
    sample: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic versus unlabelled texts."""
    num_toxic, num_unlabelled = sample.select(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not num_toxic or not num_unlabelled:
        return np.empty(0, np.int64)
    # The square root stabilises a rate's variance, so rare and common features share one error.
    std_error = (1 / num_toxic + 1 / num_unlabelled) ** 0.5 / 2
    selected = (
        sample.mapInArrow(_count_votes, "cue long, toxic int, unlabelled int")
        .groupBy("cue")
        .agg(F.sum("toxic") / num_toxic, F.sum("unlabelled") / num_unlabelled)
        .toDF("cue", "toxic_rate", "usual_rate")
        .withColumn(
            "significance", (sqrt("toxic_rate") - sqrt("usual_rate")) / std_error
        )
        .where(col("significance") >= config.min_significance)
        .where(prior * col("toxic_rate") >= config.min_precision * col("usual_rate"))
        .orderBy(desc("significance"), "cue")
        .limit(config.max_cues)
    )
    return np.array([row.cue for row in selected.collect()], np.int64)
