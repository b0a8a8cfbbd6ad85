"""Language identification with hyperdimensional vectors.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random vector of +1 and -1. An n-gram's vector is the product of its letters' vectors, each
rotated by its position. A text's vector is the sum over its n-grams, and a language's prototype is
the sum over its texts. Texts are classified by the prototype with the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, struct, when

from trailerlake.llm.batches import (
    TextFunction,
    limit_arrow_batch_size,
    map_text_batches,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from trailerlake.llm.characters import TextNormalizer

UNDETERMINED = "und"
# Cosine similarity of unrelated vectors has a standard deviation of about 0.022 in 2,048 dimensions.
MIN_SCORE = 0.08
MIN_JUDGED_CHARS = 40
MAX_LANGUAGES = 4096
_LETTERS_AT_ONCE = 2**20
_NGRAMS_AT_ONCE = 4096


class VectorSpaceConfig(NamedTuple):
    """Encoder settings: vector dimensions (a multiple of 8), n-gram length and random seed."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 42


class LanguageProfiles(NamedTuple):
    """Fitted languages in alphabetical order, each with an L2-normalized prototype vector."""

    space: VectorSpaceConfig
    languages: list[str]
    prototypes: np.ndarray


def fit_profiles(
    docs: DataFrame,
    config: VectorSpaceConfig = VectorSpaceConfig(),
    text: str = "text",
    label: str = "lang",
) -> LanguageProfiles:
    """Fit language profiles on all labelled rows that contain at least one letter.

    Each task emits an integer partial sum per language, so the result is independent of partitioning.
    """
    labels = docs.select(label).dropna().distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has more than {MAX_LANGUAGES} languages.")
    language_to_idx = {
        language: index for index, (language,) in enumerate(sorted(labels))
    }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(config)
        sums = np.zeros((len(language_to_idx), config.dimensions), np.int64)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                encoded_labels = batch["label"][chunk].dictionary_encode()
                language_idx = [
                    language_to_idx[language]
                    for language in encoded_labels.dictionary.to_pylist()
                ]
                texts = batch["text"][chunk].to_pylist()
                sums[language_idx] += encoder.bundle(
                    texts, encoded_labels.indices.to_numpy()
                )
        language, dimension = np.nonzero(sums)
        yield pa.record_batch(
            [language, dimension, sums[sums != 0]], ["language", "place", "sum"]
        )

    labelled_df = docs.select(
        _empty_if_no_letters(text).alias("text"), col(label).alias("label")
    ).dropna()
    partial_sums_df = limit_arrow_batch_size(labelled_df).mapInArrow(
        sum_partition, "language long, place long, sum long"
    )
    language, dimension, total = (
        partial_sums_df.groupBy("language", "place").sum("sum").toArrow()
    )
    sums = np.zeros((len(language_to_idx), config.dimensions))
    sums[language.to_numpy(), dimension.to_numpy()] = total.to_numpy()
    has_profile = sums.any(axis=1)
    languages = [name for name, index in language_to_idx.items() if has_profile[index]]
    return LanguageProfiles(config, languages, _l2_normalize(sums[has_profile]))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its cosine similarity clipped at 0 (`score`).

    Ties are broken alphabetically. The result is "und" with a score of 0 if the text is null or
    has no letters, or if the profiles are empty.
    """
    return with_struct_fields(
        docs, _predict_language(text, profiles), "lang_pred", "score"
    )


def filter_identified_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least `min_score` for a fitted language, unchanged.

    Texts without letters are always dropped. The score threshold is not applied if the text has
    fewer than `MIN_JUDGED_CHARS` characters or the profiles are empty.
    """
    if not profiles.languages:
        return docs.filter(_empty_if_no_letters(text) != "")
    prediction = _predict_language(text, profiles)
    passes_score_check = (prediction["score"] >= min_score) | (
        length(text) < MIN_JUDGED_CHARS
    )
    return limit_arrow_batch_size(docs).filter(
        (prediction["lang_pred"] != UNDETERMINED) & passes_score_check
    )


class TextEncoder:
    """Encodes texts as hypervectors. Letter vectors are bit-packed, so binding is an XOR."""

    def __init__(self, config: VectorSpaceConfig) -> None:
        self._space = config
        self._fold = TextNormalizer("LM")

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of `texts` by zero-based group id, returning one row per group."""
        ngram_size = self._space.ngram
        codes, bounds, _ = self._fold(texts)
        sums = np.zeros((group_ids.max() + 2, self._space.dimensions), np.int64)

        # N-grams that cross a text boundary go to an extra row that is discarded.
        row_idx = np.repeat(group_ids.astype(np.int32), np.diff(bounds))
        for offset in range(1, ngram_size):
            row_idx[np.maximum(bounds[1:] - offset, 0)] = len(sums) - 1

        for start in range(0, len(codes) - ngram_size + 1, _LETTERS_AT_ONCE):
            chunk = codes[start : start + _LETTERS_AT_ONCE + ngram_size - 1]
            ngrams = np.lib.stride_tricks.sliding_window_view(chunk, ngram_size)
            self._add(sums, ngrams, row_idx[start : start + len(ngrams)])
        return sums[:-1]

    def _add(self, sums: np.ndarray, ngrams: np.ndarray, row_idx: np.ndarray) -> None:
        """Bind each distinct n-gram once and add it to `sums`, weighted by its count in each row."""
        ngram_keys = np.zeros(len(ngrams), np.int64)
        for letters in ngrams.T:
            ngram_keys = ngram_keys * (2**21 + 1) + letters
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        unique_idx = np.empty(ngram_ids.max() + 1, np.int64)
        unique_idx[ngram_ids] = np.arange(len(ngram_ids))
        flat_idx = ngram_ids.astype(np.int64) * len(sums) + row_idx

        for start in range(0, len(unique_idx), _NGRAMS_AT_ONCE):
            sign_bits = self._bind(ngrams[unique_idx[start : start + _NGRAMS_AT_ONCE]])
            local_idx = flat_idx[
                (ngram_ids >= start) & (ngram_ids < start + len(sign_bits))
            ] - start * len(sums)
            counts = np.bincount(
                local_idx, minlength=len(sign_bits) * len(sums)
            ).reshape(-1, len(sums))
            negative_counts = counts.T.astype(np.float32) @ sign_bits.astype(np.float32)
            sums += counts.sum(axis=0)[:, None] - 2 * negative_counts.astype(np.int64)

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        letters, inverse = np.unique(ngrams, return_inverse=True)
        letter_vectors = np.stack(
            [self.letter_bits(code_point) for code_point in letters.tolist()]
        )
        ngram_vectors = np.zeros((len(ngrams), letter_vectors.shape[1]), np.uint8)
        for position, letter_idx in enumerate(inverse.reshape(ngrams.shape).T):
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_idx]
        return np.unpackbits(ngram_vectors, axis=1)

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a code point's random vector, packed 8 dimensions per byte. A set bit encodes -1."""
        hasher = hashlib.shake_128(f"{self._space.seed}:{code_point}".encode())
        return np.frombuffer(hasher.digest(self._space.dimensions // 8), np.uint8)


def _empty_if_no_letters(text: str) -> Column:
    return when(col(text).rlike(r"\p{L}"), sanitize_text(text)).otherwise("")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _predict_language(text: str, profiles: LanguageProfiles) -> Column:
    if not profiles.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    def create_predictor() -> TextFunction:
        encoder = TextEncoder(profiles.space)
        labels = pa.array([*profiles.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> pa.Array:
            vectors = encoder.bundle(texts.to_pylist(), np.arange(len(texts)))
            similarities = (_l2_normalize(vectors) @ profiles.prototypes.T).round(9)
            best_idx = np.where(
                vectors.any(axis=1), similarities.argmax(axis=1), len(labels) - 1
            )
            fields = [labels.take(best_idx), similarities.max(axis=1).clip(0, 1)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict

    return map_text_batches(
        _empty_if_no_letters(text), create_predictor, "lang_pred string, score double"
    )
