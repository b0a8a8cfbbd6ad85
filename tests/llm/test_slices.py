"""Tests that texts processed in the same batch do not affect each other's results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, table
from trailerlake.llm.batches import bounded_slices
from trailerlake.llm.decontamination import ItemMatcher
from trailerlake.llm.language import TextEncoder, VectorSpaceConfig
from trailerlake.llm.pii import PiiTagger, fit_tagger
from trailerlake.llm.pii_examples import generate_synthetic_examples
from trailerlake.llm.toxicity import FeatureExtractor

# Synthetic fragments that would produce different results if adjacent texts were concatenated.
FRAGMENTS = [
    "Dr.",
    "Ada",
    "call",
    "555-0134",
    "a@b.c",
    "one two",
    "three",
    "İ",
    " ",
    " ",
    "\n",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def kernels(spark) -> list:
    matcher = ItemMatcher([(1, "one two three")], 0.2)
    encoder = TextEncoder(VectorSpaceConfig(dimensions=64))
    extractor = FeatureExtractor()
    features = np.unique(extractor.occurrences(pa.array(["ada three"]))[1])
    return [
        PiiTagger(
            fit_tagger(
                generate_synthetic_examples(
                    table(spark, [(n, prose(n)) for n in range(200)])
                )
            )
        ),
        lambda texts: matcher(pa.array(texts)).to_pylist(),
        lambda texts: encoder.bundle(texts, np.arange(len(texts))).tolist(),
        lambda texts: extractor.values(pa.array(texts), features)
        .times(features % 7, len(texts))
        .tolist(),
    ]


@settings(deadline=None, max_examples=200)
@example(texts=["", " ", ""])
@example(texts=["Dr.", "Ada one two", "three"])
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_batched_results_match_single_text_results(kernels, texts):
    for kernel in kernels:
        assert kernel(texts) == [kernel([text])[0] for text in texts]


@given(st.lists(st.integers(0, 30)))
def test_bounded_slices_cover_input_and_respect_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in bounded_slices(np.array(sizes), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(len(batch) == 1 or sum(batch) <= 20 for batch in batches)
