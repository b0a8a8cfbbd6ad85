"""PII detection and redaction using regexes and a skip-chain conditional random field (CRF).

Based on Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction" (2004). Regexes detect fixed-format PII. The CRF adds names, secrets and
other identifying numbers, and its skip edges propagate evidence from one mention to repeated and
similar mentions anywhere in the same document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from trailerlake.llm.batches import (
    TextFunction,
    limit_arrow_batch_size,
    map_text_batches,
    sanitize_text,
)
from trailerlake.llm.crf import Potentials, fit_potentials, label_probabilities
from trailerlake.llm.pii_graph import GraphBuilder, keep_predictive_contexts
from trailerlake.llm.pii_patterns import (
    PATTERN_KINDS,
    SPAN_TYPE,
    SPANS_SCHEMA,
    Span,
    find_pattern_spans,
)

LEARNED_KINDS = ("name", "secret", "number")
# Entities are much rarer in real text than in the training examples, so 0.5 is too low a threshold.
MIN_PROBABILITY = 0.8
MAX_EXAMPLES = 2_000
MAX_EXAMPLE_CHARS = 10_000


def fit_tagger(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> Potentials | None:
    """Fit the CRF on annotated `text` and `spans`, e.g. from `generate_synthetic_examples`.

    Trains on a hash-based sample of up to `max_examples` rows of at most `max_chars` characters.
    Returns None if the sample has no tokens; passing None as the model applies only the regexes.
    """
    valid_examples = (
        examples.select("text", "spans").dropna().filter(length("text") <= max_chars)
    )
    rows = (
        valid_examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    texts = [row.text for row in rows]
    graph, nodes = GraphBuilder()(texts, [find_pattern_spans(text) for text in texts])
    if not len(nodes.text):
        return None
    labels = nodes.covered_by([row.spans for row in rows], LEARNED_KINDS)
    graph = keep_predictive_contexts(graph, nodes, labels)
    return fit_potentials(graph, labels, len(LEARNED_KINDS) + 1)


def find_personal_data(
    docs: DataFrame, model: Potentials | None, text: str = "text"
) -> DataFrame:
    """Add a `spans` column of (`kind`, `start`, `end`) with code point offsets, sorted by start.

    Regex matches are always included and may overlap each other; ties on start follow the order of
    `PATTERN_KINDS`. CRF spans never overlap another span. Null and empty texts have no spans.
    Does not shuffle.
    """

    def make_batch_fn() -> TextFunction:
        tagger = PiiTagger(model)
        return lambda texts: pa.array(tagger(texts.to_pylist()), pa.list_(SPAN_TYPE))

    spans = map_text_batches(sanitize_text(text), make_batch_fn, SPANS_SCHEMA)
    return limit_arrow_batch_size(docs).withColumn("spans", spans)


def redact(docs: DataFrame, model: Potentials | None, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. "[EMAIL]". Preserves nulls."""

    def make_batch_fn() -> TextFunction:
        tagger = PiiTagger(model)

        def mask_batch(texts: pa.Array) -> pa.Array:
            raw_texts = texts.to_pylist()
            return pa.array(map(_mask_spans, raw_texts, tagger(raw_texts)), pa.string())

        return mask_batch

    masked = map_text_batches(sanitize_text(text), make_batch_fn, "string")
    return limit_arrow_batch_size(docs).withColumn(
        text, when(col(text).isNotNull(), masked)
    )


class PiiTagger:
    """Detects PII spans in a batch of texts."""

    def __init__(self, model: Potentials | None) -> None:
        self._model = model
        self._build = GraphBuilder()

    def __call__(self, texts: Sequence[str]) -> list[list[Span]]:
        spans = [find_pattern_spans(text) for text in texts]
        if self._model is None:
            return spans
        graph, nodes = self._build(texts, spans)
        probabilities = label_probabilities(graph, self._model)
        labels = probabilities.argmax(axis=0) * (
            probabilities.max(axis=0) >= MIN_PROBABILITY
        )
        labels[nodes.covered_by(spans, PATTERN_KINDS) > 0] = 0

        merge_indices = np.flatnonzero(nodes.joined & (labels[:-1] == labels[1:]))
        is_span_start = labels > 0
        is_span_end = labels > 0
        is_span_start[merge_indices + 1] = is_span_end[merge_indices] = False
        for first, last in zip(
            np.flatnonzero(is_span_start), np.flatnonzero(is_span_end)
        ):
            kind = LEARNED_KINDS[labels[first] - 1]
            span = Span(kind, int(nodes.start[first]), int(nodes.end[last]))
            spans[nodes.text[first]].append(span)
        return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
