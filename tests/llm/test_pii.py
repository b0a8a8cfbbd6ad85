"""Tests for PII patterns and the skip-chain CRF tagger. All personal data and secrets are fictitious."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import values
from tests.llm.corpus import collect_sorted, edge_case_docs, sort_rows, prose, table
from trailerlake.llm import queries
from trailerlake.llm.crf import Graph, Potentials, label_probabilities
from trailerlake.llm.pii import PiiTagger, find_personal_data, fit_tagger, redact
from trailerlake.llm.pii_examples import generate_synthetic_examples
from trailerlake.llm.pii_patterns import find_pattern_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = "a é @ a@b.c . - + ( ) _ 0 1.2 255. 256 0007 ٣ 4111 1111 4111111111111111 +4930".split()


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled_sum + sum(digits[::-2])) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_tagger(
        generate_synthetic_examples(
            table(spark, [(n, f"{prose(n)}.") for n in range(600)])
        )
    )


def extract_entities(model, *texts: str) -> list[list[tuple[str, str]]]:
    spans_per_doc = PiiTagger(model)(texts)
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


@settings(max_examples=1000)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, " "]), min_size=8, max_size=30).map("".join)
)
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_matching_scales_to_very_long_words_and_numbers():
    text = f"{'a' * 10**6} {'7' * 10**6} {'0' * 10**4}1.2.3.4 x@y.z"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip", "email"]


@pytest.mark.parametrize(
    ("closing", "error"), [([], 1e-5), ([(0, 3)], 0.02)], ids=["tree", "loop"]
)
def test_belief_propagation_matches_brute_force_marginals(closing, error):
    scores = np.random.default_rng(2).normal(size=(3, 5)).astype(np.float32)
    edges_by_type = [[(0, 1), (2, 3)], [(1, 2), *closing]]
    agreement = np.float32([0.9, 0.6])
    unnormalized = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        match_counts = [
            sum(labels[a] == labels[b] for a, b in edges) for edges in edges_by_type
        ]
        unnormalized[labels, range(4)] += np.exp(
            scores[labels, range(4)].sum() + agreement @ match_counts
        )
    graph = Graph(
        np.array([[1, 2, 3, 4]]), [np.array(edges).T for edges in edges_by_type]
    )
    marginals = label_probabilities(
        graph, Potentials(np.array([1, 2, 3, 4]), scores, agreement)
    )
    assert marginals == pytest.approx(
        unnormalized / unnormalized.sum(axis=0), abs=error
    )


def test_skip_edges_propagate_labels_only_within_a_document(model):
    filler = prose(5, 5000)
    text = f"Quill came. {filler} we met Dr. Ada Quill there {filler} and QUÍLL left Paris."
    names = ["Quill", "Ada Quill", "QUÍLL"]
    assert extract_entities(model, text, "Quill came.") == [
        [("name", name) for name in names],
        [],
    ]

    linear_chain_model = model._replace(agreement=model.agreement * [1, 1, 0, 0])
    assert all(
        name.startswith("Ada")
        for _, name in extract_entities(linear_chain_model, text)[0]
    )


@pytest.mark.parametrize(
    ("text", "kind", "mentions"),
    [
        ('set password = "letmein" there', "secret", ["letmein"]),
        ("hello, my name is ada quill.", "name", ["ada quill"]),
        ("hello, my name is سلمى.", "name", ["سلمى"]),
        ("we met Dr. 王芳, who left", "name", ["王芳"]),
        (
            f"we met Dr. Quill there {prose(5)} and quill left",
            "name",
            ["Quill", "quill"],
        ),
    ],
    ids=["secret", "name", "arabic", "chinese", "later mention"],
)
def test_detects_mentions_without_uppercase_or_digits(model, text, kind, mentions):
    assert extract_entities(model, text, "and quill left") == [
        [(kind, mention) for mention in mentions],
        [],
    ]


def test_detects_later_mention_of_card_last_four_digits(model):
    (entities,) = extract_entities(
        model, "paid by 4012888888881881 in 2024, the card ending in 1881 is new"
    )
    assert entities == [("card", "4012888888881881"), ("number", "1881")]


def test_repetition_does_not_cause_false_positives(model):
    assert extract_entities(model, "Quill " * 500, "Ada Quill. " * 500) == [[], []]


def test_held_out_precision_and_recall(spark, model):
    examples = generate_synthetic_examples(
        table(spark, [(n, prose(n)) for n in range(5000, 5100)])
    ).collect()
    predicted_spans = PiiTagger(model)([example.text for example in examples])

    def to_entity_set(spans_per_doc) -> set:
        return {
            (n, *span)
            for n, spans in enumerate(spans_per_doc)
            for span in spans
            if span.kind in ("name", "secret")
        }

    expected = to_entity_set(example.spans for example in examples)
    predicted = to_entity_set(predicted_spans)
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))


def test_redacts_pii_and_leaves_edge_case_docs_unchanged(spark, model):
    pii_text = (
        '😀 Mrs. Okoro (ok@mail.example, +1 202 555 0100) set password = "tr0ub4dor77"'
    )
    docs_df = table(spark, [*edge_case_docs(), (40, pii_text)])
    redacted = '😀 Mrs. [NAME] ([EMAIL], [PHONE]) set password = "[SECRET]"'
    assert collect_sorted(redact(docs_df, model), "doc_id", "text") == sort_rows(
        [*edge_case_docs(), (40, redacted)]
    )
    spans_df = find_personal_data(docs_df, model).selectExpr("doc_id", "inline(spans)")
    assert values(spans_df, "doc_id", "start", "end")[:2] == [(40, 7, 12), (40, 14, 29)]


def test_falls_back_to_patterns_without_training_examples(spark):
    assert fit_tagger(generate_synthetic_examples(table(spark, []))) is None
    assert find_personal_data(table(spark, []), None).isEmpty()
    assert values(redact(table(spark, [(1, "to 10.0.0.1@x.yz.")]), None), "text") == [
        "to [EMAIL]."
    ]


def test_pii_query_includes_all_pattern_matches_and_flags_no_clean_texts(
    spark, sample_dir
):
    texts = dict(
        values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        pattern_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in pattern_spans) for kind in PATTERNS
        )
        assert set(pattern_spans) <= set(row.spans.split(","))
        assert ("secret" in row.spans) == ('token = "' in text)
        assert re.search("[0-9@]", text) or not row.spans
