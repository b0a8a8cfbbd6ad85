"""Tests for hyperdimensional language profiles against a reference that binds n-grams one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import avg, expr

from tests.comparison import values
from tests.llm.corpus import SYLLABLES, collect_sorted, edge_case_docs, prose, table
from trailerlake.llm import language, queries
from trailerlake.llm.language import (
    TextEncoder,
    VectorSpaceConfig,
    fit_profiles,
    identify_languages,
)


def make_labelled_docs(spark, *languages: str):
    rows = [(prose(seed, 80, lang), lang) for lang in languages for seed in range(10)]
    rows += [(None, "north"), ("123", "digits"), (prose(1, 80, "east"), None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_text_vector_is_sum_of_bound_trigrams(monkeypatch):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 7)
    monkeypatch.setattr(language, "_NGRAMS_AT_ONCE", 3)
    encoder = TextEncoder(VectorSpaceConfig(dimensions=64))

    def char_vector(character: str, position: int) -> np.ndarray:
        bits = np.unpackbits(encoder.letter_bits(ord(character))).astype(int)
        return np.roll(1 - 2 * bits, 8 * position)

    def reference(text: str) -> list[int]:
        trigrams = zip(text, text[1:], text[2:])
        vectors = (
            char_vector(a, 0) * char_vector(b, 1) * char_vector(c, 2)
            for a, b, c in trigrams
        )
        return sum(vectors, np.zeros(64, int)).tolist()

    bundled = encoder.bundle(["Abba, 7 ÉTÉS abba!", "", "x"], np.arange(3))
    assert bundled.tolist() == [
        reference(" abba étés abba "),
        reference(" "),
        reference(" x "),
    ]


def test_identifies_unseen_texts_regardless_of_training_partitioning(spark):
    profiles = fit_profiles(make_labelled_docs(spark, *SYLLABLES))
    assert profiles.languages == ["east", "north", "south"]
    repartitioned_profiles = fit_profiles(
        make_labelled_docs(spark, *SYLLABLES).repartition(5)
    )
    assert np.array_equal(profiles.prototypes, repartitioned_profiles.prototypes)

    langs = list(SYLLABLES) * 10
    docs_df = table(
        spark, [(n, prose(100 + n, 6, lang)) for n, lang in enumerate(langs)]
    )
    assert values(identify_languages(docs_df, profiles), "doc_id", "lang_pred") == [
        *enumerate(langs)
    ]


def test_identify_languages_handles_edge_case_docs(spark):
    result_df = identify_languages(
        table(spark, edge_case_docs()), fit_profiles(make_labelled_docs(spark, "north"))
    )
    rows = result_df.select("text", "lang_pred", "score").collect()
    assert len(rows) == len(edge_case_docs())
    for text, predicted, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert predicted == ("north" if has_letter else "und")
        assert 0 <= score <= has_letter


def test_ties_are_broken_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert values(identify_languages(tied_df, fit_profiles(tied_df)), "lang_pred") == [
        "a",
        "a",
    ]


def test_unknown_languages_and_texts_without_letters_are_rejected(spark):
    docs_df = table(
        spark, list(enumerate([prose(50), prose(50, 60, "east"), "42", None, "Hm."]))
    )
    filtered_df = language.filter_identified_languages(
        docs_df, fit_profiles(make_labelled_docs(spark, "north", "south"))
    )
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        0,
        4,
    ]

    untrained = fit_profiles(make_labelled_docs(spark).limit(0))
    assert values(
        language.filter_identified_languages(docs_df, untrained), "doc_id"
    ) == [0, 1, 4]
    assert set(
        collect_sorted(identify_languages(docs_df, untrained), "lang_pred", "score")
    ) == {("und", 0)}


def test_empty_input_returns_no_predictions(spark):
    assert identify_languages(
        table(spark, []), fit_profiles(make_labelled_docs(spark, "north"))
    ).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.select(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.99
