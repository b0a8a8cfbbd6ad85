"""Tests that paginated and full transcripts give the same results. All chat turns are synthetic."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.test_chat import EXAMPLE_SCHEMA, make_example, parsed
from trailerlake.llm.chat import fit_transcript_model
from trailerlake.llm.chat_pages import fit_on_pages, parse_pages

PAGE_SCHEMA = f"chat long, page int, {EXAMPLE_SCHEMA}"


def make_pages(seed: int, turns_per_page: int) -> list[tuple]:
    transcript, turn_starts, _ = make_example(seed)
    lines = transcript.split("\n")
    boundaries = [*(line for line, _ in turn_starts[::turns_per_page]), len(lines)]
    return [
        (
            seed,
            a,
            "\n".join(lines[a:b]),
            [(n - a, role) for n, role in turn_starts if a <= n < b],
        )
        for a, b in pairwise(boundaries)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_example(seed)[:2] for seed in range(300)]
    return fit_transcript_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


def test_fit_on_pages_matches_fit_on_full_transcripts(spark, model):
    pages = [page for seed in range(300) for page in make_pages(seed, 3)]
    page_model = fit_on_pages(spark.createDataFrame(pages, PAGE_SCHEMA), col("chat"))
    assert all(
        np.array_equal(actual, expected) for actual, expected in zip(page_model, model)
    )


def test_speakers_and_states_persist_across_page_boundaries(spark, model):
    seeds = range(1000, 1100)
    expected = dict(
        zip(seeds, parsed(spark, model, *(make_example(seed)[0] for seed in seeds)))
    )
    pages = [page for seed in seeds for page in make_pages(seed, 1 + seed % 4)]
    edge_cases = [
        (1000, 99, None, []),
        (1000, -1, " \n", []),
        (None, 0, "User: hi?", []),
    ]
    rows = parse_pages(
        spark.createDataFrame(edge_cases + pages[::-1], PAGE_SCHEMA), model, col("chat")
    )
    rows = sorted(rows.collect(), key=lambda row: row.page)

    assert len(rows) == len(edge_cases + pages)
    for chat_id, turns in (expected | {None: [("user", "hi?")]}).items():
        assert [
            tuple(turn) for row in rows if row.chat == chat_id for turn in row.turns
        ] == turns
