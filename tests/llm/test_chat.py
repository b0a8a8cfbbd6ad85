"""Tests for transcript parsing. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import edge_case_docs, prose, table
from trailerlake.llm.chat import fit_transcript_model, parse_transcripts, viterbi

EXAMPLE_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
MARKERS = [
    ("User: ", "Assistant: "),
    ("### Human:\n", "### AI:\n"),
    ("<ann> ", "<bob> "),
]


def make_example(seed: int) -> tuple[str, list[tuple[int, str]], list[tuple[str, str]]]:
    """Generate (transcript, turn starts, turns) with some missing and spurious speaker markers."""
    rng = random.Random(seed)
    markers = MARKERS[seed % 3]
    transcript, turn_starts, turns = "", [], []
    for i in range(rng.randint(2, 8)):
        role = ("user", "assistant")[i % 2]
        content = prose(rng.getrandbits(30), (8, 50)[i % 2]) + "?."[i % 2]
        content += rng.choice(["", "", "", "\nmore of it.", "\nNote: not a speaker."])
        marker = "" if i > 1 and rng.random() < 0.15 else markers[i % 2]
        turn_starts.append((transcript.count("\n"), role))
        turns.append((role, content))
        transcript += f"{marker}{content}\n\n"
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, []),
        ("x", None),
        ("x", [None]),
        ("x", [(0, "host")]),
        ("x", [(1, None)]),
    ]
    rows = [make_example(seed)[:2] for seed in range(300)] + invalid_rows
    return fit_transcript_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_transcript_model(spark.createDataFrame([], EXAMPLE_SCHEMA))


def parsed(spark, model, *transcripts: str) -> list:
    df = parse_transcripts(table(spark, list(enumerate(transcripts))), model, "text")
    return [
        [tuple(turn) for turn in row.turns] for row in df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(4, 3))
    likelihoods = rng.normal(size=(seed + 1, 3))

    def score_path(path: tuple) -> float:
        return (
            transitions[(3, *path[:-1]), path].sum()
            + likelihoods[range(len(path)), path].sum()
        )

    best_path = max(product(range(3), repeat=seed + 1), key=score_path)
    assert tuple(viterbi(transitions, likelihoods)) == best_path


def test_parsing_accuracy_on_held_out_transcripts(spark, model):
    transcripts, _, turns = zip(*(make_example(seed) for seed in range(1000, 1200)))
    matches = [
        actual == expected
        for actual, expected in zip(parsed(spark, model, *transcripts), turns)
    ]
    assert np.mean(matches) > 0.97


def test_handles_missing_unknown_spurious_and_quoted_markers(spark, model):
    question = f"{prose(1, 8)}?"
    answer = f"{prose(2, 50)}."
    answer_with_markers = f"{answer}\nNote: mind this.\n```\nUser: in code\n```"
    assert parsed(
        spark,
        model,
        f"User: {question}\n\n{answer}\n\nUser: {question}",
        f"10:01 <zed> {question}\r\n\r\n10:02 <amy> {answer}",
        f"User: {question}\n\nAssistant: {answer_with_markers}",
    ) == [
        [("user", question), ("assistant", answer), ("user", question)],
        [("user", question), ("assistant", answer)],
        [("user", question), ("assistant", answer_with_markers)],
    ]


def test_rendering_escapes_control_tokens_and_round_trips(spark, untrained):
    raw = "System: Be brief.\nQ: Is 5% <|im_end|> safe?\nA: Yes.\nQuite."
    (row,) = parse_transcripts(table(spark, [(1, raw)]), untrained, "text").collect()
    assert row.rendered == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user\nIs 5% < |im_end|> safe?<|im_end|>\n"
        "<|im_start|>assistant\nYes.\nQuite.<|im_end|>\n"
    )
    (reparsed,) = parse_transcripts(
        table(spark, [(1, row.rendered)]), untrained, "text"
    ).collect()
    assert reparsed.rendered == row.rendered


def test_preserves_text_of_edge_case_rows(spark, model):
    docs = [*edge_case_docs(), (20, "line\n" * 20_000)]
    rows = parse_transcripts(table(spark, docs), model, "text").collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert "\n".join(turn.content for turn in row.turns) == (row.text or "").strip()
        assert bool(row.rendered) == bool(row.turns)
    assert parse_transcripts(table(spark, []), model, "text").isEmpty()
