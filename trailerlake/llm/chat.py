"""Parse raw chat transcripts into canonical turns with a hidden Markov model (HMM).

Each line has a hidden state: it either opens or continues a turn of some role. The observations
are the line's candidate speaker marker, if any, and a few layout features. Viterbi decoding
recovers turns whose marker is missing or unknown, and avoids splitting a turn at lines that only
look like markers.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    regexp_replace,
    transform,
)

from trailerlake.llm.batches import (
    limit_arrow_batch_size,
    map_text_batches,
    sanitize_text,
)

ROLES = ("system", "user", "assistant", "tool")

# Common speaker names, grouped by role. The model learns how reliable each group is.
SPEAKER_ALIASES = (
    ("system", "sys", "instructions", "context", "système", "sistema"),
    (
        "user",
        "human",
        "customer",
        "q",
        "question",
        "you",
        "benutzer",
        "utilisateur",
        "usuario",
    ),
    (
        "assistant",
        "ai",
        "bot",
        "agent",
        "a",
        "answer",
        "model",
        "assistent",
        "asistente",
    ),
    ("tool", "function", "observation"),
)

_NAME_PATTERN = r"([^\W\d_]\w{0,23}(?: \w{1,24})?)"
_MARKER_FORMS = (
    rf"<\|im_start\|>{_NAME_PATTERN}$",
    rf"<\|{_NAME_PATTERN}\|>",
    rf"<{_NAME_PATTERN}>",
    rf"\[{_NAME_PATTERN}\]:?",
    rf"#{{2,4}} {_NAME_PATTERN}(?::|$)",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"{_NAME_PATTERN}:(?= |$)",
)
_TIMESTAMP_PATTERN = r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
_MARKER_PATTERN = re.compile(rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_FORMS)}) ?")
_GROUP_BY_SPEAKER = {
    name: group for group, names in enumerate(SPEAKER_ALIASES, 1) for name in names
}

# The speaker feature is 0 for no marker, the alias group for a known name, and otherwise this
# value. If no name is known, speakers are encoded by speaker count and order of first appearance.
_SPURIOUS_SPEAKER = len(SPEAKER_ALIASES) + 1
_UNKNOWN_SPEAKERS = 3
_SPEAKER_VALUES = _SPURIOUS_SPEAKER + 1 + _UNKNOWN_SPEAKERS**2
_LENGTH_VALUES = 12
# Cardinality of each feature, in the order used by `extract_line_features`.
_FEATURE_SIZES = (3 * _SPEAKER_VALUES, 2 * _LENGTH_VALUES, 6, 3)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES])
NUM_STATES = 2 * len(ROLES)
TURNS_SCHEMA = "array<struct<role: string, content: string>>"
# The previous line is encoded as 0 for text, 1 for blank, or this at the start of a transcript.
NO_LINE = 2


class TranscriptModel(NamedTuple):
    """HMM log probabilities. State 2r opens a turn of role r, and state 2r + 1 continues it.

    The last row of `transitions` is the initial state distribution.
    """

    transitions: np.ndarray
    emissions: np.ndarray


class TranscriptLayout(NamedTuple):
    """The dominant marker format, the speaker encoding, and whether blank lines separate turns."""

    usual_form: int | None
    speakers: dict[str, int]
    spaced_out: bool


class PageContext(NamedTuple):
    """Transcript-level state needed to process a page. Defaults to a single-page transcript."""

    layout: TranscriptLayout | None = None
    fenced: bool = False
    previous: int = NO_LINE
    state_before: int = NUM_STATES
    last_state: int | None = None

    def to_json(self) -> str:
        return json.dumps(self)

    @classmethod
    def from_json(cls, text: str) -> PageContext:
        layout, *rest = json.loads(text)
        return cls(layout and TranscriptLayout(*layout), *rest)


def fit_transcript_model(
    examples_df: DataFrame, smoothing: float = 0.1, context_col: str | None = None
) -> TranscriptModel:
    """Fit the HMM on rows with a `transcript` and its `openings` (zero-based `line`, `role`).

    Rows with a null, an unknown role or no opening on line 0 are skipped. Each task emits one small
    table of partial counts. With no examples, the model relies on the known speaker aliases.
    For paginated examples, `context_col` names the column with each page's `PageContext` as JSON.
    """
    context = (col(context_col) if context_col else lit(PageContext().to_json())).alias(
        "context"
    )
    valid_df = (
        limit_arrow_batch_size(examples_df)
        .select("transcript", "openings", context)
        .dropna()
    )
    partial_counts_df = valid_df.mapInArrow(
        _count_events, "state long, event long, count long"
    )
    state, event, count = (
        partial_counts_df.groupBy("state", "event").sum("count").toArrow()
    )
    counts = _prior_counts()
    counts[state.to_numpy(), event.to_numpy()] += count.to_numpy()

    # A line can open a turn of any role, but can only continue the current turn.
    from_state, to_state = np.indices((NUM_STATES + 1, NUM_STATES))
    is_allowed = (to_state % 2 == 0) | (to_state // 2 == from_state // 2)
    transitions = _to_log_probabilities(
        (counts[:, :NUM_STATES] + smoothing) * is_allowed
    )

    # False markers are independent of role, so pool their counts. Smooth the other features toward
    # the pooled distribution, or every unusual line would be assigned to a rare role.
    false_marker_counts = counts[1::2, NUM_STATES : NUM_STATES + _FEATURE_SIZES[0]]
    false_marker_counts[:] = false_marker_counts.sum(axis=0)
    emissions = []
    for freqs in np.split(counts[:-1, NUM_STATES:], _FEATURE_OFFSETS[1:-1], axis=1):
        pooled = (
            np.tile(freqs.reshape(len(ROLES), 2, -1).sum(axis=0), (len(ROLES), 1))
            + smoothing
        )
        prior = (pooled + smoothing * freqs.sum(axis=1)[:, None]) / pooled.sum(axis=1)[
            :, None
        ]
        emissions.append(_to_log_probabilities(freqs + prior))
    return TranscriptModel(transitions, np.hstack(emissions))


def parse_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel, text_col: str = "transcript"
) -> DataFrame:
    """Add `turns`, an array of (`role`, `content`), and `rendered`, the same turns in ChatML.

    Every line is assigned to one turn; only markers and the whitespace around a turn are removed.
    Null and blank transcripts have no turns. Ties are broken by the order of `ROLES`.
    Does not trigger a shuffle.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "content": pa.string()})
        decoded = [decode_turns(text.strip(), model) for text in texts.to_pylist()]
        return pa.array(decoded, pa.list_(turn_type))

    turns = map_text_batches(sanitize_text(text_col), lambda: parse_batch, TURNS_SCHEMA)
    parsed_df = limit_arrow_batch_size(transcripts_df).withColumn("turns", turns)
    return parsed_df.withColumn("rendered", render_chatml(col("turns")))


def render_chatml(turns: Column) -> Column:
    """Render turns as a ChatML string, escaping control tokens in the content with a space."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn["content"], r"<(?=\|im_(start|end)\|>)", "< ")
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def extract_line_features(
    lines: list[str], context: PageContext = PageContext()
) -> tuple[np.ndarray, list[int]]:
    """Return each line's features as emission column indices, and the end offset of its marker.

    The features are: the speaker, and whether the marker uses the dominant format or is inside a
    code fence; the length bucket; the previous line type; and the trailing punctuation.
    """
    scan = scan_lines(lines, context)
    dominant_form, speakers, blank_separated = context.layout or infer_layout(
        scan.tally()
    )

    rows = []
    for marker, body, in_fence, previous in zip(*scan):
        marker_kind = (
            2 if in_fence else int(bool(marker) and marker.lastindex != dominant_form)
        )
        rows.append(
            (
                3
                * (
                    speakers.get(_get_speaker_name(marker), _SPURIOUS_SPEAKER)
                    if marker
                    else 0
                )
                + marker_kind,
                2 * min(len(body).bit_length(), _LENGTH_VALUES - 1)
                + bool(marker and not in_fence),
                2 * previous + blank_separated,
                1 if body.endswith("?") else 2 * body.endswith((".", "!")),
            )
        )
    marker_ends = [marker.end() if marker else 0 for marker in scan.markers]
    return np.array(rows) + _FEATURE_OFFSETS[:-1], marker_ends


def viterbi(transitions: np.ndarray, likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state sequence, given log likelihoods of shape (steps, states)."""
    best_scores = transitions[-1] + likelihoods[0]
    backpointers = np.zeros(likelihoods.shape, np.uint8)
    for step in range(1, len(likelihoods)):
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers[step] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + likelihoods[step]
    path = [int(best_scores.argmax())]
    for prev_states in backpointers[:0:-1].tolist():
        path.append(prev_states[path[-1]])
    return path[::-1]


class MarkerOccurrence(NamedTuple):
    """A marker's format, speaker name, code fence flag and previous line type."""

    form: int
    name: str
    fenced: bool
    previous: int


class LineScan(NamedTuple):
    """Per-line scan results. `fenced` and `previous` have an extra entry for the following line."""

    markers: list[re.Match | None]
    bodies: list[str]
    fenced: list[bool]
    previous: list[int]

    def tally(self) -> Counter[MarkerOccurrence]:
        """Count marker occurrences, in order of first appearance."""
        return Counter(
            MarkerOccurrence(
                marker.lastindex, _get_speaker_name(marker), fenced, previous
            )
            for marker, _, fenced, previous in zip(*self)
            if marker
        )


def scan_lines(lines: list[str], context: PageContext = PageContext()) -> LineScan:
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    bodies = [
        line[marker.end() if marker else 0 :].strip()
        for line, marker in zip(lines, markers)
    ]
    fenced = accumulate(
        (body.startswith("```") for body in bodies), xor, initial=context.fenced
    )
    previous = [context.previous, *(int(not line.strip()) for line in lines)]
    return LineScan(markers, bodies, list(fenced), previous)


def infer_layout(counts: Counter[MarkerOccurrence]) -> TranscriptLayout:
    """Infer the layout from unfenced markers, using only known speakers if there are any."""
    markers = [marker for marker in counts if not marker.fenced]
    known = [marker for marker in markers if marker.name in _GROUP_BY_SPEAKER]
    form_counts = Counter()
    for marker in known or markers:
        form_counts[marker.form] += counts[marker]
    dominant_form = max(form_counts, key=form_counts.get, default=None)
    matching = [marker for marker in known or markers if marker.form == dominant_form]
    unspaced, spaced = (
        sum(counts[m] for m in matching if m.previous == n) for n in (0, 1)
    )

    names = dict.fromkeys(marker.name for marker in matching)
    max_rank = min(len(names), _UNKNOWN_SPEAKERS) - 1
    first_id = _SPURIOUS_SPEAKER + 1 + max_rank * _UNKNOWN_SPEAKERS
    ids = {name: first_id + min(rank, max_rank) for rank, name in enumerate(names)}
    return TranscriptLayout(
        dominant_form, _GROUP_BY_SPEAKER if known else ids, spaced > unspaced
    )


def split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def line_log_likelihoods(features: np.ndarray, model: TranscriptModel) -> np.ndarray:
    """Return log likelihoods of shape (lines, states), forcing the first line to open a turn."""
    likelihoods = model.emissions.T[features].sum(axis=1)
    likelihoods[0, 1::2] = -np.inf
    return likelihoods


def decode_turns(
    text: str, model: TranscriptModel, context: PageContext = PageContext()
) -> list[tuple[str, str]]:
    """Decode a transcript, or one of its pages, into (role, content) pairs."""
    if not text:
        return []
    lines = split_lines(text)
    features, marker_ends = extract_line_features(lines, context)
    likelihoods = line_log_likelihoods(features, model)
    if context.last_state is not None:
        likelihoods[-1, np.arange(NUM_STATES) != context.last_state] = -np.inf
    states = viterbi(
        model.transitions[[*range(NUM_STATES), context.state_before]], likelihoods
    )

    turns: list[tuple[str, list[str]]] = []
    for line, marker_end, state in zip(lines, marker_ends, states):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], [line[marker_end:]]))
        else:
            turns[-1][1].append(line)
    return [
        (role, "\n".join(body).strip().removesuffix("<|im_end|>"))
        for role, body in turns
    ]


def _get_speaker_name(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's transitions and emissions per state, using one `event` index for both."""
    counts = np.zeros_like(_prior_counts(), np.int64)
    for batch in batches:
        for example in batch.to_pylist():
            roles = {
                opening["line"]: opening["role"]
                for opening in example["openings"]
                if opening
            }
            if 0 not in roles or not set(roles.values()) <= set(ROLES):
                continue
            context = PageContext.from_json(example["context"])
            lines = split_lines(example["transcript"])
            states = [context.state_before]
            for idx in range(len(lines)):
                states.append(
                    2 * ROLES.index(roles[idx]) if idx in roles else states[-1] | 1
                )
            np.add.at(counts, (states[:-1], states[1:]), 1)
            np.add.at(
                counts,
                (
                    np.c_[states[1:]],
                    NUM_STATES + extract_line_features(lines, context)[0],
                ),
                1,
            )
    state, event = np.nonzero(counts)
    yield pa.record_batch(
        {"state": state, "event": event, "count": counts[state, event]}
    )


def _prior_counts() -> np.ndarray:
    """Return pseudocounts for each role: a known marker followed by unmarked or fenced lines."""
    counts = np.zeros((NUM_STATES + 1, NUM_STATES + _FEATURE_OFFSETS[-1]))
    for role in range(len(ROLES)):
        open_state = 2 * role
        continue_state = 2 * role + 1
        counts[[open_state, continue_state], continue_state] = 1
        counts[open_state, NUM_STATES + 3 * (role + 1)] = 10
        counts[continue_state, NUM_STATES] = 20
        counts[continue_state, NUM_STATES + 2 : NUM_STATES + _FEATURE_SIZES[0] : 3] = 1
    return counts


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))
