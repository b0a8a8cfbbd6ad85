"""Parse paginated transcripts without collecting a conversation's full text in one task.

Per-page marker counts are aggregated to infer each conversation's layout and speakers. Each page
is then scored for every combination of preceding state and final state. The max-plus product of
these score matrices gives the states of the conversation's Viterbi path at the page boundaries,
and each page is decoded independently between its two boundary states.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    ltrim,
    nullif,
    regexp_count,
    rtrim,
    sort_array,
    struct,
    transform,
    udf,
    when,
)

from trailerlake.execution import snapshot
from trailerlake.llm import chat
from trailerlake.llm.batches import sanitize_text
from trailerlake.llm.chat import (
    NO_LINE,
    NUM_STATES,
    PageContext,
    MarkerOccurrence,
    TranscriptModel,
)

_KEYS = ["conversation", "page"]
_OCCURRENCES_SCHEMA = "array<struct<form: int, name: string, fenced: boolean, previous: int, times: long>>"
_SUMMARY_SCHEMA = (
    f"struct<sightings: {_OCCURRENCES_SCHEMA}, fenced: boolean, previous: int>"
)
# Every character that `str.strip` removes.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def fit_on_pages(
    df: DataFrame, conversation: Column, page_col: str = "page", smoothing: float = 0.1
) -> TranscriptModel:
    """Run `fit_transcript_model` on pages (see `parse_pages`). Lines restart at 0 on each page."""
    single_df, multi_df = _split_single_and_multi_page(
        df, conversation, page_col, "transcript"
    )
    if multi_df is None:
        return chat.fit_transcript_model(single_df, smoothing)

    last_turn = array_max(
        transform("row.openings", lambda x: struct(x["line"], x["role"]))
    )
    last_turn = last_turn.cast("struct<line: long, role: string>")
    role_idx = (
        nullif(array_position(lit(list(chat.ROLES)), last_turn["role"]), lit(0)) - 1
    )
    is_continuation = last_turn["line"] < regexp_count("text", lit("\n"))
    contexts_df = _infer_page_contexts(
        multi_df, 2 * role_idx + is_continuation.cast("int")
    )
    joined_df = multi_df.join(contexts_df, _KEYS).select(
        "text", "row.openings", "context"
    )
    single_df = single_df.select(
        "transcript", "openings", lit(PageContext().to_json()).alias("context")
    )
    return chat.fit_transcript_model(single_df.union(joined_df), smoothing, "context")


def parse_pages(
    pages: DataFrame,
    model: TranscriptModel,
    conversation: Column,
    page_col: str = "page",
    text_col: str = "transcript",
) -> DataFrame:
    """Like `parse_transcripts`, but parse each page's turns in the context of its conversation.

    A conversation consists of its pages, ordered by `page_col` and joined by newlines. Each page
    starts a new turn, and duplicate page numbers raise an error. Rows with a null conversation or
    page are parsed independently. Multi-page conversations are written once to the shared folder.
    """
    single_df, multi_df = _split_single_and_multi_page(
        pages, conversation, page_col, text_col
    )
    parsed_df = chat.parse_transcripts(single_df, model, text_col)
    if multi_df is None:
        return parsed_df

    @udf(returnType="array<array<double>>", useArrow=False)
    def score_page(text, context):
        return _page_scores(text, model, PageContext.from_json(context)).tolist()

    @udf(returnType=chat.TURNS_SCHEMA, useArrow=False)
    def decode_page(text, context):
        return chat.decode_turns(text, model, PageContext.from_json(context))

    multi_df = _trim_conversations(multi_df)
    joined_df = multi_df.join(
        _infer_page_contexts(multi_df, lit(None).cast("int")), _KEYS
    )
    scored_df = joined_df.select(
        *_KEYS, "context", score_page("text", "context").alias("scores")
    )
    decoded_df = multi_df.join(
        _combine_by_conversation(scored_df, _resolve_boundary_states), _KEYS
    )
    decoded_df = decoded_df.select("row", decode_page("text", "context").alias("turns"))
    row = col("row").withField("turns", col("turns"))
    row = row.withField("rendered", chat.render_chatml(col("turns")))
    return parsed_df.unionByName(decoded_df.select(row.alias("row")).select("row.*"))


def _split_single_and_multi_page(
    pages: DataFrame, conversation: Column, page_col: str, text_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the standalone or blank rows, and the multi-page rows (None if there are none)."""
    keyed_df = pages.select(conversation, page_col, struct("*")).toDF(*_KEYS, "row")
    counts_df = keyed_df.select(*_KEYS).dropna().groupBy("conversation").count()
    multi_ids_df = snapshot(
        counts_df.filter(col("count") > 1).select(col("conversation").alias("long"))
    )
    if multi_ids_df.isEmpty():
        return pages, None

    join_condition = (col("conversation") == col("long")) & col("page").isNotNull()
    multi_df = snapshot(keyed_df.join(multi_ids_df, join_condition, "semi"))
    page_text = sanitize_text(f"row.{text_col}")
    is_blank = ltrim(page_text, lit(_WHITE_SPACE)) == ""
    single_df = keyed_df.join(multi_ids_df, join_condition, "anti").union(
        multi_df.filter(is_blank)
    )
    return single_df.select("row.*"), multi_df.filter(~is_blank).withColumn(
        "text", page_text
    )


def _trim_conversations(df: DataFrame) -> DataFrame:
    """Left-trim the first page and right-trim the last page of each conversation."""
    first_page = F.min("page").alias("first")
    last_page = F.max("page").alias("last")
    df = df.join(
        snapshot(df.groupBy("conversation").agg(first_page, last_page)), "conversation"
    )
    for boundary_col, trim in (("first", ltrim), ("last", rtrim)):
        trimmed = when(
            col("page") == col(boundary_col), trim("text", lit(_WHITE_SPACE))
        )
        df = df.withColumn("text", trimmed.otherwise(col("text")))
    return df


def _infer_page_contexts(df: DataFrame, last_state: Column) -> DataFrame:
    """Compute each page's `context`, using `last_state` where it is known."""

    @udf(returnType=_SUMMARY_SCHEMA, useArrow=False)
    def summarize(text):
        scan = chat.scan_lines(chat.split_lines(text))
        occurrences = [(*marker, count) for marker, count in scan.tally().items()]
        return occurrences, scan.fenced[-1], scan.previous[-1]

    summaries_df = df.select(
        *_KEYS, summarize("text").alias("summary"), last_state.alias("state")
    )
    return _combine_by_conversation(summaries_df, _propagate_layout)


def _combine_by_conversation(
    summaries_df: DataFrame, combine: Callable[[list[Row]], Iterator[PageContext]]
) -> DataFrame:
    """Apply `combine` to each conversation's sorted page summaries to get a `context` per page."""

    @udf(returnType="array<string>", useArrow=False)
    def build_contexts(pages):
        if len({row.page for row in pages}) < len(pages):
            raise ValueError("A conversation has two pages with the same number.")
        return [context.to_json() for context in combine(pages)]

    sorted_pages = sort_array(collect_list(struct(*summaries_df.columns[1:])))
    grouped_df = summaries_df.groupBy("conversation").agg(sorted_pages.alias("pages"))
    contexts_df = grouped_df.select(
        "conversation", "pages.page", build_contexts("pages").alias("context")
    )
    exploded_df = contexts_df.select(
        "conversation", inline(arrays_zip("page", "context"))
    )
    return snapshot(exploded_df.toDF(*_KEYS, "context"))


def _propagate_layout(pages: list[Row]) -> Iterator[PageContext]:
    marker_counts = Counter()
    contexts = [PageContext()]
    for _, summary, state in pages:
        ctx = contexts[-1]
        for form, name, fenced, previous, count in summary.sightings:
            prev_line = ctx.previous if previous == NO_LINE else previous
            marker_counts[
                MarkerOccurrence(form, name, fenced != ctx.fenced, prev_line)
            ] += count
        state_before = NUM_STATES if state is None else state
        contexts.append(
            PageContext(
                None, summary.fenced != ctx.fenced, summary.previous, state_before
            )
        )

    layout = chat.infer_layout(marker_counts)
    for page, ctx in zip(pages, contexts):
        names = (marker.name for marker in page.summary.sightings)
        speakers = {
            name: layout.speakers[name] for name in names if name in layout.speakers
        }
        yield ctx._replace(layout=layout._replace(speakers=speakers))


def _page_scores(text: str, model: TranscriptModel, context: PageContext) -> np.ndarray:
    """Return the best score per (preceding state, final state). The last row is the start state."""
    features, _ = chat.extract_line_features(chat.split_lines(text), context)
    likelihoods = chat.line_log_likelihoods(features, model)
    best_scores = model.transitions + likelihoods[0]
    for line_scores in likelihoods[1:]:
        best_scores = (best_scores[:, :, None] + model.transitions[:-1]).max(
            axis=1
        ) + line_scores
    return best_scores


def _resolve_boundary_states(pages: list[Row]) -> Iterator[PageContext]:
    best_scores = np.array(pages[0].scores[-1])
    backpointers = []
    for page in pages[1:]:
        path_scores = best_scores[:, None] + np.array(page.scores[:-1])
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0)
    end_states = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        end_states.append(int(prev_states[end_states[-1]]))
    end_states.reverse()
    for page, before, last in zip(pages, [NUM_STATES, *end_states], end_states):
        yield PageContext.from_json(page.context)._replace(
            state_before=before, last_state=last
        )
