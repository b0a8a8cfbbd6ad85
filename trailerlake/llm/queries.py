"""Predefined queries that apply each operator to a whole corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trailerlake.llm.bpe import tokenizer_path
from trailerlake.llm.decontamination import find_leaks
from trailerlake.llm.exact_dedup import exact_duplicate_groups
from trailerlake.llm.language import fit_profiles, identify_languages
from trailerlake.llm.packing import pack_sequences, explode_sequence_pieces
from trailerlake.llm.pii import find_personal_data, fit_tagger
from trailerlake.llm.pii_examples import generate_synthetic_examples
from trailerlake.llm.pii_patterns import PATTERN_KINDS
from trailerlake.llm.sharding import assign_shards
from trailerlake.llm.simhash import near_duplicate_groups
from trailerlake.llm.tables import held_out, read_table
from trailerlake.llm.token_counts import count_tokens
from trailerlake.llm.toxicity import fit_from_labels, score_toxicity

SHARDS = 40
RECORD_HEADER_BYTES = 16
CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
WITH lowered AS (
    SELECT doc_id,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY content)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and locate the closest matching item."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest_match = get("leaks", 0)
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
        closest_match["start"].alias("match_start"),
        closest_match["end"].alias("match_end"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, reporting each size and checksum."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    return assign_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_from_labels(docs.filter(~held_out()), labels.filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    docs = _read_documents(spark, data_dir)
    return find_personal_data(
        docs, fit_tagger(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with profiles fitted without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return exact_duplicate_groups(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    sequences = pack_sequences(
        _read_documents(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    return explode_sequence_pieces(sequences).drop("token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
