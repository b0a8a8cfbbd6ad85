"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the
`documents` and `benchmark` tables. The first four stages only filter rows and pass all columns
through unchanged, so extra columns have no effect. Every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trailerlake.execution import snapshot
from trailerlake.llm.bpe import tokenizer_path
from trailerlake.llm.decontamination import drop_contaminated
from trailerlake.llm.exact_dedup import drop_exact_duplicates
from trailerlake.llm.language import fit_profiles, filter_identified_languages
from trailerlake.llm.packing import pack_sequences, explode_sequence_pieces
from trailerlake.llm.queries import PACKING_TOKENIZER
from trailerlake.llm.simhash import drop_near_duplicates
from trailerlake.llm.tables import held_out, read_table
from trailerlake.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    Rows with a null `lang` or `doc_id` are excluded from training but still classified by text.
    """
    return filter_identified_languages(docs, fit_profiles(docs.filter(~held_out())))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash connected component. Null ids sort last."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece with its position and token ids.

    A null or empty text becomes a single end-of-document token. Long texts are split.
    """
    return explode_sequence_pieces(
        pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
