"""Corpus table loading, the training/held-out split, and bounded sampling of training texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64

from trailerlake.llm.batches import sanitize_text
from trailerlake.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from a corpus directory."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Return a predicate for the 20% of ids held out from training. It is null for a null id."""
    return crc32(col(key).cast("string")) % 5 == 0


def sample_training_texts(
    docs: DataFrame, max_texts: int, text: str = "text"
) -> DataFrame:
    """Sample about `max_texts` distinct texts by hash, returned as the column `text`.

    Duplicates shrink the sample and don't raise a text's selection probability. The sample doesn't
    depend on row order or partitioning. Texts are read once, and only sampled ones are shuffled.
    """
    max_hash = min(2**64 * max_texts // max(docs.count(), 1), 2**64 - 1) - 2**63
    texts = docs.select(sanitize_text(text).alias("text"))
    return texts.filter(xxhash64("text") <= max_hash).distinct()
