"""Detection of rare duplicates in wide tables, without shuffling or sorting every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from trailerlake.execution import snapshot
from trailerlake.operators.ranking import deduplicate_by_key

# Maximum size of the duplicate-key bitmap in 64-bit words, regardless of input size.
BITMAP_WORDS = 2**20


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is definitely unique and not in `known`, and duplicate candidates.

    Only key hashes are shuffled, and duplicate hashes are broadcast as a bitmap. Collisions cause
    false-positive candidates, which cost time but don't affect correctness. Each output
    re-evaluates `df`, so it must be deterministic.
    """
    key_hash = xxhash64(*keys)
    hashes = df.select(key_hash.alias("hash"))
    if known is not None:
        hashes = hashes.union(known.to(df.select(*keys).schema).select(key_hash))
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    word_index = pmod(shiftright("hash", 6), lit(BITMAP_WORDS)).alias("_word")
    bitmap = duplicate_hashes.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS _bits")
    )

    join_condition = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)) == col("_word")
    joined = df.join(broadcast(snapshot(bitmap)), join_condition, "left")
    is_candidate = (
        bit_get(zeroifnull("_bits"), key_hash.bitwiseAND(63).cast("int")) == 1
    )
    return joined.filter(~is_candidate).select(df.columns), joined.filter(
        is_candidate
    ).select(df.columns)


def deduplicate_wide_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Like `deduplicate_by_key`, for rows so wide that rescanning is cheaper than a shuffle."""
    unique_rows, candidates = split_duplicate_candidates(df, keys)
    return unique_rows.unionByName(deduplicate_by_key(candidates, *keys))
