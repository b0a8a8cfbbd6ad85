"""Size-bounded bucketing in which any two fingerprints within a Hamming radius share a bucket.

If the bits are partitioned into more blocks than the radius, near-duplicate fingerprints match on
whole blocks (Manku, Jain and Das Sarma, 2007), and each block combination defines a bucket key.
Near duplicates of one text skew a few buckets. Oversized buckets are split recursively in the same
way on the bits that still vary within them, so no pair is missed and none needs an exhaustive search.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    explode,
    expr,
    getbit,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from trailerlake.execution import snapshot
from trailerlake.llm.groups import broadcast_if_small

_BITS = (np.int64(1) << np.arange(64)).tolist()


def find_candidate_buckets(
    fingerprints_df: DataFrame, radius: int, max_size: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of `fingerprint`, `bucket` and bucket size (`count`), and its row count.

    Fingerprints must be distinct. Each bucket has between 2 and max(`max_size`, 2^`radius`) rows.
    A larger bucket varies in more than `radius` bits, so each block of its split fixes at least
    one of them, which guarantees termination.
    """
    size_limit = max(max_size, 2**radius)
    masks = array(
        *(lit(mask) for mask in routing_masks(fingerprints_df.count(), radius))
    )
    bucketed_df = _assign_buckets(
        fingerprints_df.withColumns({"bucket": lit(0), "masks": masks})
    )
    bucket_size = col("count")
    within_limit = bucket_size <= size_limit

    level_dfs, total_rows = [], 0
    while True:
        sizes_df = snapshot(
            bucketed_df.groupBy("bucket").count().filter(bucket_size > 1)
        )
        level_rows, num_oversized = sizes_df.agg(
            F.sum(when(within_limit, bucket_size)), count_if(~within_limit)
        ).first()
        total_rows += level_rows or 0
        if not num_oversized:
            return (
                reduce(
                    DataFrame.union, level_dfs, bucketed_df.join(sizes_df, "bucket")
                ),
                total_rows,
            )

        # Separate oversized buckets before shuffling by bucket to avoid skew.
        oversized_df = broadcast_if_small(sizes_df.filter(~within_limit), num_oversized)
        level_dfs.append(
            bucketed_df.join(oversized_df, "bucket", "left_anti").join(
                sizes_df, "bucket"
            )
        )
        masks_df = snapshot(
            _splitting_masks(bucketed_df.join(oversized_df, "bucket"), radius)
        )
        bucketed_df = snapshot(
            _assign_buckets(
                bucketed_df.join(broadcast_if_small(masks_df, num_oversized), "bucket")
            )
        )


def routing_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within `radius` bits match under at least one.

    Larger datasets get more and wider masks to limit random bucket collisions.
    """
    if not 0 <= radius <= 16:
        raise ValueError("The radius must be from 0 to 16 bits.")
    target_bits = math.log2(num_fingerprints + 1) + 4
    blocks_per_mask = next(
        (n for n in (1, 2) if 64 * n / (n + radius) >= target_bits), 3
    )
    num_blocks = blocks_per_mask + radius
    blocks = [sum(_BITS[block_idx::num_blocks]) for block_idx in range(num_blocks)]
    return [sum(combination) for combination in combinations(blocks, blocks_per_mask)]


def _assign_buckets(df: DataFrame) -> DataFrame:
    """Explode `masks` and assign each fingerprint to one sub-bucket of its current bucket per mask."""
    return df.select("bucket", "fingerprint", explode("masks").alias("mask")).select(
        "fingerprint",
        xxhash64("bucket", "mask", expr("fingerprint & mask")).alias("bucket"),
    )


def _splitting_masks(oversized_df: DataFrame, radius: int) -> DataFrame:
    """Assign each bucket's varying bits round-robin to `radius + 1` masks, most balanced first."""

    def score_bit(set_count: Column, bit: Column) -> Column:
        return struct(
            least(set_count, col("count") - set_count).alias("minority"),
            bit.alias("bit"),
        )

    def build_mask(block_idx: int) -> Column:
        block_bits = F.filter(
            "varying", lambda _, rank: rank % (radius + 1) == block_idx
        )
        return aggregate(
            block_bits["bit"], lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x)
        )

    set_counts = array(
        *(F.sum(getbit("fingerprint", lit(position))) for position in range(64))
    )
    scored_bits = zip_with("ones", lit(_BITS), score_bit)
    varying_bits = sort_array(
        F.filter(scored_bits, lambda bit: bit["minority"] > 0), asc=False
    )
    return (
        oversized_df.groupBy("bucket", "count")
        .agg(set_counts.alias("ones"))
        .withColumn("varying", varying_bits)
        .select("bucket", array(*map(build_mask, range(radius + 1))).alias("masks"))
    )
