"""Top-N selection, ranking and deduplication within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key in the given order.

    Spark applies the limit before the shuffle as well, so a hot key sends only `count` rows from
    each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are exact duplicates.

    Unlike `dropDuplicates` this doesn't aggregate every column, and nested columns stay prunable.
    """
    return top_n_per_key(df, keys, keys[:1])


def filter_top_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep rows with rank <= `count` in their group, by `order_col` descending with nulls last.

    All ties are kept. Ranks are computed from counts per distinct value and joined back, so even a
    large set of tied rows is never sorted in one task. Null keys form their own group.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(order_col))
    preceding_count = F.sum("count").over(rank_window) - col("count")
    join_key = struct(*keys, order_col).alias("_level")
    top_values = top_n_per_key(
        df.groupBy(*keys, order_col).count(), keys, [desc(order_col)], count
    )
    ranks = top_values.select(join_key, (preceding_count + 1).alias("_rank")).filter(
        f"_rank <= {count}"
    )
    return (
        df.select("*", join_key)
        .join(ranks, "_level")
        .select(*df.columns, col("_rank").cast("int").alias(rank_col))
    )
