"""Running aggregates over keys that may be too large for one window partition.

Rows are range-partitioned into blocks by key and sort order, so a hot key spans many blocks. Each
block's running aggregate is computed independently, then combined with the aggregate of the key's
preceding blocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from trailerlake.execution import materialize

Order = Sequence[Column | str]


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return _add_running_aggregate(
        df, keys, order_by, output_col, lit(1), F.sum, operator.add
    )


def add_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of non-null `value_col` per key, including the current row."""
    return _add_running_aggregate(
        df, keys, order_by, output_col, col(value_col), F.max, greatest
    )


def _add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_keys = [*keys, "_block"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        blocks.groupBy(block_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *block_keys, aggregate(col("_total")).over(preceding_window).alias("_carry")
        )
    )
    block_window = Window.partitionBy(block_keys).orderBy(*order_by)
    running_agg = aggregate(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn(output_col, running_agg)
        .join(prefix_aggs, block_keys)
        .select(
            *df.columns,
            coalesce(combine(col("_carry"), col(output_col)), output_col).alias(
                output_col
            ),
        )
    )
