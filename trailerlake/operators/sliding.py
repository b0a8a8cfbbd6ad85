"""Fixed-size sliding windows over each key's ordered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence


def split_into_overlapping_blocks(
    df: DataFrame, row_number_col: str, window_size: int, windows_per_block: int
) -> DataFrame:
    """Split rows into overlapping blocks so that each window of `window_size` rows fits in one.

    `row_number_col` is the 1-based row number within each key. A `block` covers `windows_per_block`
    windows, so its first `window_size - 1` rows overlap the previous block and have `ends_window`
    set to false. Partitions by key and block stay bounded however many rows a key has.
    """
    first_block = expr(
        f"greatest({row_number_col} - {window_size}, 0) DIV {windows_per_block}"
    )
    last_block = expr(f"({row_number_col} - 1) DIV {windows_per_block}")
    return df.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).withColumn(
        "ends_window",
        expr(f"{row_number_col} - block * {windows_per_block} >= {window_size}"),
    )
