"""Deterministic shuffle into equal-sized shards using a Feistel permutation of global row numbers.

Row number n maps to position p = permute(n), which is slot `p div num_shards` of shard
`p mod num_shards`. The permutation is computed per row (Black and Rogaway, "Ciphers with Arbitrary
Finite Domains", 2002), so a new seed gives a new epoch order without another sort. Only built-in
Spark SQL functions are used.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    least,
    lit,
    percentile_approx,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from trailerlake.llm.groups import get_shuffle_partitions

SEED = 42
FEISTEL_ROUNDS = 8
# Each cycle-walking step terminates with probability above 0.5, so this limit isn't hit in practice.
MAX_CYCLE_WALK_STEPS = 128
ROWS_PER_FILE = 100_000
_COPIES_PER_BLOCK = 10_000
_SAMPLES_PER_RANGE = 200


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = SEED, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a `shard` and a contiguous `slot`. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on input order or partitioning. Rows with a
    null or duplicate id, and fully duplicate rows, each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, row_count = add_global_row_number(docs, key)
    permuted = numbered.select(
        "row", permute(col("number"), row_count, seed).alias("position")
    )
    data_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return permuted.select(
        *(col("row")[name].alias(name) for name in data_columns),
        (col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position div {num_shards:d}").alias("slot"),
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write one Parquet file per `shard=S/block=B` partition to a new directory, sorted by slot."""
    blocks = sharded.withColumn("block", expr(f"slot div {rows_per_file:d}"))
    ordered = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    ordered.write.partitionBy("shard", "block").parquet(output_dir)


def permute(index: Column, size: int, seed: int = SEED) -> Column:
    """Map `index` through a seeded permutation of the range [0, `size`).

    The Feistel network permutes the integers below the next power of two. An out-of-range result
    is re-encrypted until it falls below `size` (cycle walking).
    """
    bits = max((size - 1).bit_length(), 1)
    low_bits, high_bits = bits // 2, bits - bits // 2

    def apply_round(value: Column, round_number: Column) -> Column:
        low = value.bitwiseAND(2**low_bits - 1)
        round_hash = xxhash64(lit(seed).cast("long"), round_number, low)
        high = (
            shiftright(value, low_bits)
            .bitwiseXOR(round_hash)
            .bitwiseAND(2**high_bits - 1)
        )
        return shiftleft(low, high_bits).bitwiseOR(high)

    def encrypt(value: Column) -> Column:
        return aggregate(
            _long_array_literal(list(range(FEISTEL_ROUNDS))), value, apply_round
        )

    def keep_if_in_range(value: Column, fallback: Column) -> Column:
        return when(value < size, value).otherwise(fallback)

    return aggregate(
        array_repeat(lit(0), min(MAX_CYCLE_WALK_STEPS, 2**bits - size)),
        encrypt(index.cast("long")),
        lambda value, _: keep_if_in_range(value, encrypt(value)),
        lambda value: keep_if_in_range(
            value, raise_error("A cycle walk did not end; change the seed.")
        ),
    )


def add_global_row_number(
    docs: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, int]:
    """Return a DataFrame of `row` structs with a zero-based `number`, and the total row count.

    Rows are ordered by their integer id, nulls first, and then by a hash of all their values. They
    are numbered in range partitions of similar size, with skewed ids split across several ranges.
    Range bounds come from a sample, which affects task balance but never the row numbers.
    """
    num_ranges = get_shuffle_partitions(docs.sparkSession)
    rows = docs.select(
        coalesce(col(key).cast("long"), lit(-(2**63))).alias("id"),
        struct("*").alias("row"),
    )
    quantiles = [step / num_ranges for step in range(1, num_ranges + 1)]
    sample = rows.sample(
        min(_SAMPLES_PER_RANGE * num_ranges / max(docs.count(), 1), 1.0), seed=0
    )
    bounds = (
        sample.select(percentile_approx("id", quantiles, 10 * num_ranges)).first()[0]
        or []
    )

    if rows.groupBy("id").count().filter(col("count") > 1).isEmpty():
        rows = rows.withColumn("tie", lit(0))
    else:
        rows = _with_tie_breaker(rows)
    rows = _with_range_id(rows, bounds)

    sizes = dict(rows.groupBy("range").count().collect())
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(num_ranges + 1)), initial=0)
    )
    rank = F.row_number().over(Window.partitionBy("range").orderBy("id", "tie"))
    row_number = get(_long_array_literal(offsets), col("range")) + rank - 1
    partitioned = rows.repartitionById(num_ranges, "range")
    return partitioned.select("row", row_number.alias("number")), offsets[-1]


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")


def _with_tie_breaker(rows: DataFrame) -> DataFrame:
    """Add `tie`, a non-negative 63-bit hash of a row's values and its index among its duplicates."""
    row_counts = rows.groupBy("id", "row").count()
    last_index = col("count") - 1
    block_start = explode(sequence(lit(0), last_index, lit(_COPIES_PER_BLOCK)))
    blocks = row_counts.withColumn("first", block_start).withColumn(
        "values", xxhash64(col("row").cast("string"))
    )
    copy_index = explode(
        sequence("first", least(col("first") + _COPIES_PER_BLOCK - 1, last_index))
    )
    copies = blocks.repartition("values", "first").withColumn("copy", copy_index)
    tie_breaker = shiftrightunsigned(xxhash64("values", "copy"), 1)
    return copies.select("id", "row", tie_breaker.alias("tie"))


def _with_range_id(rows: DataFrame, bounds: list[int]) -> DataFrame:
    """Add `range`: the number of bounds below the id, found by binary search."""
    rows = rows.withColumn("range", lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        candidate = col("range") + 2**power
        above_bound = get(_long_array_literal(bounds), candidate - 1) < col("id")
        rows = rows.withColumn(
            "range", when(above_bound, candidate).otherwise(col("range"))
        )

    # A skewed id equal to n consecutive bounds is split across n ranges, in tie-breaker order.
    bound_counts = Counter(bounds)
    ranges_for_id = get(
        _long_array_literal([bound_counts[bound] for bound in bounds]), col("range")
    )
    subrange = shiftright(shiftright(col("tie").cast("long"), 32) * ranges_for_id, 31)
    at_bound = get(_long_array_literal(bounds), col("range")) == col("id")
    candidate = when(at_bound, subrange.cast("int")).otherwise(0)
    return rows.withColumn("range", col("range") + candidate)
