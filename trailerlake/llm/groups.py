"""Shared helpers for exact and near deduplication: row identity, salting and duplicate removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from trailerlake.execution import snapshot

# About 64 MB as a hash table with two numeric values per row.
MAX_BROADCAST_KEYS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(keys_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row `count` is within the limit. Assumes narrow, numeric rows."""
    return broadcast(keys_df) if count <= MAX_BROADCAST_KEYS else keys_df


def _identity_columns(key: str, text: str) -> list[Column]:
    return [col(key).alias("id"), xxhash64(text).alias("digest")]


def member(key: str, text: str) -> Column:
    """Build a struct that sorts by id and, once materialized, distinguishes even identical rows."""
    return struct(
        *_identity_columns(key, text), monotonically_increasing_id().alias("row")
    )


def add_salt(members_df: DataFrame) -> DataFrame:
    """Add a `salt` column to materialized members to spread skewed groups across all partitions.

    An aggregate that collects each group's salts can be joined back on the group key and salt.
    """
    salt = pmod(
        xxhash64("member.row"), lit(get_shuffle_partitions(members_df.sparkSession))
    )
    return members_df.withColumn("salt", salt.cast("int"))


def keep_representatives(
    docs: DataFrame, members_df: DataFrame, key: str, text: str
) -> DataFrame:
    """Filter `docs` to each group's representative (`keeper`) row, preserving all columns.

    Texts are shuffled only if there are too many duplicates to broadcast. If several rows share a
    representative's id and text, exactly one is kept.
    """

    def get_identity(col_name: str) -> Column:
        return col(col_name).dropFields("row")

    duplicates_df = snapshot(
        members_df.filter(col("member.row") != col("keeper.row"))
        .select(
            get_identity("member").alias("identity"),
            (get_identity("member") == get_identity("keeper")).alias("repeats_keeper"),
        )
        .distinct()
    )
    num_duplicates, num_ties = duplicates_df.select(
        F.count("*"), count_if("repeats_keeper")
    ).first()
    duplicates_df = broadcast_if_small(duplicates_df, num_duplicates)

    keyed_df = docs.select(struct(*_identity_columns(key, text)), struct("*")).toDF(
        "identity", "doc"
    )
    deduped_df = keyed_df.join(duplicates_df, "identity", "left_anti")
    if num_ties:
        tied_df = keyed_df.join(
            duplicates_df.filter("repeats_keeper"), "identity", "left_semi"
        )
        representative = min_by("doc", xxhash64(col("doc").cast("string"))).alias("doc")
        deduped_df = deduped_df.unionByName(
            tied_df.groupBy("identity").agg(representative)
        )
    return deduped_df.select("doc.*")
