"""Back up and restore daily partitions of the position table."""

from __future__ import annotations

from collections.abc import Collection, Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from trailerlake.plans.tires.readings import reading_count
from trailerlake.sources.tables import PartitionedTable, VersionedTable


def open_backup(spark: SparkSession, backup_dir: str) -> PartitionedTable:
    """Open a backup directory as a table with one `local_day=<day>` partition per exported day."""
    return PartitionedTable(spark, backup_dir, ["local_day"])


def export_days(
    source: VersionedTable, backup_dir: str, days: Container[str] | None = None
) -> PartitionedTable:
    """Export `days` (all by default) to the backup, overwriting earlier exports of those days."""
    backup = open_backup(source.spark, backup_dir)
    # The source files are already partitioned by day, so the copy needs no shuffle.
    backup.write_partitions(source.read(days), arranged=True)
    return backup


def restore_days(
    backup: PartitionedTable, target: VersionedTable, days: Collection[str]
) -> DataFrame:
    """Atomically restore `days` in `target` from the backup and return reconciliation stats."""
    if missing := set(days) - backup.partitions():
        raise FileNotFoundError(
            f"{backup.path} has no export of {', '.join(sorted(missing))}."
        )
    target.replace_partitions(backup.read(days), days, arranged=True)
    return compute_daily_reconciliation_stats(target.read(days))


def compute_daily_reconciliation_stats(stored_positions: DataFrame) -> DataFrame:
    """Compute statistics per local day for reconciling two copies of the position table."""
    return stored_positions.groupBy("local_day").agg(
        count("*").alias("position_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        F.sum(reading_count()).alias("reading_count"),
        F.min("ingest_id").alias("min_ingest_id"),
        F.max("ingest_id").alias("max_ingest_id"),
    )
