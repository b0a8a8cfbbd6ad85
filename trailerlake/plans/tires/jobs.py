"""Jobs that write the tire detail and daily aggregate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailerlake.periods import DayRange
from trailerlake.plans.tires.readings import (
    DETAIL_KEY,
    compute_daily_extremes,
    build_reading_details,
)
from trailerlake.sources.merges import append_new_keys
from trailerlake.sources.positions import filter_by_insert_days
from trailerlake.sources.tables import Store, Table, VersionedTable


def daily_tire_table(store: Store) -> VersionedTable:
    """Return the table of tire extremes and distance per local day, vehicle and customer."""
    return store.versioned("tire_days", "local_day")


def tire_detail_table(store: Store) -> Table:
    """Return the table of tire readings, partitioned by ingestion day."""
    return store.partitioned("tire_details", "insert_day")


def load_tire_details(
    store: Store, positions: DataFrame, vehicles: DataFrame, insert_days: DayRange
) -> None:
    """Append the readings ingested on the given days, skipping keys that already exist."""
    details = build_reading_details(
        filter_by_insert_days(positions, insert_days), vehicles
    )
    append_new_keys(tire_detail_table(store), details, DETAIL_KEY)


def rebuild_daily_tire_table(
    store: Store, local_positions: DataFrame, vehicles: DataFrame
) -> Table:
    """Recompute and overwrite the entire daily tire table."""
    table = daily_tire_table(store)
    table.replace(compute_daily_extremes(local_positions, vehicles))
    return table
