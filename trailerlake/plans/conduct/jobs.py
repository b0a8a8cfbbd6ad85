"""Jobs that store infractions and their daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailerlake.periods import DayRange
from trailerlake.plans.conduct.infractions import (
    DETAIL_COLUMNS,
    DETAIL_KEY,
    count_daily_infractions,
    infractions,
)
from trailerlake.sources.merges import append_new_keys
from trailerlake.sources.positions import filter_by_insert_days
from trailerlake.sources.tables import Store, Table


def infraction_table(store: Store) -> Table:
    """Return the infraction details table, partitioned by position ingestion date."""
    return store.partitioned("infraction_details", "insert_day")


def load_infractions(
    store: Store, positions: DataFrame, speed_limits: DataFrame, insert_days: DayRange
) -> None:
    """Detect and store infractions for positions ingested on the given days."""
    store_infractions(
        store,
        infractions(
            filter_by_insert_days(positions, insert_days), speed_limits, "insert_day"
        ),
    )


def store_infractions(store: Store, details: DataFrame) -> None:
    """Append detail rows idempotently, skipping keys written by an earlier attempt."""
    rows = details.select(*DETAIL_COLUMNS, "insert_day")
    append_new_keys(infraction_table(store), rows, DETAIL_KEY)


def rebuild_infraction_counts(
    store: Store, positions: DataFrame, speed_limits: DataFrame
) -> Table:
    """Recompute and overwrite the entire daily infraction counts table."""
    table = store.versioned("infraction_counts")
    table.replace(count_daily_infractions(infractions(positions, speed_limits)))
    return table
