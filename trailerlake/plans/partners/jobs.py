"""The daily merge of staged notices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailerlake.periods import DayRange
from trailerlake.plans.partners.notices import last_delivered
from trailerlake.sources.tables import Store, VersionedTable


def last_delivered_table(store: Store) -> VersionedTable:
    """Return the table of each device's latest delivered position time (its high-water mark)."""
    return store.versioned("last_delivered")


def merge_notices(
    store: Store, staged_notices: DataFrame, insert_days: DayRange
) -> None:
    """Merge notices received on `insert_days` into the table. High-water marks never decrease."""
    table = last_delivered_table(store)
    existing_times = table.read() if table.partitions() else None
    table.replace(
        last_delivered(
            staged_notices.filter(insert_days.holds("insert_date")), existing_times
        )
    )
