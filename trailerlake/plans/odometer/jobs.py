"""The daily odometer job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailerlake.execution import materialize
from trailerlake.periods import DayRange
from trailerlake.plans.control.carried_state import StateSnapshots
from trailerlake.plans.odometer import totals
from trailerlake.sources.positions import (
    VEHICLE_DAY,
    filter_by_event_days,
    cached_timeline,
)
from trailerlake.sources.tables import Store, VersionedTable


def odometer_state(store: Store) -> StateSnapshots:
    """Return the state snapshots: each vehicle's total, last raw reading, first and last day."""
    return StateSnapshots(store, "odometer_state", totals.STATE_SCHEMA)


def odometer_table(store: Store) -> VersionedTable:
    """Return the table of running totals for positions with an odometer reading."""
    return store.versioned("odometer", "day")


def load_odometer(store: Store, positions: DataFrame, days: DayRange) -> None:
    """Run the odometer job for the given days, resuming from the preceding state snapshot."""
    with cached_timeline(
        filter_by_event_days(positions, days), totals.READING_EXPR
    ) as readings:
        store_odometer(store, readings, days)


def store_odometer(store: Store, readings: DataFrame, days: DayRange) -> DataFrame:
    """Advance the state, overwrite `days` in the odometer table and return the daily summaries."""
    summaries = advance_odometer_state(store, readings, days)
    valid_readings = readings.filter("odometro IS NOT NULL").select(
        *VEHICLE_DAY, "position_time", "odometro"
    )
    running_totals = totals.with_running_total(valid_readings, summaries).drop(
        "opening_total"
    )
    odometer_table(store).replace_days(running_totals, days)
    return summaries


def advance_odometer_state(
    store: Store, readings: DataFrame, days: DayRange
) -> DataFrame:
    """Merge the readings for `days` into the stored state and return the daily summaries."""
    snapshots = odometer_state(store)
    previous_state = snapshots.before(days)
    summaries = materialize(totals.summarize_odometer_days(readings, previous_state))
    snapshots.save(days, totals.closing_state(summaries, previous_state))
    return summaries
