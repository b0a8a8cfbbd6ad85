"""Odometer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.periods import (
    VALID_DATE_RANGE,
    SNAPSHOT_TIME,
    split_backfill_and_recent,
)
from trailerlake.plans.odometer import jobs
from trailerlake.plans.odometer.totals import READING_EXPR
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.positions import filter_by_event_days, timeline
from trailerlake.sources.tables import Store


def cumulative_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delta and non-decreasing running total at each reading, in units of 100 m.

    A reading lower than the previous one indicates a device reset, so its full value is the delta.
    """
    store = Store.scratch(spark)
    jobs.load_odometer(store, Dataset(spark, data_dir).positions, VALID_DATE_RANGE)
    return jobs.odometer_table(store).read().drop("day")


def odometer_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's odometer state: total, last raw reading, and first and last day.

    This is the state stored after a backfill and one incremental run. The next run needs no other
    history.
    """
    positions = Dataset(spark, data_dir).positions
    store = Store.scratch(spark)
    for days in split_backfill_and_recent(SNAPSHOT_TIME):
        jobs.advance_odometer_state(
            store, timeline(filter_by_event_days(positions, days), READING_EXPR), days
        )
    return jobs.odometer_state(store).latest()
