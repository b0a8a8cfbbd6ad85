"""Driving conduct queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.plans.conduct import jobs
from trailerlake.plans.conduct.infractions import (
    DETAIL_COLUMNS,
    get_monitored_speed_limits,
)
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def infraction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateral acceleration (1), harsh braking (2) and speeding (3) events with truck IDs.

    Only vehicles with the driving-conduct service and a speed policy are included. An event
    appears once per matching speed limit and payload.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    speed_limits = get_monitored_speed_limits(
        dataset.vehicles, dataset.table("usage_policies")
    )
    jobs.load_infractions(store, dataset.positions, speed_limits, dataset.insert_days)
    return jobs.infraction_table(store).read().select(DETAIL_COLUMNS)


def infraction_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infraction details by customer, vehicle, UTC day and type.

    Late-arriving positions are counted by event date rather than ingestion date.
    """
    dataset = Dataset(spark, data_dir)
    speed_limits = get_monitored_speed_limits(
        dataset.vehicles, dataset.table("usage_policies")
    )
    return jobs.rebuild_infraction_counts(
        Store.scratch(spark), dataset.positions, speed_limits
    ).read()
