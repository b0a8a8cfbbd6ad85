"""Metrics computed from a nightly run's staged positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from trailerlake.plans.positions.staging import expand_by_run_day
from trailerlake.plans.tires.readings import (
    tire_extreme_aggregates,
    readings,
    filter_monitored_positions,
)

VEHICLE_DAY_KEY = ["vehicle_id", "local_day"]
RUN_KEY = ["run_day", *VEHICLE_DAY_KEY]


def compute_run_metrics(
    staged: DataFrame, vehicles: DataFrame, infraction_details: DataFrame
) -> DataFrame:
    """Compute staged counts, new counts and daily metrics per run and affected vehicle-day.

    `infraction_details` holds the staged positions' infractions. Inputs are pre-aggregated by
    vehicle-day and insert day, so only the aggregated rows are exploded per run.
    """
    arrival_key = [*VEHICLE_DAY_KEY, "insert_day"]
    position_counts = staged.groupBy(*arrival_key, "gmt_bucket", "run_days").agg(
        _count("positions")
    )
    infraction_counts = infraction_details.groupBy(arrival_key).agg(
        _count("infractions")
    )
    grouped_readings = readings(filter_monitored_positions(staged, vehicles)).groupBy(
        arrival_key
    )
    arrival_metrics = (
        position_counts.join(infraction_counts, arrival_key, "left")
        .join(
            grouped_readings.agg(_count("readings"), *tire_extreme_aggregates()),
            arrival_key,
            "left",
        )
        .withColumnsRenamed(
            {"min_pressure": "pressure", "max_temperature": "temperature"}
        )
        .fillna(0, ["infractions", "readings"])
    )
    grouped_by_run = expand_by_run_day(arrival_metrics).groupBy(*RUN_KEY, "gmt_bucket")
    run_metrics = grouped_by_run.agg(
        expr("sum(positions) AS staged_positions"),
        expr("sum(positions * flag_new) AS new_positions"),
        expr("sum(infractions) AS infraction_count"),
        expr("sum(infractions * flag_new) AS new_infractions"),
        expr("sum(readings * flag_new) AS new_readings"),
        expr("sum(readings) > 0 AS measured"),
        *tire_extreme_aggregates(),
    )
    return run_metrics.selectExpr(
        "* EXCEPT (measured, min_pressure, max_temperature)",
        "IF(measured, min_pressure, NULL) AS min_pressure",
        "IF(measured, max_temperature, NULL) AS max_temperature",
    )


def _count(name: str) -> Column:
    return count("*").alias(name)
