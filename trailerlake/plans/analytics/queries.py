"""Fleet analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.plans.analytics import estimates, rates
from trailerlake.plans.conduct.infractions import (
    infractions,
    get_monitored_speed_limits,
)
from trailerlake.plans.trips.segments import tagged_timeline
from trailerlake.plans.trips.summaries import route, summarize
from trailerlake.sources.dataset import Dataset


def _build_infractions(dataset: Dataset) -> DataFrame:
    speed_limits = get_monitored_speed_limits(
        dataset.vehicles, dataset.table("usage_policies")
    )
    return infractions(dataset.positions, speed_limits)


def _build_routes(dataset: Dataset) -> DataFrame:
    route_spec = route()
    return summarize(tagged_timeline(dataset.positions, *route_spec.inputs), route_spec)


def customer_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vehicles, trips, distance and infractions for each customer and its descendants.

    Infractions are also reported per 100 km, so that fleets of different sizes can be compared.
    """
    dataset = Dataset(spark, data_dir)
    customers = dataset.table("fleet_customers")
    return rates.compute_fleet_rollup(
        customers, dataset.vehicles, _build_routes(dataset), _build_infractions(dataset)
    )


def trip_infraction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's infraction counts by type and its overall rate per 100 km.

    An infraction counts once per second, even if it was sent or detected multiple times.
    """
    dataset = Dataset(spark, data_dir)
    return rates.compute_trip_rates(_build_routes(dataset), _build_infractions(dataset))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize position arrival delays in seconds per insert day, to size the lookback window.

    Quantiles are approximate, with a rank error of at most 0.1%; the counts and the maximum are
    exact.
    """
    return estimates.summarize_arrival_delays(Dataset(spark, data_dir).positions)


def tire_pressure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tire pressure quantiles for each customer's fleet, to review alert thresholds.

    Quantiles are approximate, with a rank error of at most 0.1%; the counts are exact.
    """
    return estimates.summarize_tire_pressures(Dataset(spark, data_dir).positions)


def fleet_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and tire sensors per insert day, and distinct sensors to date.

    The estimates come from HyperLogLog sketches with a standard error of 0.6%.
    """
    return estimates.estimate_distinct_counts(Dataset(spark, data_dir).positions)
