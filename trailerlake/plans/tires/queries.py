"""Tire queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.plans.tires import jobs
from trailerlake.plans.tires.leaks import detect_slow_leaks
from trailerlake.plans.tires.readings import readings, filter_monitored_positions
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def tire_reading_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid sensor reading for vehicles with the tire service.

    Each row includes the wheel position, pressure in Pa and temperature in degrees Celsius.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    jobs.load_tire_details(
        store, dataset.positions, dataset.vehicles, dataset.insert_days
    )
    return jobs.tire_detail_table(store).read().drop("insert_day")


def tire_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min tire pressure, max tire temperature and distance per vehicle and local day.

    Sensors report missing values as 0, so 0 is returned only if there is no other value.
    """
    dataset = Dataset(spark, data_dir)
    return jobs.rebuild_daily_tire_table(
        Store.scratch(spark), dataset.local_positions, dataset.vehicles
    ).read()


def tire_slow_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pressure loss rate and leak flag for each monitored tire.

    Tires losing at least 0.1 bar per day are flagged, with the estimated number of days until
    they reach the warning threshold.
    """
    dataset = Dataset(spark, data_dir)
    return detect_slow_leaks(
        readings(filter_monitored_positions(dataset.positions, dataset.vehicles))
    )
