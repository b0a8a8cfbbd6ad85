"""Queries on the vehicle and customer register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from trailerlake.plans.register.policies import resolve_speed_limits
from trailerlake.plans.register.vehicles import build_device_list
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle and device, with the names and ids used in all reports.

    If a vehicle has multiple external ids, the one with the highest-priority type is selected.
    """
    return build_device_list(Dataset(spark, data_dir).vehicles)


def speed_limits_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct speed limits that usage policies set for each vehicle.

    A policy applies to a vehicle through its group or subgroup. Deleted policies and groups are
    excluded.
    """
    dataset = Dataset(spark, data_dir)
    return resolve_speed_limits(dataset.table("usage_policies"), dataset.vehicles)
