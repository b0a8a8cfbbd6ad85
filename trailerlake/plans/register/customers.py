"""The customer hierarchy and the vehicles visible to each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from trailerlake.operators.hierarchy import find_ancestors
from trailerlake.plans.register.vehicles import ON_BOARD, devices


def filter_equipped_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return active vehicles that have an on-board device, with their `owner_id`."""
    has_device = exists(devices(), lambda device: device["placement"] == ON_BOARD)
    equipped_vehicles = vehicles.filter("deleted_at IS NULL").filter(has_device)
    return equipped_vehicles.selectExpr("vehicle_id", "customer_id AS owner_id")


def get_customer_vehicles(customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the equipped vehicles owned by each customer or any of its descendants."""
    equipped_vehicles = filter_equipped_vehicles(vehicles)
    owners = equipped_vehicles.selectExpr("owner_id AS customer_id")
    ancestor_pairs = find_ancestors(
        customers, "customer_id", "parent_id", starts=owners
    )
    visible_owners = ancestor_pairs.selectExpr(
        "ancestor AS customer_id", "node AS owner_id", "depth"
    )
    return visible_owners.join(equipped_vehicles, "owner_id").select(
        "customer_id", "vehicle_id", "owner_id", "depth"
    )
