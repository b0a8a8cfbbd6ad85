"""Infraction rates normalized by distance driven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    to_date,
    zeroifnull,
)

from trailerlake.execution import materialize
from trailerlake.operators.hierarchy import compute_subtree_sums
from trailerlake.plans.conduct.infractions import HARSH_BRAKING, LATERAL, SPEEDING
from trailerlake.plans.register.customers import filter_equipped_vehicles
from trailerlake.plans.trips.segments import TRIP, tag_with_trips
from trailerlake.plans.trips.summaries import aggregate_by_trip

_INFRACTION_TYPE_BY_COLUMN = {
    "lateral_count": LATERAL,
    "harsh_brake_count": HARSH_BRAKING,
    "speeding_count": SPEEDING,
}
_TOTAL_COLUMNS = ("trip_count", "distance_km", "infraction_count")


def compute_trip_rates(routes: DataFrame, infractions: DataFrame) -> DataFrame:
    """Count distinct infraction timestamps per trip and type, with the overall rate per 100 km."""
    type_flags = {
        name: bool_or(col("infraction_type") == code)
        for name, code in _INFRACTION_TYPE_BY_COLUMN.items()
    }
    events = infractions.groupBy("vehicle_id", "position_time").agg(
        to_date("position_time").alias("day"),
        *(flag.alias(name) for name, flag in type_flags.items()),
    )
    trips = materialize(routes.select(*TRIP, "end_time", "distance_km"))
    counts = aggregate_by_trip(
        tag_with_trips(events, trips),
        **{name: count_if(name) for name in _INFRACTION_TYPE_BY_COLUMN},
    )
    return (
        trips.join(counts, TRIP, "left")
        .fillna(0, list(_INFRACTION_TYPE_BY_COLUMN))
        .selectExpr(
            "vehicle_id",
            "begin_time",
            "end_time",
            "distance_km",
            *_INFRACTION_TYPE_BY_COLUMN,
            f"try_divide(100 * ({' + '.join(_INFRACTION_TYPE_BY_COLUMN)}), distance_km) AS per_100km",
        )
    )


def compute_fleet_rollup(
    customers: DataFrame, vehicles: DataFrame, routes: DataFrame, infractions: DataFrame
) -> DataFrame:
    """Roll up vehicles, trips, distance and infractions for each customer and its descendants.

    Facts are pre-aggregated by owner, so the rollup processes one row per customer at any depth.
    """
    trip_totals = routes.groupBy("vehicle_id").agg(
        count("*").alias("trip_count"),
        expr("sum(CAST(distance_km AS decimal(18, 2))) AS distance_km"),
    )
    infraction_counts = infractions.groupBy("vehicle_id").agg(
        count("*").alias("infraction_count")
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS]
    owner_totals = (
        filter_equipped_vehicles(vehicles)
        .join(trip_totals, "vehicle_id", "left")
        .join(infraction_counts, "vehicle_id", "left")
        .groupBy(col("owner_id").alias("customer_id"))
        .agg(count("*").alias("vehicle_count"), *sums)
    )
    value_cols = ["vehicle_count", *_TOTAL_COLUMNS]
    hierarchy = customers.select("customer_id", "parent_id")
    direct_totals = materialize(
        hierarchy.join(owner_totals, "customer_id", "left").fillna(0, value_cols)
    )
    return (
        compute_subtree_sums(direct_totals, "customer_id", "parent_id", value_cols)
        .join(
            direct_totals.selectExpr("customer_id", "vehicle_count AS own_vehicles"),
            "customer_id",
        )
        .withColumn("distance_km", col("distance_km").cast("double"))
        .select("customer_id", "vehicle_count", "own_vehicles", *_TOTAL_COLUMNS)
        .selectExpr(
            "*",
            "try_divide(100 * infraction_count, distance_km) AS infractions_per_100km",
        )
    )
