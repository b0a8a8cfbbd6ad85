"""Infraction detection and aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    posexplode_outer,
    to_date,
    when,
    zeroifnull,
)

from trailerlake.functions.ebs import is_harsh_braking, is_lateral_event
from trailerlake.functions.sensors import first_active_asset
from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.plans.register.policies import resolve_speed_limits
from trailerlake.plans.register.vehicles import (
    CONDUCT_SERVICE_PREFIX,
    has_service_prefix,
)

LATERAL, HARSH_BRAKING, SPEEDING = 1, 2, 3

DETAIL_KEY = ["ingest_id", "speed_limit", "ebs_no", "wsn_no", "infraction_type"]
DETAIL_COLUMNS = [
    *DETAIL_KEY,
    "vehicle_id",
    "customer_id",
    "position_time",
    "latitude",
    "longitude",
    "truck_id",
    "lateral_acc_max",
    "lateral_acc_min",
]

TRUCK_SLOTS = 3

_EBS_FIELDS = (
    "vdc_active_towed_counter",
    "abs_active_towed_counter",
    "lateral_acc_max",
    "lateral_acc_min",
)


def get_monitored_speed_limits(vehicles: DataFrame, policies: DataFrame) -> DataFrame:
    """Return speed limits for vehicles with conduct monitoring. Only these can have infractions."""
    return resolve_speed_limits(
        policies, vehicles.filter(has_service_prefix(CONDUCT_SERVICE_PREFIX))
    )


def infractions(
    positions: DataFrame, speed_limits: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per detected infraction type, position, speed limit and payload combination.

    `extra_columns` lists additional position columns to pass through. Duplicate positions are
    removed last, when few rows remain.
    """
    brake_payloads = arrays_zip(
        *(f"payload_ebs.content.{name}" for name in _EBS_FIELDS)
    )
    detected_types = array(
        when(is_lateral_event(col("ebs.vdc_active_towed_counter")), LATERAL),
        when(is_harsh_braking(col("ebs.abs_active_towed_counter")), HARSH_BRAKING),
        when(expr("velocidade > speed_limit"), SPEEDING),
    )
    truck = first_active_asset(F.slice("vid", 1, TRUCK_SLOTS))
    details = (
        positions.join(speed_limits, "vehicle_id")
        .select("*", posexplode_outer(brake_payloads).alias("ebs_no", "ebs"))
        .withColumn("infraction_type", explode(detected_types))
        .filter("infraction_type IS NOT NULL")
        .selectExpr("*", "posexplode_outer(payload_wsn.content.vid) AS (wsn_no, vid)")
        .withColumns(
            {
                "ebs_no": zeroifnull("ebs_no"),
                "wsn_no": zeroifnull("wsn_no"),
                "truck_id": when(truck.isNull(), 0).otherwise(truck["id"]),
                **{
                    name: expr(f"IF(infraction_type = {LATERAL}, ebs.{name}, 0)")
                    for name in ("lateral_acc_max", "lateral_acc_min")
                },
            }
        )
    )
    return deduplicate_by_key(
        details.select(*DETAIL_COLUMNS, *extra_columns), *DETAIL_KEY
    )


def count_daily_infractions(details: DataFrame, *extra_keys: str) -> DataFrame:
    """Count detail rows by customer, vehicle, UTC day, infraction type and any `extra_keys`."""
    day = to_date("position_time").alias("infraction_day")
    grouped = details.groupBy(
        "customer_id", "vehicle_id", day, "infraction_type", *extra_keys
    )
    return grouped.agg(count("*").alias("infraction_count"))
