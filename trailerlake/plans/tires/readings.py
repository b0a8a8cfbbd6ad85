"""Tire reading extraction. A reading is a valid sensor slot on a receiver with a serial number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, when, zeroifnull

from trailerlake.functions.lists import length
from trailerlake.functions.tires import is_valid_slot, tire_position
from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.plans.register.vehicles import TIRE_SERVICE, has_service, of_vehicles

DETAIL_KEY = ["ingest_id", "payload_no", "slot_no"]


def explode_tire_payloads(positions: DataFrame) -> DataFrame:
    """Return one row per tire payload, with `payload_no`, the receiver fields and `sensors`."""
    return positions.selectExpr(
        "* EXCEPT (payload_tpm)",
        "posexplode(payload_tpm.content) AS (payload_no, receiver)",
    ).selectExpr("* EXCEPT (receiver)", "receiver.*")


def valid_slots(positions: DataFrame) -> DataFrame:
    """Return one row per valid slot, with `slot_no`, the slot fields and `tire_position`."""
    return (
        explode_tire_payloads(positions)
        .selectExpr("* EXCEPT (sensors)", "posexplode(sensors) AS (slot_no, slot)")
        .filter(is_valid_slot(col("slot")))
        .selectExpr("* EXCEPT (slot)", "slot.*")
        .withColumnsRenamed({"index": "sensor_index", "identifier": "sensor_id"})
        .withColumn(
            "tire_position", tire_position(col("device_position"), col("sensor_index"))
        )
    )


def readings(positions: DataFrame) -> DataFrame:
    """Return one row per valid slot whose receiver has a serial number."""
    return valid_slots(positions).filter("device_serial > 0")


def reading_count() -> Column:
    """Return an expression that counts the tire readings in a position."""

    def add_receiver_count(acc: Column, receiver: Column) -> Column:
        valid_count = length(F.filter(receiver["sensors"], is_valid_slot))
        return acc + when(receiver["device_serial"] > 0, valid_count).otherwise(0)

    return zeroifnull(aggregate("payload_tpm.content", lit(0), add_receiver_count))


def filter_monitored_positions(positions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Filter positions to vehicles with the tire monitoring service."""
    return of_vehicles(positions, vehicles.filter(has_service(TIRE_SERVICE)))


def build_reading_details(positions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build tire detail rows for monitored vehicles, deduplicating positions by `ingest_id`."""
    return readings(
        deduplicate_by_key(filter_monitored_positions(positions, vehicles), "ingest_id")
    ).select(
        *DETAIL_KEY,
        "vehicle_id",
        "customer_id",
        "position_time",
        "sensor_id",
        "tire_position",
        "pressure",
        "temperature",
        "insert_day",
    )


def tire_extreme_aggregates() -> list[Column]:
    """Return aggregate expressions for minimum pressure and maximum temperature.

    Sensors report missing values as 0, so the result is 0 only if there is no other value.
    """
    return [
        expr("zeroifnull(min(nullifzero(pressure))) AS min_pressure"),
        expr("zeroifnull(max(nullifzero(temperature))) AS max_temperature"),
    ]


def compute_daily_extremes(
    local_positions: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate tire extremes and distance per local day, monitored vehicle and customer."""
    return (
        readings(filter_monitored_positions(local_positions, vehicles))
        .groupBy("local_day", "vehicle_id", "customer_id")
        .agg(
            *tire_extreme_aggregates(),
            expr("(max(odometro) - min(odometro)) / 10 AS distance_km"),
        )
    )
