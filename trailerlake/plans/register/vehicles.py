"""Service and device lookups on the vehicle register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    transform,
    when,
)

# Tags of the services that a vehicle can subscribe to.
TIRE_SERVICE = "WEB_SEG_TPMS"
BRAKE_SERVICE = "WEB_OPC_BPSPRC"
FIRST_TRUCK_SERVICE = "WEB_OPC_FTRUCK"
CONDUCT_SERVICE_PREFIX = "WEB_CCA"

# Codes in a vehicle's product list.
DEVICE_CLASS = "EQ"
INSTALLED = "RT_ENT_EQUIP_STATUS_INSTALLED"
ON_BOARD = "IN_VEHICLE"

# Partners identify a device by one of these prefixes followed by its serial number.
TCU_NAME_PREFIX = "LDL_CRCU2_"
DEFAULT_NAME_PREFIX = "LDL_CRCU1_"

# External ID types, highest priority first.
PREFERRED_ID_NAMES = ("EMC2", "TYC")


def has_service(tag: str) -> Column:
    """Return whether a vehicle subscribes to the service with this exact tag."""
    return array_contains("services", tag)


def has_service_prefix(prefix: str) -> Column:
    """Return whether a vehicle subscribes to any service whose tag starts with `prefix`."""
    return exists("services", lambda tag: tag.startswith(prefix))


def of_vehicles(rows: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Filter `rows` to the given vehicles."""
    return rows.join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")


def devices() -> Column:
    """Return the vehicle's products that are classified as devices."""
    return F.filter(
        "products", lambda product: product["classification"] == DEVICE_CLASS
    )


def device_names(products: Column) -> Column:
    """Return the distinct device names; a device without a serial number yields null."""

    def build_name(device: Column) -> Column:
        is_tcu = device["model_name"].ilike("%TCU%")
        prefix = when(is_tcu, TCU_NAME_PREFIX).otherwise(DEFAULT_NAME_PREFIX)
        return concat(prefix, device["serial"])

    return array_distinct(transform(products, build_name))


def preferred_external_id() -> Column:
    """Return the minimum ID of the highest-priority type present, else the minimum of any type."""

    def get_min_id(id_type: str) -> Column:
        return array_min(
            F.filter("external_ids", lambda entry: entry["name"] == id_type)["id"]
        )

    return coalesce(*map(get_min_id, PREFERRED_ID_NAMES), array_min("external_ids.id"))


def build_device_list(vehicles: DataFrame) -> DataFrame:
    """Return one row per vehicle and non-null device name, with the identifiers used in reports."""
    installed_devices = F.filter(
        devices(), lambda device: device["status_tag"] == INSTALLED
    )
    return vehicles.select(
        "*", explode(array_compact(device_names(devices()))).alias("device_name")
    ).select(
        "vehicle_id",
        "device_name",
        "partner_id",
        "customer_id",
        (array_position(device_names(installed_devices), col("device_name")) > 0).alias(
            "installed"
        ),
        preferred_external_id().alias("external_id"),
        concat("plate", lit("/"), "fleet_number").alias("vehicle_label"),
    )
