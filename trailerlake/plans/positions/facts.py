"""Facts about individual positions and the devices that sent them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_distinct,
    expr,
    isnull,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from trailerlake.functions.labels import parse_firmware_number, format_release_label
from trailerlake.functions.lists import empty_if_null, first_payload
from trailerlake.functions.sensors import first_active_asset
from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.plans.register.vehicles import FIRST_TRUCK_SERVICE, has_service
from trailerlake.sources.positions import (
    LOOK_AHEAD_DAYS,
    LOOK_BACK_DAYS,
    IS_VALID_POSITION,
    VEHICLE_DAY,
    days_late,
    timeline,
)

TRUCK_INPUT_EXPR = f"{first_payload('wsn', 'vid')} AS coupled"
TRUCK_COLUMNS = ("first_slot_only", "truck_id", "asset_ids")

_MAX_AGG_COLUMNS = (
    "latitude",
    "longitude",
    "velocidade",
    "odometro",
    "horimetro",
    "blockvehicle",
    "ignicao",
    "gps_valido",
    "pos_memoria",
)


def find_invalid_rows(landed: DataFrame) -> DataFrame:
    """Return deduplicated landed rows that fail validation, with the first matching `reason`."""
    reason = (
        when(isnull("veiculo"), "NO_VEHICLE")
        .when(isnull("data_posicao"), "NO_TIME")
        .otherwise("BAD_CLOCK")
    )
    invalid_rows = deduplicate_by_key(
        landed.filter(f"({IS_VALID_POSITION}) IS NOT TRUE"), "ingest_id"
    )
    return invalid_rows.withColumn("reason", reason)


def assign_incremental_runs(local_positions: DataFrame) -> DataFrame:
    """Assign each position to an incremental run and flag whether it is in that run's window."""
    outcome = (
        when(days_late() > LOOK_BACK_DAYS, "TOO_LATE")
        .when(days_late() < -LOOK_AHEAD_DAYS, "TOO_EARLY")
        .otherwise("TAKEN")
    )
    return deduplicate_by_key(local_positions, "ingest_id").select(
        "ingest_id",
        "vehicle_id",
        col("insert_day").alias("run_day"),
        "local_day",
        outcome.alias("outcome"),
    )


def merge_resent_positions(positions: DataFrame) -> DataFrame:
    """Merge retransmissions into one row per vehicle and second, taking each field's maximum."""
    max_axle_load = F.max(expr(first_payload("ebs", "axle_load_sum_mean")))
    return positions.groupBy("vehicle_id", "position_time").agg(
        count_distinct("ingest_id").alias("copies"),
        F.min("data_insert").alias("first_insert"),
        F.max("data_insert").alias("last_insert"),
        *(F.max(name).alias(name) for name in _MAX_AGG_COLUMNS),
        nullifzero(max_axle_load).alias("load_kg"),
    )


def get_latest_firmware(
    positions: DataFrame, keys: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """Return the latest valid `software_version` per key, with its `seen_time` and `release`."""
    return firmware_sightings(positions, keys).select(
        *keys,
        "software_version",
        col("position_time").alias("seen_time"),
        format_release_label(parse_firmware_number(col("software_version"))).alias(
            "release"
        ),
    )


def firmware_sightings(
    positions: DataFrame, keys: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """Return the latest valid firmware record per key.

    Only the columns needed by `get_latest_firmware` are kept.
    """
    has_valid_version = parse_firmware_number(col("software_version")).isNotNull()
    firmware_record = when(
        has_valid_version, struct("position_time", "ingest_id", "software_version")
    )
    return (
        positions.groupBy(*keys)
        .agg(F.max(firmware_record).alias("latest"))
        .select(*keys, "latest.*")
    )


def get_trucks_and_assets(positions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build the position timeline and add truck and asset ids using `with_trucks`."""
    return with_trucks(timeline(positions, TRUCK_INPUT_EXPR), positions, vehicles)


def with_trucks(
    positions: DataFrame, vehicle_days: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Derive the towing `truck_id` and all `asset_ids` from the `TRUCK_INPUT_EXPR` column.

    `truck_id` is 0 if there is no truck. For vehicles with the first-truck service, only the first
    slot is checked for a truck. The service flag is joined through `vehicle_days` to avoid skew
    from high-volume vehicles.
    """
    subscriptions = vehicles.select(
        "vehicle_id", has_service(FIRST_TRUCK_SERVICE).alias("subscribed")
    )
    vehicle_days = (
        vehicle_days.select(VEHICLE_DAY)
        .distinct()
        .join(subscriptions, "vehicle_id", "left")
    )
    first_slot_only = expr("subscribed IS TRUE")
    candidate_assets = when(first_slot_only, F.slice("coupled", 1, 1)).otherwise(
        col("coupled")
    )
    return positions.join(vehicle_days, VEHICLE_DAY).select(
        *(name for name in positions.columns if name != "coupled"),
        first_slot_only.alias("first_slot_only"),
        zeroifnull(first_active_asset(candidate_assets)["id"]).alias("truck_id"),
        empty_if_null(array_compact("coupled.id")).alias("asset_ids"),
    )
