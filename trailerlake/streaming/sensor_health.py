"""Track tire sensor health to detect sensors that stop reporting while their vehicle is active.

Each row stores the message ids of its first and last values, so merging is order-independent and
idempotent. A batch can therefore append its observations without reading existing state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, max_by, min_by, when

from trailerlake.operators.running import add_running_max
from trailerlake.plans.tires.readings import readings
from trailerlake.sources.tables import Store, VersionedTable
from trailerlake.streaming.routing import TRAILER, get_routed_positions

CUSTOMER_VEHICLE_KEY = ["customer_id", "vehicle_id"]
HEALTH_COLUMNS = [
    *CUSTOMER_VEHICLE_KEY,
    "sensor_id",
    "tire_position",
    "first_seen",
    "last_seen",
    "first_battery_alert",
    "vehicle_last_seen",
]

# A sensor is considered silent once its vehicle has kept reporting for this long without it.
SILENCE_THRESHOLD = timedelta(days=1)


def health_table(store: Store) -> VersionedTable:
    """Return the table of `sensor` health rows and the vehicle observations they depend on."""
    return store.versioned("sensor_health", fold=_fold)


def read_sensor_health(store: Store) -> DataFrame:
    """Return one health row per customer, vehicle and sensor.

    `vehicle_last_seen` is the vehicle's latest position time from the sensor's first message on.
    """
    sensors = health_table(store).read().filter("sensor IS NOT NULL")
    return sensors.select("sensor.*", "vehicle_last_seen").select(HEALTH_COLUMNS)


def store_sensor_health(store: Store, routed: DataFrame) -> None:
    """Upsert the health rows of all sensors on the vehicles in a batch."""
    positions = get_routed_positions(routed, TRAILER)
    entries = _build_health_entries(_readings_to_health_rows(positions), positions)
    health_table(store).append(
        entries.selectExpr("*", "timestamp(NULL) AS vehicle_last_seen")
    )


def detect_sensor_faults(
    health: DataFrame, silence_threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return sensors that need maintenance, with `fault` set to SILENT or LOW_BATTERY.

    A sensor is treated as replaced, and excluded, if another sensor has reported more recently
    from the same tire position.
    """
    tire_position_key = [*CUSTOMER_VEHICLE_KEY, "tire_position"]
    last_seen_by_tire = health.groupBy(tire_position_key).agg(
        F.max("last_seen").alias("place_last_seen")
    )
    is_silent = col("vehicle_last_seen") - col("last_seen") >= lit(silence_threshold)
    fault = (
        when(col("place_last_seen") > col("last_seen"), None)
        .when(is_silent, "SILENT")
        .when(isnotnull("first_battery_alert"), "LOW_BATTERY")
    )
    sensors = health.join(last_seen_by_tire, tire_position_key, "left").select(
        *HEALTH_COLUMNS, fault.alias("fault")
    )
    return sensors.filter("fault IS NOT NULL")


def _build_health_entries(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Union deduplicated vehicle observations with merged `sensor` rows.

    `message_id` is the last message for each vehicle timestamp and the first for each sensor.
    """
    vehicle_entries = observations.groupBy(*CUSTOMER_VEHICLE_KEY, "position_time").agg(
        F.max("message_id").alias("message_id")
    )
    sensor_entries = _merge_sensors(sensors).selectExpr(
        *CUSTOMER_VEHICLE_KEY, "first_message_id AS message_id", "struct(*) AS sensor"
    )
    return vehicle_entries.unionByName(sensor_entries, allowMissingColumns=True)


def _fold(entries: DataFrame) -> DataFrame:
    """Merge sensor rows, compute `vehicle_last_seen` and drop superseded vehicle observations.

    An observation is kept only if no subsequent message has a later timestamp. With a working
    device clock, that leaves just the vehicle's last observation.
    """
    sensors = entries.filter("sensor IS NOT NULL").select("sensor.*")
    with_vehicle_last_seen = add_running_max(
        _build_health_entries(sensors, entries.filter("sensor IS NULL")),
        CUSTOMER_VEHICLE_KEY,
        [desc("message_id"), isnotnull("sensor")],
        "position_time",
        "vehicle_last_seen",
    )
    return with_vehicle_last_seen.filter(
        "sensor IS NOT NULL OR position_time = vehicle_last_seen"
    )


def _readings_to_health_rows(positions: DataFrame) -> DataFrame:
    """Convert each reading to a single-observation health row."""
    return readings(positions).selectExpr(
        *CUSTOMER_VEHICLE_KEY,
        "sensor_id",
        "tire_position",
        "position_time AS first_seen",
        "position_time AS last_seen",
        "IF(alert_battery, position_time, NULL) AS first_battery_alert",
        "message_id AS first_message_id",
        "IF(alert_battery, message_id, NULL) AS alert_message_id",
        "struct(message_id, payload_no, slot_no) AS last_arrival",
    )


def _merge_sensors(health_rows: DataFrame) -> DataFrame:
    return health_rows.groupBy(*CUSTOMER_VEHICLE_KEY, "sensor_id").agg(
        max_by("tire_position", "last_arrival").alias("tire_position"),
        min_by("first_seen", "first_message_id").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("first_battery_alert", "alert_message_id").alias("first_battery_alert"),
        F.min("first_message_id").alias("first_message_id"),
        F.min("alert_message_id").alias("alert_message_id"),
        F.max("last_arrival").alias("last_arrival"),
    )
