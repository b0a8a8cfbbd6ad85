"""Live positions of trailers and simple trackers, deduplicated by vehicle and second."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from trailerlake.functions import ebs, labels
from trailerlake.functions.lists import Value, first_payload, alias_columns
from trailerlake.sources.merges import upsert_earliest
from trailerlake.sources.tables import Store, VersionedTable
from trailerlake.streaming.routing import TRACKER, TRAILER, get_routed_positions

POSITION_KEY = ["vehicle_id", "position_time"]
BASIC_COLUMNS = [
    *POSITION_KEY,
    "message_id",
    "customer_id",
    "received_at",
    "latitude",
    "longitude",
    "velocidade",
    "odometro",
]
_UNIT_STATE = ("horimetro", "ignicao", "gps_valido", "pos_memoria")
_DIAGNOSTICS = (
    "session_number",
    "owner_id",
    "software_version",
    "blockvehicle",
    "bateriaext",
    "bateriaint",
    "can_activity",
    "gnss_heading",
    "gnss_altitude",
    "threshold_motion",
    "threshold_unmotion",
    "threshold_hdop",
)

TRUCK_SLOTS = 3
PROBE_SLOTS = 4
TIRE_SETTINGS = (
    "device_serial",
    "nominal_pressure",
    "low_pressure_alert_thr",
    "low_pressure_warning_thr",
    "high_temperature_thr",
)

# Trackers don't report their motion thresholds; these are their factory settings.
TRACKER_MOTION_THRESHOLD = 8
TRACKER_UNMOTION_THRESHOLD = 0

# Maps output columns to brake payload fields. If any field is null, all are stored as zero.
BRAKE_VALUES = {
    "load_kg": "axle_load_sum_mean",
    "load_min_kg": "axle_load_sum_min",
    "load_max_kg": "axle_load_sum_max",
    "lateral_acc_min": "lateral_acc_min",
    "lateral_acc_max": "lateral_acc_max",
    "towing_speed": "wheel_based_speed_towing_mean",
    "towed_speed": "wheel_based_speed_towed_mean",
    "abs_towing": "abs_active_towing_counter",
    "abs_towed": "abs_active_towed_counter",
    "vdc_towing": "vdc_active_towing_counter",
    "vdc_towed": "vdc_active_towed_counter",
    "yc_system": "yc_system_counter",
    "rop_system": "rop_system_counter",
    "service_brake": "service_brake_counter",
    "amber_warning": "amber_warning_signal_counter",
    "red_warning": "red_warning_signal_counter",
    "pneumatic_supply": "veh_pneumatic_supply_counter",
    "electrical_supply": "veh_electrical_supply_counter",
}


def build_trailer_rows(positions: DataFrame) -> DataFrame:
    """Build a warehouse row per trailer position, with labels, brake values and sensor slots."""
    return _with_brake_values(positions).select(
        *BASIC_COLUMNS,
        *_UNIT_STATE,
        *_DIAGNOSTICS,
        "complete",
        *BRAKE_VALUES,
        *alias_columns(
            _label_columns() | _brake_event_columns() | _sensor_slot_columns()
        ),
    )


def build_tracker_rows(positions: DataFrame) -> DataFrame:
    """Build a warehouse row per tracker position."""
    columns = {
        "power_label": labels.power_label(col("bateriaext") == 1),
        "threshold_motion": lit(TRACKER_MOTION_THRESHOLD),
        "threshold_unmotion": lit(TRACKER_UNMOTION_THRESHOLD),
        "satellite": lit(0),
    }
    return positions.select(*BASIC_COLUMNS, *_UNIT_STATE, *alias_columns(columns))


def trailer_table(store: Store) -> VersionedTable:
    """Return the table of live trailer positions."""
    return store.versioned("live_trailer_positions", "day")


def tracker_table(store: Store) -> VersionedTable:
    """Return the table of live tracker positions."""
    return store.versioned("live_tracker_positions", "day")


def pending_vehicle_table(store: Store) -> VersionedTable:
    """Return the table of distinct vehicles seen in live positions, pending later processing."""
    return store.versioned("live_vehicles")


def store_trailer_positions(store: Store, routed_df: DataFrame) -> None:
    """Upsert a batch's trailer positions, keeping the earliest message for each key."""
    _upsert_positions(
        trailer_table(store),
        build_trailer_rows(get_routed_positions(routed_df, TRAILER)),
    )


def store_tracker_positions(store: Store, routed_df: DataFrame) -> None:
    """Upsert a batch's tracker positions, keeping the earliest message for each key."""
    _upsert_positions(
        tracker_table(store),
        build_tracker_rows(get_routed_positions(routed_df, TRACKER)),
    )


def register_vehicles(store: Store, routed_df: DataFrame) -> None:
    """Register a batch's new vehicles as PENDING, recording the earliest message for each."""
    vehicles_df = get_routed_positions(routed_df, TRAILER, TRACKER).selectExpr(
        "vehicle_id",
        "'PENDING' AS status",
        "route AS unit_kind",
        "message_id",
        "position_time",
    )
    upsert_earliest(
        pending_vehicle_table(store), vehicles_df, ["vehicle_id"], "message_id"
    )


def _upsert_positions(table: VersionedTable, df: DataFrame) -> None:
    dated_df = df.withColumn("day", to_date("position_time"))
    upsert_earliest(table, dated_df, POSITION_KEY, "message_id")


def _label_columns() -> dict[str, Value]:
    return {
        "motion_label": labels.motion_label(col("vehicle_motion")),
        "cause_label": labels.cause_label(col("cause")),
        "power_label": labels.power_label(col("power_source")),
        "supply_voltage": "IF(power_source, vehicle_voltage, battery_voltage)",
        "battery_percent": labels.battery_percent(
            col("battery_charge_level"), above_full=100
        ),
        "satellite": lit(0),
    }


def _with_brake_values(positions: DataFrame) -> DataFrame:
    brake_exprs = {
        name: first_payload("ebs", field) for name, field in BRAKE_VALUES.items()
    }
    complete_condition = " AND ".join(
        f"{expr} IS NOT NULL" for expr in brake_exprs.values()
    )
    return positions.selectExpr("*", f"{complete_condition} AS complete").selectExpr(
        "*",
        *(f"IF(complete, {expr}, 0) AS {name}" for name, expr in brake_exprs.items()),
    )


def _brake_event_columns() -> dict[str, Value]:
    return {
        "lateral_flag": ebs.is_lateral_event(col("vdc_towed")).cast("int"),
        "harsh_brake_flag": ebs.is_harsh_braking(col("abs_towed")).cast("int"),
        "towing_diff_pct": ebs.towing_diff_pct(col("towing_speed"), col("towed_speed")),
        "vehicle_distance": f"zeroifnull({first_payload('ebs', 'vhdr_vehicle_distance')})",
    }


def _sensor_slot_columns() -> dict[str, Value]:
    """Build sensor slot columns. Unused IDs, tags and settings (0 or empty) become null."""
    columns: dict[str, Value] = {}
    for slot in range(TRUCK_SLOTS):
        truck = f"get({first_payload('wsn', 'vid')}, {slot})"
        columns[f"truck_id_{slot}"] = f"nullifzero({truck}.id)"
        columns[f"truck_tag_{slot}"] = f"nullif({truck}.tag, '')"
        columns[f"truck_battery_{slot}"] = f"{truck}.battery_status"
    for slot in range(PROBE_SLOTS):
        probe = f"get({first_payload('wsn', 'tes')}, {slot})"
        columns[f"temperature_{slot}"] = f"{probe}.temperature"
        columns[f"probe_battery_{slot}"] = f"{probe}.battery_status"
    for name in TIRE_SETTINGS:
        columns[name] = f"nullifzero({first_payload('tpm', name)})"
    columns["device_position"] = (
        f"zeroifnull({first_payload('tpm', 'device_position')})"
    )
    return columns
