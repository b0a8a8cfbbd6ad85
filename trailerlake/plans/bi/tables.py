"""Transformations that build each BI table's rows for a range of windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    explode_outer,
    expr,
    get,
)

from trailerlake.functions.lists import first_payload, alias_columns, project_fields
from trailerlake.operators.repeats import split_duplicate_candidates
from trailerlake.plans.bi.windows import TumblingWindows
from trailerlake.plans.monitoring.document import scalar_fields
from trailerlake.plans.monitoring.parts import (
    BATTERY_SOURCE,
    MAIN_SOURCE,
    PERCENT_PER_CHARGE_LEVEL,
)
from trailerlake.plans.positions.facts import get_latest_firmware
from trailerlake.plans.register.vehicles import of_vehicles
from trailerlake.plans.reports.index import build_index_entries
from trailerlake.plans.reports.report import ReportData, filter_undelivered
from trailerlake.plans.reports.status import (
    TRIP_OVERVIEW_COLUMNS,
    build_status_timeline,
    summarize_trip_statuses,
)
from trailerlake.plans.tires.readings import valid_slots
from trailerlake.plans.trips import sensors
from trailerlake.plans.trips.segments import TRIP

# Product code for a BI store subscription.
BI_PRODUCT = "MS3680SW"

_DEVICE_COLUMNS = (
    "vehicle_id",
    "device_name",
    "position_time",
    "external_id",
    "vehicle_label",
)

_MONITORING_VALUES = {
    **{
        name: name
        for name in ("cause", "latitude", "longitude", "odometro", "gnss_speed")
    },
    "power_source": f"IF(NOT power_source, {BATTERY_SOURCE}, {MAIN_SOURCE})",
    "voltage": "IF(NOT power_source, battery_voltage, vehicle_voltage)",
    "charge_percent": (
        f"IF(NOT power_source, battery_charge_level * {PERCENT_PER_CHARGE_LEVEL}, NULL)"
    ),
    "nominal_pressure": first_payload("tpm", "nominal_pressure"),
    "axle_load_sum_mean": first_payload("ebs", "axle_load_sum_mean"),
    "fuel_level": first_payload("reefer", "fuel_level"),
}
MONITORING_OVERVIEW_COLUMNS = (*_DEVICE_COLUMNS, "release", *_MONITORING_VALUES)

_SENSOR_FIELDS = {
    "vid": ("index", "id", "tag", "battery_status"),
    "tes": ("index", "temperature", "battery_status"),
    "dos": ("index", "status", "counter", "battery_status"),
}

STATUS_OVERVIEW_COLUMNS = (
    *TRIP_OVERVIEW_COLUMNS,
    "sensor_id",
    "tire_position",
    "min_pressure",
    "tire_max_temperature",
    "probe_index",
    "probe_max_temperature",
    "asset_index",
    "asset_id",
)


def _subscribed_vehicles(data: ReportData) -> DataFrame:
    is_subscribed = array_contains("products.product_code", BI_PRODUCT)
    return data.source.vehicles.filter("customer_id IS NOT NULL").filter(is_subscribed)


def _subscribed_devices(data: ReportData) -> DataFrame:
    return of_vehicles(data.devices.filter("installed"), _subscribed_vehicles(data))


def _customer_positions(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Return subscribed customers' positions within the windows, regardless of vehicle."""
    customers = _subscribed_vehicles(data).select("customer_id")
    return windows.positions_in(data.positions).join(
        customers, "customer_id", "left_semi"
    )


def index_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Build the undelivered position index entries for each subscribed device."""
    totals = data.total_metres(_subscribed_vehicles(data))
    entries = build_index_entries(
        _customer_positions(data, windows), _subscribed_devices(data), totals
    )
    return entries.select(
        *_DEVICE_COLUMNS,
        "latitude",
        "longitude",
        "odometro",
        "total_metres",
        "power_source",
    )


def asset_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Explode each position's asset slots, with null asset columns if it has none."""
    return (
        _customer_positions(data, windows)
        .withColumn("vid", explode_outer("payload_wsn.content.vid"))
        .selectExpr("vehicle_id", "position_time", "inline_outer(vid)")
        .withColumnsRenamed({"index": "asset_index", "id": "asset_id"})
        .drop("status")
        .distinct()
    )


def monitoring_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Build the undelivered monitoring rows for each subscribed device.

    Each row includes the vehicle's latest firmware release within its window.
    """
    positions = filter_undelivered(
        _customer_positions(data, windows), _subscribed_devices(data), "position_time"
    ).withColumn("window_start", windows.start_of("position_time"))
    join_keys = ["vehicle_id", "window_start"]
    releases = get_latest_firmware(positions, join_keys).select(*join_keys, "release")
    value_columns = alias_columns({**_MONITORING_VALUES, **scalar_fields()})
    df = positions.select(*_DEVICE_COLUMNS, "window_start", *value_columns).distinct()
    return df.join(releases, join_keys).drop("window_start")


def sensor_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Build every combination of asset, probe and door within each wireless-sensor payload.

    Duplicates can only come from payloads with the same vehicle and timestamp, so only those
    payloads' rows are deduplicated.
    """
    dedup_keys = ["vehicle_id", "position_time"]
    positions = _customer_positions(data, windows)
    payloads = positions.selectExpr(*dedup_keys, "inline_outer(payload_wsn.content)")
    unique, candidates = split_duplicate_candidates(payloads, dedup_keys)
    return _sensor_combinations(unique).unionByName(
        _sensor_combinations(candidates).distinct()
    )


def _sensor_combinations(payloads: DataFrame) -> DataFrame:
    """Deduplicate and explode the sensor arrays, yielding distinct combinations per payload."""
    arrays = {
        name: array_distinct(project_fields(name, *fields))
        for name, fields in _SENSOR_FIELDS.items()
    }
    return (
        payloads.withColumns(arrays)
        .withColumn("asset", explode_outer("vid"))
        .withColumn("probe", explode_outer("tes"))
        .withColumn("door", explode_outer("dos"))
        .selectExpr(
            "vehicle_id",
            "position_time",
            "asset.index AS asset_index",
            "asset.id AS asset_id",
            "asset.tag AS asset_tag",
            "asset.battery_status AS asset_battery",
            "probe.index AS probe_index",
            "probe.temperature AS probe_temperature",
            "probe.battery_status AS probe_battery",
            "door.index AS door_index",
            "door.status AS door_status",
            "door.counter AS door_counter",
            "door.battery_status AS door_battery",
        )
    )


def tire_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Return every valid tire slot with its alert flags."""
    return (
        valid_slots(_customer_positions(data, windows))
        .selectExpr(
            "vehicle_id",
            "position_time",
            "tire_position",
            "sensor_id",
            "pressure",
            "mode",
            "IF(alert_battery, 1, 0) AS low_battery",
            "IF(alert_temp, 1, 0) AS temperature_alert",
            "IF(alert_pressure = 1, 1, 0) AS pressure_alert",
            "IF(conf = 1, 1, 0) AS config_error",
        )
        .distinct()
    )


def reefer_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Build every combination of compartment, digital input and maintenance time per payload."""
    return (
        _customer_positions(data, windows)
        .withColumn("probes", expr(first_payload("reefer", "temperature")))
        .withColumn("unit", explode_outer("payload_reefer.content"))
        .withColumn("compartment", explode_outer("unit.compartment"))
        .withColumn("probe", get("probes", "compartment.index"))
        .withColumn("input", explode_outer("unit.digital_input"))
        .withColumn("service", explode_outer("unit.maintenance"))
        .selectExpr(
            "vehicle_id",
            "position_time",
            "compartment.index AS compartment_index",
            "compartment.state",
            "compartment.mode",
            "compartment.setpoint",
            "compartment.supply_air_value",
            "compartment.return_air_value",
            "probe.state AS probe_state",
            "probe.value AS probe_value",
            "input.index AS input_index",
            "input.state AS input_state",
            "service.index AS maintenance_index",
            "service.time AS maintenance_time",
        )
        .distinct()
    )


def status_rows(data: ReportData, windows: TumblingWindows) -> DataFrame:
    """Build one row per subscribed device, undelivered trip and tire/probe/asset combination.

    A trip is assigned to a window by its `reported_begin`, and may run until the end of that day.
    """
    timeline = build_status_timeline(data, _subscribed_vehicles(data), windows.days)

    def prefix_columns(summary: DataFrame, prefix: str) -> DataFrame:
        shared_columns = ("first_temperature", "min_temperature", "max_temperature")
        return summary.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in shared_columns}
        )

    statuses = summarize_trip_statuses(timeline).filter(windows.holds("reported_begin"))
    return (
        filter_undelivered(statuses, _subscribed_devices(data), "reported_begin")
        .join(prefix_columns(sensors.summarize_probes(timeline), "probe"), TRIP, "left")
        .join(sensors.summarize_assets(timeline), TRIP, "left")
        .join(prefix_columns(sensors.summarize_tires(timeline), "tire"), TRIP, "left")
        .drop("day", "partner_id", "installed", "delivered_until", "reported_time")
    )
