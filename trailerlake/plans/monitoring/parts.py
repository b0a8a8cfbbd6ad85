"""Column expressions that derive the monitoring document's arrays and flags from a position.

Each array comes from the first payload of its type and preserves the source order. It is null if
that payload is missing, and may otherwise be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, transform, when

from trailerlake.functions.lists import (
    first_payload,
    first_payload_array,
    project_fields,
    make_struct,
)
from trailerlake.functions.numbers import hex_text
from trailerlake.functions.sensors import NO_TEMPERATURE
from trailerlake.functions.tires import is_valid_slot, tire_position
from trailerlake.sources.schemas import TRANSITION_COUNTERS

MAIN_SOURCE, BATTERY_SOURCE = 1, 0
PERCENT_PER_CHARGE_LEVEL = 20

_POWER_SOURCES = f"""array(
    struct(
        {MAIN_SOURCE} AS source,
        IF(power_source, 1, 0) AS state,
        vehicle_voltage AS voltage,
        int(NULL) AS charge_percent,
        int(NULL) AS charge_state,
        int(NULL) AS temperature),
    struct(
        {BATTERY_SOURCE} AS source,
        IF(NOT power_source, 1, 0) AS state,
        battery_voltage AS voltage,
        battery_charge_level * {PERCENT_PER_CHARGE_LEVEL} AS charge_percent,
        battery_charge_state AS charge_state,
        IF(battery_temperature > {NO_TEMPERATURE}, battery_temperature, NULL) AS temperature))"""


def _if_has_diagnostics(sql_expr: str) -> Column:
    return expr(f"IF(session_number IS NULL, NULL, {sql_expr})")


def power_sources() -> Column:
    """Return the state of the main power supply and the battery."""
    return _if_has_diagnostics(_POWER_SOURCES)


def can_connected() -> Column:
    """Return 1 if the brake CAN bus is active, otherwise 0."""
    return _if_has_diagnostics("IF(can_activity = 2, 1, 0)")


def in_motion() -> Column:
    """Return 0 if the trailer is known to be stationary, otherwise 1."""
    return _if_has_diagnostics("IF(vehicle_motion = 1, 0, 1)")


def transition_counters() -> Column:
    """Return the raw transition counters in `TRANSITION_COUNTERS` order."""
    counters = ", ".join(
        first_payload("ebs", f"{name}_counter") for name in TRANSITION_COUNTERS
    )
    has_payload = f"size(payload_ebs.content.{TRANSITION_COUNTERS[0]}_counter) > 0"
    return expr(f"IF({has_payload}, array({counters}), NULL)")


def receiver() -> Column:
    """Return the TPMS receiver's serial number as a hex string."""
    return hex_text(expr(first_payload("tpm", "device_serial")))


def tires() -> Column:
    """Return the valid tire slots. Each alert flag is 1 unless the sensor explicitly reports OK."""
    device_position = expr(first_payload("tpm", "device_position"))

    def to_alert_flag(is_ok: Column) -> Column:
        return when(is_ok, 0).otherwise(1)

    def build_tire_struct(slot: Column) -> Column:
        return make_struct(
            tire_position=tire_position(device_position, slot["index"]),
            sensor=hex_text(slot["identifier"]),
            pressure=slot["pressure"],
            temperature=slot["temperature"],
            low_battery=to_alert_flag(~slot["alert_battery"]),
            pressure_alert=to_alert_flag(slot["alert_pressure"] == 0),
            temperature_alert=to_alert_flag(~slot["alert_temp"]),
            config_error=to_alert_flag(slot["conf"] == 1),
            com=slot["com"],
            mode=slot["mode"],
        )

    return transform(
        F.filter(first_payload_array("tpm", "sensors"), is_valid_slot),
        build_tire_struct,
    )


def assets() -> Column:
    """Return the asset slots with a positive ID."""
    occupied_slots = F.filter(
        first_payload_array("wsn", "vid"), lambda asset: asset["id"] > 0
    )
    return project_fields(
        occupied_slots,
        slot="index",
        id="id",
        tag="tag",
        battery_status="battery_status",
    )


def probes() -> Column:
    """Return all cargo probes. Unlike other slots, these are 1-based in the partner schema."""
    return transform(
        first_payload_array("wsn", "tes"),
        lambda probe: make_struct(
            slot=probe["index"] + 1,
            temperature=probe["temperature"],
            battery_status=probe["battery_status"],
        ),
    )


def doors() -> Column:
    """Return all door sensors."""
    passthrough_fields = {
        name: name for name in ("status", "counter", "battery_status")
    }
    return project_fields(
        first_payload_array("wsn", "dos"), slot="index", **passthrough_fields
    )


def compartments() -> Column:
    """Return the reefer compartments, each with the temperature probe at the same array index."""
    temperatures = expr(first_payload("reefer", "temperature"))

    def enrich_compartment(compartment: Column, index: Column) -> Column:
        probe = get(temperatures, index)
        return (
            compartment.withField("rank", index)
            .withField("probe_state", probe["state"])
            .withField("probe_value", probe["value"])
        )

    return transform(first_payload_array("reefer", "compartment"), enrich_compartment)


def digital_inputs() -> Column:
    """Return the reefer's digital inputs, with the array index as `rank`."""
    return transform(
        first_payload_array("reefer", "digital_input"),
        lambda entry, index: make_struct(rank=index, state=entry["state"]),
    )


def maintenance() -> Column:
    """Return the time until each scheduled reefer maintenance, with the array index as `rank`."""
    return transform(
        first_payload_array("reefer", "maintenance"),
        lambda entry, index: make_struct(rank=index, time=entry["time"]),
    )
