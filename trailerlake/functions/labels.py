"""Map device codes to the labels expected by each feed's downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from trailerlake.functions.numbers import hex_text

# Warehouse labels by motion code.
MOTION_NAMES = {
    1: "STATIC",
    2: "TRIP",
    3: "UNPOWERED",
    4: "MODAL-EM MOV COM BATERIA",
    5: "ANORMAL",
    6: "N/A",
}

# Warehouse labels by transmission cause.
CAUSE_NAMES = {
    0: "NOT DEFINED",
    1: "SCHEDULED",
    2: "POWER_ON",
    3: "POWER_OFF",
    4: "MOTION",
    5: "UNMOTION",
    6: "GNSS_FIX",
    7: "REQUEST",
    8: "TPM_EVT",
    9: "DOOR_EVT",
    10: "MOVING",
    11: "SAFETY",
    12: "N/A",
    13: "N/A",
}
UNKNOWN_CODE = "INDEFINIDO"

# rFMS trigger types by cause.
TRIGGER_TYPES = {
    1: "TIMER",
    2: "IGNITION_ON",
    3: "IGNITION_OFF",
    4: "VEHICLE_MOTION_START",
    5: "VEHICLE_MOTION_END",
    6: "GPS_FIX",
    9: "TELL_TALE",
    10: "TIMER",
    11: "TELL_TALE",
}

# rFMS transport modes by motion code.
TRANSPORT_MODES = {
    0: "OMITTED",
    1: "OMITTED",
    2: "STANDARD",
    3: "STANDARD",
    4: "COMBINED",
    5: "OMITTED",
    6: "OMITTED",
}

# Trip modes by initial motion code.
TRIP_MODES = {2: "POWERED", 3: "BATTERY", 4: "MULTIMODAL"}

FULL_BATTERY_LEVEL = 5


def map_code_to_name(
    code: Column, names: Mapping[int, str], default: str | None = None
) -> Column:
    """Look up a code's name, falling back to `default` for unknown or null codes."""
    entries = ", ".join(f"{key}, '{name}'" for key, name in names.items())
    return coalesce(try_element_at(expr(f"map({entries})"), code), lit(default))


def _prefix_with_codes(names: Mapping[int, str]) -> dict[int, str]:
    return {code: f"{code}-{name}" for code, name in names.items()}


def motion_label(motion: Column) -> Column:
    """Format a motion code with its name, e.g. 2-TRIP."""
    return map_code_to_name(motion, _prefix_with_codes(MOTION_NAMES), UNKNOWN_CODE)


def cause_label(cause: Column) -> Column:
    """Format a cause code with its name, e.g. 4-MOTION."""
    return map_code_to_name(cause, _prefix_with_codes(CAUSE_NAMES), UNKNOWN_CODE)


def trigger_type(cause: Column) -> Column:
    """Return the rFMS trigger type, or null for causes with no rFMS equivalent."""
    return map_code_to_name(cause, TRIGGER_TYPES)


def transport_mode(motion: Column) -> Column:
    """Return the rFMS transport mode, or null for unknown motion codes."""
    return map_code_to_name(motion, TRANSPORT_MODES)


def trip_mode(motion: Column) -> Column:
    """Map a trip's initial motion code to its trip mode."""
    return map_code_to_name(motion, TRIP_MODES, "UNDEFINED")


def power_label(is_external: Column) -> Column:
    """Return the warehouse label for the power source, treating null as internal."""
    return when(is_external, "1-BATERIA EXTERNA").otherwise("0-ALIMENTACAO INTERNA")


def battery_percent(level: Column, above_full: int | None) -> Column:
    """Convert charge levels 1-5 to 0-100 percent, and level 0 (no reading) to -1."""
    return (
        when(level == 0, -1)
        .when(level > FULL_BATTERY_LEVEL, above_full)
        .otherwise((level - 1) * 25)
    )


def parse_firmware_number(software_version: Column) -> Column:
    """Parse a software version as a number; return null for "0" (unknown) or non-digit input."""
    is_valid = software_version.rlike(r"\A(?!0+\z)[0-9]{1,18}\z")
    return when(is_valid, software_version.try_cast("bigint"))


def format_release_label(firmware: Column) -> Column:
    """Format a firmware number as device type and version, e.g. hex 1234 as 12/3.4."""
    return regexp_replace(hex_text(firmware), r"(.)(.)\z", "/$1.$2")
