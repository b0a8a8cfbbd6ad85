"""Wireless sensors: coupled trucks and assets (vid), cargo probes (tes) and doors (dos)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, transform, when

from trailerlake.functions.lists import project_fields, make_struct

# Sentinel value reported by a probe or battery with no temperature reading.
NO_TEMPERATURE = -50
DOOR_ABSENT = 0
DOOR_OPEN = 1


def active_assets(assets: Column) -> Column:
    """Filter the array to currently coupled trucks and assets."""
    return F.filter(assets, lambda asset: asset["status"] == "active")


def first_active_asset(assets: Column) -> Column:
    """Return the first coupled asset, assumed to be the truck, or null if there is none."""
    return get(active_assets(assets), 0)


def coupled_assets(assets: Column) -> Column:
    """Return the `rank`, `id` and `tag` of each coupled asset."""
    return project_fields(active_assets(assets), rank="index", id="id", tag="tag")


def probe_temperatures(probes: Column) -> Column:
    """Return the `rank` and `temperature` of each probe that has a reading."""
    valid_probes = F.filter(probes, lambda probe: probe["temperature"] > NO_TEMPERATURE)
    return project_fields(valid_probes, rank="index", temperature="temperature")


def installed_door_sensors(doors: Column) -> Column:
    """Filter out entries whose status marks the door sensor as absent."""
    return F.filter(doors, lambda door: ~door["status"].eqNullSafe(DOOR_ABSENT))


def door_states(doors: Column) -> Column:
    """Return the `rank` and `state` of each door; any status other than open maps to CLOSED."""

    def to_door_state(door: Column) -> Column:
        state = when(door["status"] == DOOR_OPEN, "OPEN").otherwise("CLOSED")
        return make_struct(rank=door["index"], state=state)

    return transform(doors, to_door_state)
