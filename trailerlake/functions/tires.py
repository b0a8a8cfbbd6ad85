"""Column expressions for tire sensor slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, shiftright, when

# Receivers use identifiers at or above this value as sentinels for empty or faulty slots.
FIRST_RESERVED_ID = 4294967293
COM_CONNECTED = 2
RECEIVERS = 3
SLOTS_PER_RECEIVER = 12


def is_valid_slot(slot: Column) -> Column:
    """Return whether a slot holds an activated, connected sensor with a valid identifier."""
    return (
        (slot["status"] == "activated")
        & (slot["com"] == COM_CONNECTED)
        & slot["identifier"].between(1, FIRST_RESERVED_ID - 1)
    )


def tire_position(device_position: Column, index: Column) -> Column:
    """Encode a tire position as axle and wheel hex digits, e.g. 0x52; null for unknown slots.

    Each receiver is allocated four axle numbers and uses three of them, with four wheels per axle.
    """
    in_range = device_position.between(1, RECEIVERS) & index.between(
        0, SLOTS_PER_RECEIVER - 1
    )
    axle = (device_position - 1) * 4 + shiftright(index, 2)
    return when(in_range, concat(lit("0x"), F.hex(axle), F.hex(index % 4)))
