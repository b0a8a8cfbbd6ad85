"""Column expressions for electronic braking system (EBS) signals.

A transition counter is incremented whenever its signal switches on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

HARSH_BRAKE_TRANSITIONS = 2


def finished_activations(transitions: Column) -> Column:
    """Count the signal's completed on/off cycles."""
    return (transitions / 2).cast("int")


def started_activations(transitions: Column) -> Column:
    """Count the signal's activations, including one still in progress."""
    return finished_activations(transitions) + transitions % 2


def signal_state(transitions: Column) -> Column:
    """Return 1 if the signal is currently on, otherwise 0."""
    return transitions.bitwiseAND(1)


def is_lateral_event(vdc_towed: Column) -> Column:
    """Return whether the trailer's stability control intervened."""
    return vdc_towed > 0


def is_harsh_braking(abs_towed: Column) -> Column:
    """Return whether the trailer's ABS completed a full activation cycle."""
    return abs_towed >= HARSH_BRAKE_TRANSITIONS


def towing_diff_pct(towing_speed: Column, towed_speed: Column) -> Column:
    """Return the percentage by which the truck's wheel speed exceeds the trailer's.

    Returns 0 if either speed is null or zero.
    """
    has_both_speeds = (towing_speed != 0) & (towed_speed != 0)
    return when(
        has_both_speeds, (try_divide(towing_speed, towed_speed) - 1) * 100
    ).otherwise(0.0)
