"""Select scorable brake events and compute their deceleration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from trailerlake.plans.brakes.enrichment import (
    filter_eligible_vehicles,
    enrich,
    flag_outdated,
)
from trailerlake.plans.brakes.frames import KMH_PER_METRE_PER_SECOND, brake_events

GRAVITY = 9.81

MAX_DURATION_S = 25
MIN_BEGIN_SPEED_KMH = 10
MAX_LOAD_KG = 40_000

# Events with ABS active or a nearly empty trailer are poor indicators of brake performance.
_SCORABLE_CONDITION = f"""
    NOT outdated
    AND duration_s < {MAX_DURATION_S}
    AND speed_begin > {MIN_BEGIN_SPEED_KMH} AND speed_end != speed_begin
    AND abs_towing = 0
    AND load_kg > 0 AND load_kg < {MAX_LOAD_KG}
    AND (low_load IS DISTINCT FROM 1 OR load_kg >= max_load_kg / 2)"""


def compute_kinematics(
    flagged_events: DataFrame, eligible_vehicles: DataFrame
) -> DataFrame:
    """Return the scorable events with `brake`, their slope-corrected deceleration in g."""
    speed_correction = 1 + col("towing_diff_pct") / 100
    speed_change = (
        expr("speed_end - speed_begin") * speed_correction / KMH_PER_METRE_PER_SECOND
    )
    distance = expr("speed_average * duration_s") / KMH_PER_METRE_PER_SECOND
    deceleration = try_divide(speed_change, "duration_s") / GRAVITY
    slope = try_divide("altitude_change", distance)
    return (
        flagged_events.join(eligible_vehicles, "vehicle_id")
        .filter(_SCORABLE_CONDITION)
        .select(
            "frame_id",
            "vehicle_id",
            "message_time",
            "brake_time",
            "pressure_bar",
            expr("load_kg / 1000 AS load_t"),
            speed_change.alias("speed_change"),
            distance.alias("distance_m"),
            deceleration.alias("deceleration_g"),
            try_divide("retarder_s", "duration_s").alias("retarder_share"),
            slope.alias("slope"),
            (-deceleration - slope).alias("brake"),
        )
    )


def kinematics_from_frames(
    frames: DataFrame, positions: DataFrame, vehicles: DataFrame, versions: DataFrame
) -> DataFrame:
    """Decode, enrich and flag raw frames, then compute kinematics for the scorable events."""
    eligible_vehicles = filter_eligible_vehicles(vehicles)
    enriched = enrich(brake_events(frames), positions, eligible_vehicles)
    return compute_kinematics(flag_outdated(enriched, versions), eligible_vehicles)
