"""Stop/move episodes and end-of-day vehicle state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    unix_seconds,
    when,
)

from trailerlake.functions.numbers import divide_half_up
from trailerlake.plans.odometer.totals import READING_EXPR, with_running_total
from trailerlake.plans.trips.segments import POWERED
from trailerlake.plans.trips.summaries import LOAD_INPUT
from trailerlake.sources.positions import VEHICLE_DAY

ODOMETER_UNITS_PER_KM = 10

# Trailer location and telematics unit status columns, stored unchanged.
UNIT_STATE = (
    "latitude",
    "longitude",
    "velocidade",
    "horimetro",
    "ignicao",
    "gps_valido",
    "pos_memoria",
    "blockvehicle",
    "bateriaint",
    "id_motorista",
)
STOP_MOVE_INPUTS = (READING_EXPR, LOAD_INPUT, POWERED, *UNIT_STATE)


def with_episodes(tagged_df: DataFrame) -> DataFrame:
    """Add an `episode` number to each trip and each stop, starting at 1 per vehicle-day."""
    day_window = Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    is_same_trip = col("begin_time").eqNullSafe(lag("begin_time").over(day_window))
    return (
        tagged_df.withColumn(
            "opens", (row_number().over(day_window) == 1) | ~is_same_trip
        )
        .withColumn("episode", count_if("opens").over(day_window).cast("int"))
        .drop("opens")
    )


def stop_move(
    tagged_df: DataFrame,
    trip_days: DataFrame,
    odometer_days: DataFrame,
    *passthrough_columns: str,
) -> DataFrame:
    """Label each timeline row as stopped or moving, with the time and distance to the next row.

    The rows cover the full day: the first interval starts at midnight and the last ends at
    23:59:59. After a carry-over, the first row also includes the distance driven across midnight.
    `passthrough_columns` are copied from the timeline unchanged.
    """
    df = with_running_total(
        tagged_df.join(trip_days.select(*VEHICLE_DAY, "carried_in"), VEHICLE_DAY),
        odometer_days,
    )

    day_window = Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    is_first = row_number().over(day_window) == 1
    day_start = col("day").cast("timestamp")
    day_end = day_start + expr("INTERVAL '23:59:59' HOUR TO SECOND")
    next_time = coalesce(lead("position_time").over(day_window), day_end)
    interval_start = when(is_first, day_start).otherwise(col("position_time"))
    seconds = unix_seconds(next_time) - unix_seconds(interval_start)

    odometer = col("total_odometer")
    start_odometer = when(is_first & col("carried_in"), col("opening_total")).otherwise(
        odometer
    )
    end_odometer = coalesce(lead(odometer).over(day_window), odometer)
    return with_episodes(df).select(
        *VEHICLE_DAY,
        "position_time",
        isnotnull("begin_time").cast("int").alias("stop_move"),
        "episode",
        coalesce(lag("position_time").over(day_window), day_start).alias(
            "previous_time"
        ),
        next_time.alias("next_time"),
        (divide_half_up(seconds * 10_000, 60) / 10_000).alias("minutes"),
        odometer.alias("odometer"),
        ((end_odometer - start_odometer) / ODOMETER_UNITS_PER_KM).alias("km"),
        "load_kg",
        "powered",
        *UNIT_STATE,
        *passthrough_columns,
    )


def compute_episode_totals(stop_move_df: DataFrame) -> DataFrame:
    """Aggregate the time range, location, duration and distance of each stop/move episode.

    The location comes from the episode's first position with a GPS fix.
    """
    gps_fix_time = expr("IF(latitude != 0 AND longitude != 0, position_time, NULL)")
    return stop_move_df.groupBy(*VEHICLE_DAY, "episode", "stop_move").agg(
        F.min("position_time").alias("first_time"),
        F.max("next_time").alias("until"),
        count("*").alias("position_count"),
        expr("double(sum(CAST(minutes AS decimal(18, 4)))) AS minutes"),
        expr("double(sum(CAST(km AS decimal(28, 1)))) AS km"),
        F.max("velocidade").alias("top_speed"),
        min_by("latitude", gps_fix_time).alias("latitude"),
        min_by("longitude", gps_fix_time).alias("longitude"),
    )


def last_positions(trip_days: DataFrame, odometer_days: DataFrame) -> DataFrame:
    """Return the last position per vehicle-day, the only state needed to process the next day."""
    return trip_days.join(odometer_days, VEHICLE_DAY).selectExpr(
        "vehicle_id",
        "day AS state_day",
        "last_time",
        "int(ends_in_trip) AS stop_move",
        "closing_total AS odometer",
        "carried_in",
    )


def compute_daily_totals(
    stop_move_df: DataFrame, trip_summaries: DataFrame
) -> DataFrame:
    """Aggregate daily metrics per vehicle from the stop/move and trip tables."""
    activity_totals = stop_move_df.groupBy(VEHICLE_DAY).agg(
        count("*").alias("position_count"),
        F.sum("stop_move").alias("moving_positions"),
        F.max("episode").alias("episode_count"),
        max_by("odometer", "position_time").alias("closing_odometer"),
    )
    trip_totals = trip_summaries.groupBy(VEHICLE_DAY).agg(
        count("*").alias("trip_count"),
        expr("double(sum(CAST(minutes AS decimal(18, 2)))) AS trip_minutes"),
        expr("double(sum(CAST(distance_km AS decimal(18, 2)))) AS trip_km"),
    )
    return (
        activity_totals.join(trip_totals, VEHICLE_DAY, "left")
        .fillna(0, ["trip_count", "trip_minutes", "trip_km"])
        .withColumnRenamed("day", "trip_day")
    )
