"""Odometer totals, in units of 100 m.

A running total over a vehicle's full history would put that history in a single task. Instead,
each vehicle-day is aggregated independently and only the daily summaries are accumulated across
days. The running total within each day then starts from that day's opening values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from trailerlake.sources.positions import VEHICLE_DAY

STATE_SCHEMA = "vehicle_id bigint, total_odometer bigint, last_odometro bigint, first_day date, last_day date"

# Treat negative readings as missing.
READING_EXPR = "IF(odometro >= 0, odometro, NULL) AS odometro"


def _odometer_delta(reading: Column, previous: Column) -> Column:
    """Return the distance between two readings, treating a decrease as a reset to 0."""
    return when(reading < previous, reading).otherwise(reading - previous)


def _previous_reading_same_day() -> Column:
    day_window = Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    preceding_rows = day_window.rowsBetween(Window.unboundedPreceding, -1)
    return last("odometro", ignorenulls=True).over(preceding_rows)


def summarize_days(readings: DataFrame) -> DataFrame:
    """Compute each vehicle-day's first and last reading and the distance traveled between them."""
    reading_time = when(isnotnull("odometro"), col("position_time"))
    return (
        readings.withColumn(
            "step", _odometer_delta(col("odometro"), _previous_reading_same_day())
        )
        .groupBy(VEHICLE_DAY)
        .agg(
            count("odometro").alias("position_count"),
            min_by("odometro", reading_time).alias("first_reading"),
            max_by("odometro", reading_time).alias("last_reading"),
            zeroifnull(F.sum("step")).alias("inner_distance"),
        )
    )


def chain_days(summaries: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Add each day's `opening_reading`, `distance` and `closing_total`, resuming from `state`."""
    stored_total = stored_reading = lit(0)
    summaries_with_state = summaries
    if state is not None:
        summaries_with_state = summaries.join(state, "vehicle_id", "left")
        stored_total = zeroifnull("total_odometer")
        stored_reading = zeroifnull("last_odometro")

    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day")
    preceding_days = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_reading = coalesce(
        last("last_reading", ignorenulls=True).over(preceding_days), stored_reading
    )
    first_delta = zeroifnull(
        _odometer_delta(col("first_reading"), col("opening_reading"))
    )
    return (
        summaries_with_state.withColumn("opening_reading", opening_reading)
        .withColumn("distance", first_delta + col("inner_distance"))
        .select(
            *summaries.columns,
            "opening_reading",
            "distance",
            (stored_total + F.sum("distance").over(vehicle_window)).alias(
                "closing_total"
            ),
        )
    )


def summarize_odometer_days(
    readings: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Return vehicle-day summaries with cumulative totals for a timeline with `READING_EXPR`."""
    return chain_days(summarize_days(readings), state)


def with_running_total(readings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `step`, `total_odometer` and the day's `opening_total` to a timeline with readings.

    A row without a reading has a null `step` and carries the previous total forward.
    """
    opening_values = summaries.selectExpr(
        *VEHICLE_DAY, "opening_reading", "closing_total - distance AS opening_total"
    )
    previous_reading = coalesce(_previous_reading_same_day(), "opening_reading")
    running_distance = F.sum("step").over(
        Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    )
    return (
        readings.join(opening_values, VEHICLE_DAY)
        .withColumn("step", _odometer_delta(col("odometro"), previous_reading))
        .withColumn(
            "total_odometer", col("opening_total") + zeroifnull(running_distance)
        )
        .drop("opening_reading")
    )


def state_after(day: DataFrame) -> DataFrame:
    """Return the state `chain_days` needs to resume, given one of its output rows per vehicle."""
    return day.selectExpr(
        "vehicle_id",
        "closing_total AS total_odometer",
        "coalesce(last_reading, opening_reading) AS last_odometro",
    )


def closing_state(summaries: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Merge daily summaries into each vehicle's state; vehicles without readings are unchanged."""
    states = summaries.filter("position_count > 0").selectExpr(
        "vehicle_id",
        "closing_total AS total_odometer",
        "last_reading AS last_odometro",
        "day AS first_day",
        "day AS last_day",
    )
    if state is not None:
        states = states.unionByName(state)
    return states.groupBy("vehicle_id").agg(
        max_by("total_odometer", "last_day").alias("total_odometer"),
        max_by("last_odometro", "last_day").alias("last_odometro"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
