"""Per-trip summaries of route, brake activity, power supply and elevation change."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    max_by,
    min_by,
    nullifzero,
    row_number,
    when,
)

from trailerlake.functions.aggregates import first_non_null, last_non_null
from trailerlake.functions.ebs import started_activations
from trailerlake.functions.labels import trip_mode
from trailerlake.functions.lists import first_payload
from trailerlake.functions.numbers import divide_half_up
from trailerlake.plans.trips.segments import BUS_LIVE, POWERED, TRIP, filter_trip_rows
from trailerlake.sources.positions import VEHICLE_DAY

# Maps each brake summary count to its source transition counter.
BRAKE_COUNTS = {
    "abs_count": "abs_active_towing_counter",
    "vdc_count": "vdc_active_towing_counter",
    "rop_count": "rop_system_counter",
    "yc_count": "yc_system_counter",
    "brake_count": "service_brake_counter",
    "amber_count": "amber_warning_signal_counter",
    "red_count": "red_warning_signal_counter",
}

# Timeline inputs shared with other trip tables. A load of 0 means it was not measured.
LOAD_INPUT = f"nullifzero({first_payload('ebs', 'axle_load_sum_mean')}) AS load_kg"
COUNTER_INPUTS = tuple(
    f"zeroifnull({first_payload('ebs', counter)}) AS {counter}"
    for counter in BRAKE_COUNTS.values()
)

MAX_PLAUSIBLE_LOAD_KG = 50_000
MIN_PLAUSIBLE_PERCENT = 40


@dataclass(frozen=True)
class MetricGroup:
    """Related trip metrics. Any number of groups can be computed in one aggregation.

    Attributes:
        inputs: SQL expressions for the position columns that the timeline must contain.
        aggregates: Aggregate expressions, keyed by output column name.
        from_neighbours: Window columns, computed before rows outside trips are filtered out.
    """

    inputs: list[str]
    aggregates: dict[str, Column]
    from_neighbours: dict[str, Column] = field(default_factory=dict)


def summarize(tagged_timeline: DataFrame, *metric_groups: MetricGroup) -> DataFrame:
    """Compute all metric groups, one row per trip, from a tagged timeline of their inputs."""
    aggregates: dict[str, Column] = {}
    for group in metric_groups:
        tagged_timeline = tagged_timeline.withColumns(group.from_neighbours)
        aggregates |= group.aggregates
    return aggregate_by_trip(filter_trip_rows(tagged_timeline), **aggregates)


def aggregate_by_trip(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Aggregate by trip and any additional grouping `keys`.

    A tagged timeline is already partitioned by vehicle and day, so no shuffle is needed.
    """
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    return df.groupBy(*TRIP, *keys).agg(*agg_exprs)


def route() -> MetricGroup:
    """Define metrics for trip mode, start and end location, distance, duration and average speed.

    A trip that starts on the day's first row is reported as starting at midnight. If the unit has
    no GNSS fix at the end of the trip, the most recent fix from that day is used.
    """
    day_window = Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    # These four values are integer hundredths, so each is rounded exactly before it is used.
    km = divide_half_up(expr("max(gnss_distance) - min(gnss_distance)"), 10)
    minutes = divide_half_up(
        expr("max(timestampdiff(SECOND, begin_time, end_time)) * 100"), 60
    )
    hours = divide_half_up(minutes, 60)
    speed = when((km > 0) & (hours > 0), divide_half_up(km * 100, hours)).otherwise(0)
    return MetricGroup(
        inputs=[
            "latitude",
            "longitude",
            "vehicle_motion",
            "gnss_distance",
            "software_version",
        ],
        from_neighbours={
            "row_no": row_number().over(day_window),
            "fix_latitude": last(nullifzero("latitude"), ignorenulls=True).over(
                day_window
            ),
            "fix_longitude": last(nullifzero("longitude"), ignorenulls=True).over(
                day_window
            ),
        },
        aggregates={
            "end_time": F.max("end_time"),
            "reported_begin": expr("IF(min(row_no) = 1, timestamp(day), begin_time)"),
            "end_cause": F.max("end_cause"),
            "trip_mode": trip_mode(min_by("vehicle_motion", "row_no")),
            "begin_latitude": min_by("latitude", "row_no"),
            "begin_longitude": min_by("longitude", "row_no"),
            "end_latitude": max_by("fix_latitude", "row_no"),
            "end_longitude": max_by("fix_longitude", "row_no"),
            "begin_gnss": F.min("gnss_distance"),
            "end_gnss": F.max("gnss_distance"),
            "distance_km": km / 100,
            "minutes": minutes / 100,
            "speed_kmh": speed / 100,
            "software_version": expr("max(coalesce(software_version, '0'))"),
        },
    )


def brake_metrics() -> MetricGroup:
    """Define metrics for brake system activations and average load.

    The average is 0 if too few load readings are plausible to trust the sensor.
    """
    plausible_count = count_if(col("load_kg").between(0, MAX_PLAUSIBLE_LOAD_KG))
    is_reliable = (plausible_count > 0) & (
        plausible_count * 100 >= count("load_kg") * MIN_PLAUSIBLE_PERCENT
    )
    mean_load = expr("int(sum(load_kg) DIV count(load_kg))")
    return MetricGroup(
        inputs=[*COUNTER_INPUTS, LOAD_INPUT, BUS_LIVE],
        aggregates={
            **{
                name: F.sum(started_activations(col(counter)))
                for name, counter in BRAKE_COUNTS.items()
            },
            "load_average": when(is_reliable, mean_load).otherwise(0),
            "can_connected": bool_or("bus_live"),
        },
    )


def power_and_climb_metrics() -> MetricGroup:
    """Define metrics for power supply, battery state, and elevation gain and loss in metres."""
    day_window = Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    altitude_delta = col("altitude") - lag("altitude").over(day_window)
    starts_powered = min_by("powered", "position_time")
    return MetricGroup(
        inputs=[
            POWERED,
            "battery_voltage",
            "IF(battery_charge_level >= 1, (battery_charge_level - 1) * 25, 0) AS charge",
            "bigint(gnss_altitude) AS altitude",
        ],
        from_neighbours={
            "rise": when(expr("position_time > begin_time"), altitude_delta)
        },
        aggregates={
            "power_source": when(starts_powered, "MAIN_SOURCE").otherwise(
                "BATTERY_SOURCE"
            ),
            "battery_positions": expr("count_if(NOT powered)"),
            "start_voltage": first_non_null(
                "battery_voltage", "position_time"
            ).try_cast("int"),
            "stop_voltage": last_non_null("battery_voltage", "position_time").try_cast(
                "int"
            ),
            "first_charge": min_by("charge", "position_time"),
            "last_charge": max_by("charge", "position_time"),
            "climb_m": expr("sum(greatest(rise, 0))"),
            "descent_m": expr("sum(greatest(-rise, 0))"),
        },
    )
