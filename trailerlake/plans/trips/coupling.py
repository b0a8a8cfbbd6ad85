"""Periods during which a trailer was coupled to the same truck."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    lag,
    lit,
    max_by,
    sort_array,
    when,
    zeroifnull,
)

from trailerlake.operators.running import add_running_max
from trailerlake.sources.positions import VEHICLE_DAY


def compute_coupling_periods(stop_move_df: DataFrame) -> DataFrame:
    """Return one row per sequence of a vehicle's consecutive positions with the same truck.

    Positions without a truck are ignored and do not split a period. Periods can span multiple
    days: segments are computed per vehicle-day, then a lookup with one row per vehicle-day
    determines whether the first segment continues the previous period.
    """
    coupled_df = stop_move_df.filter("truck_id != 0")
    last_truck = max_by("truck_id", "position_time")
    previous_truck = lag(last_truck).over(
        Window.partitionBy("vehicle_id").orderBy("day")
    )
    previous_truck_df = coupled_df.groupBy(VEHICLE_DAY).agg(
        previous_truck.alias("truck_before")
    )

    is_continuation = expr("part = 0 AND truck_id <=> truck_before")
    segments = _aggregate_daily_segments(coupled_df).join(
        previous_truck_df, VEHICLE_DAY
    )
    segments = segments.withColumn("opens_at", when(~is_continuation, col("since")))
    other_assets = array_except(
        flatten(collect_set("assets")), array(lit(0), "truck_id")
    )
    return (
        add_running_max(segments, ["vehicle_id"], ["since"], "opens_at", "first_time")
        .groupBy("vehicle_id", "first_time", "truck_id")
        .agg(
            F.max("until").alias("last_time"),
            F.sum("positions").alias("position_count"),
            zeroifnull(F.sum("km")).cast("double").alias("km"),
            F.sum("minutes").cast("double").alias("moving_minutes"),
            sort_array(other_assets).alias("other_assets"),
        )
        .select(
            "vehicle_id",
            "first_time",
            "last_time",
            "truck_id",
            "position_count",
            "km",
            "moving_minutes",
            "other_assets",
        )
    )


def _aggregate_daily_segments(coupled_df: DataFrame) -> DataFrame:
    day_window = Window.partitionBy(VEHICLE_DAY).orderBy("position_time")
    return (
        coupled_df.withColumn(
            "changes", col("truck_id") != lag("truck_id").over(day_window)
        )
        .withColumn("part", count_if("changes").over(day_window))
        .groupBy(*VEHICLE_DAY, "part", "truck_id")
        .agg(
            F.min("position_time").alias("since"),
            F.max("position_time").alias("until"),
            count("*").alias("positions"),
            expr("sum(CAST(km AS decimal(28, 1))) AS km"),
            expr("sum(CAST(minutes * stop_move AS decimal(18, 4))) AS minutes"),
            array_distinct(flatten(collect_set("asset_ids"))).alias("assets"),
        )
    )
