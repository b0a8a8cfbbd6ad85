"""Slow leak detection based on the trend in each tire's daily minimum pressure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from trailerlake.functions.numbers import divide_half_up

TREND_DAYS = 7
MIN_TREND_DAYS = 3
LEAK_PA_PER_DAY = 10_000

_TIRE_KEY = ["vehicle_id", "sensor_id"]


def detect_slow_leaks(
    readings: DataFrame, leak_pa_per_day: int = LEAK_PA_PER_DAY
) -> DataFrame:
    """Compute the rolling 7-day pressure loss rate per sensor and day, and flag leaks.

    The rate is the negated least-squares slope of the daily minimum pressures, rounded to the
    nearest pascal, and requires at least three days of data. `days_to_warning` estimates when a
    leaking tire will reach its receiver's warning threshold. A sensor keeps its history when it
    is moved to another wheel.
    """
    warning_pressure = (
        col("nominal_pressure").cast("double") * col("low_pressure_warning_thr") / 100
    )
    sort_key = struct("position_time", "ingest_id", "payload_no", "slot_no")
    latest_reading = max_by(
        struct("tire_position", warning_pressure.alias("warning_pressure")), sort_key
    )
    daily_pressures = (
        readings.filter("pressure > 0")
        .groupBy(*_TIRE_KEY, col("day").alias("check_day"))
        .agg(F.min("pressure").alias("pressure"), latest_reading.alias("last"))
    )

    x = unix_date("check_day").cast("bigint")
    y = col("pressure").cast("decimal(19, 0)")
    trend_window = (
        Window.partitionBy(_TIRE_KEY).orderBy(x).rangeBetween(1 - TREND_DAYS, 0)
    )
    count = F.count("*").over(trend_window)

    def scaled_covariance(left: Column, right: Column) -> Column:
        sums = [F.sum(term).over(trend_window) for term in (left * right, left, right)]
        return count * sums[0] - sums[1] * sums[2]

    loss_rate = when(
        count >= MIN_TREND_DAYS,
        divide_half_up(-scaled_covariance(x, y), scaled_covariance(x, x)),
    )
    is_leaking = coalesce(col("loss_per_day") >= leak_pa_per_day, lit(False))
    days_to_warning = try_divide(
        col("pressure") - col("last.warning_pressure"), "loss_per_day"
    )
    return daily_pressures.withColumns(
        {"day_count": count.cast("int"), "loss_per_day": loss_rate}
    ).select(
        *_TIRE_KEY,
        "check_day",
        "last.tire_position",
        "pressure",
        "day_count",
        "loss_per_day",
        is_leaking.alias("leaking"),
        "last.warning_pressure",
        when(is_leaking, when(days_to_warning < 0, 0).otherwise(days_to_warning)).alias(
            "days_to_warning"
        ),
    )
