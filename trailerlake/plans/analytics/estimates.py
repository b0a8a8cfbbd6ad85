"""Approximate quantiles and distinct counts from fixed-size sketches that merge in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    zeroifnull,
)

from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.plans.tires.readings import readings
from trailerlake.sources.positions import LOOK_BACK_DAYS

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def _quantiles(column: str, *percentiles: int) -> list[Column]:
    """Return one column per approximate percentile. Spark computes the shared sketch only once."""
    values = percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [values[i].alias(f"{column}_p{p:02d}") for i, p in enumerate(percentiles)]


def summarize_arrival_delays(positions: DataFrame) -> DataFrame:
    """Summarize position arrival delays, in seconds, per insert day."""
    delays = deduplicate_by_key(positions, "ingest_id").selectExpr(
        "insert_day AS run_day",
        "(unix_micros(data_insert) - unix_micros(position_time)) DIV 1000000 AS delay",
    )
    return delays.groupBy("run_day").agg(
        count("*").alias("position_count"),
        F.max("delay").alias("max_delay"),
        count_if(col("delay") > LOOK_BACK_DAYS * 86_400).alias("over_five_days"),
        *_quantiles("delay", 50, 90, 99),
    )


def summarize_tire_pressures(positions: DataFrame) -> DataFrame:
    """Compute per-customer tire pressure quantiles and count readings below the warning level."""
    below_warning = "100 * pressure < nominal_pressure * low_pressure_warning_thr"
    return (
        readings(deduplicate_by_key(positions, "ingest_id"))
        .filter("pressure != 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(expr(below_warning)).alias("below_warning"),
            *_quantiles("pressure", 5, 50, 95),
        )
    )


def estimate_distinct_counts(positions: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and tire sensors per insert day, and distinct sensors to date."""
    vehicle_sketches = (
        deduplicate_by_key(positions, "ingest_id")
        .groupBy("insert_day")
        .agg(
            count("*").alias("position_count"),
            hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"),
        )
    )
    sensor_sketches = (
        readings(positions)
        .groupBy("insert_day")
        .agg(hll_sketch_agg("sensor_id", SKETCH_BITS).alias("sensors"))
    )

    def estimate(sketch: Column | str) -> Column:
        return zeroifnull(hll_sketch_estimate(sketch))

    # An unpartitioned window is safe here because there is only one small sketch per day.
    cumulative_sketch = hll_union_agg("sensors").over(Window.orderBy("insert_day"))
    return vehicle_sketches.join(sensor_sketches, "insert_day", "left").select(
        col("insert_day").alias("run_day"),
        "position_count",
        estimate("vehicles").alias("vehicle_estimate"),
        estimate("sensors").alias("sensor_estimate"),
        estimate(cumulative_sketch).alias("sensors_to_date"),
    )
