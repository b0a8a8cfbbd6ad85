"""Temperature excursions: periods when a cooling compartment deviates from its setpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, lead, max_by, when

from trailerlake.functions.lists import first_payload
from trailerlake.plans.trips.segments import TRIP, filter_trip_rows

TOLERANCE_DEGREES = 1.0

# Probe temperature minus setpoint for each compartment; null if either is missing.
DEVIATION_INPUT = (
    f"zip_with({first_payload('reefer', 'compartment')}, {first_payload('reefer', 'temperature')},"
    " (compartment, probe) -> probe.value - compartment.setpoint) AS deviations"
)


def detect_excursions(
    tagged_df: DataFrame, tolerance_degrees: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Return one row per sequence of all-WARM or all-COLD samples for each trip and compartment.

    `tagged_df` is a trip-tagged timeline that includes `DEVIATION_INPUT`. Positions without a
    sample do not split an excursion. An excursion ends at the next sample, or at its own last
    sample if none follows.
    """
    samples = filter_trip_rows(tagged_df).selectExpr(
        *TRIP, "position_time", "posexplode(deviations) AS (compartment, deviation)"
    )
    deviation = col("deviation")
    direction = when(deviation > tolerance_degrees, "WARM")
    direction = direction.when(deviation < -tolerance_degrees, "COLD")
    compartment_window = Window.partitionBy(*TRIP, "compartment").orderBy(
        "position_time"
    )
    transition_columns = {
        "direction": direction,
        "turns": ~direction.eqNullSafe(lag(direction).over(compartment_window)),
        "next_time": lead("position_time").over(compartment_window),
    }
    return (
        samples.filter(deviation.isNotNull())
        .withColumns(transition_columns)
        .withColumn("spell", count_if("turns").over(compartment_window))
        .filter("direction IS NOT NULL")
        .groupBy(*TRIP, "compartment", "spell", "direction")
        .agg(
            F.min("position_time").alias("first_time"),
            F.max("position_time").alias("last_time"),
            max_by("next_time", "position_time").alias("ended_time"),
            count("*").alias("sample_count"),
            max_by(deviation, F.abs(deviation)).alias("peak_deviation"),
            avg(deviation).alias("mean_deviation"),
        )
        .selectExpr(
            "vehicle_id",
            "compartment",
            "first_time",
            "begin_time",
            "direction",
            "last_time",
            "ended_time",
            "unix_seconds(coalesce(ended_time, last_time)) - unix_seconds(first_time) AS seconds",
            "sample_count",
            "peak_deviation",
            "mean_deviation",
        )
    )
