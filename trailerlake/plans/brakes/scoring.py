"""Brake performance scoring over sliding windows of each vehicle's braking events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    sqrt,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from trailerlake.operators.ranking import top_n_per_key
from trailerlake.operators.robust_fit import fit_sliding_windows
from trailerlake.operators.running import add_row_number
from trailerlake.operators.sliding import split_into_overlapping_blocks

WINDOW_SIZE = 200
# Caps the work a single task does for one vehicle. Adjacent blocks overlap by 199 events.
WINDOWS_PER_BLOCK = 1000

FULL_PRESSURE_BAR = 6.5
# Brakes start to engage at this pressure.
ONSET_PRESSURE_BAR = 0.3
# At or above this share of retarder use, the measured pressure is not adjusted.
TYPICAL_RETARDER_SHARE = 0.3

SCORE_KEY = ["vehicle_id", "score_time"]
EVENT_ORDER = ["message_time", "brake_time", "frame_id"]
# Columns from a window's last event that are stored with its score.
LAST_EVENT_COLUMNS = ["load_t", "retarder_share", "slope"]
MODEL_INPUTS = [
    "vehicle_id",
    *EVENT_ORDER,
    "pressure_bar",
    "brake",
    *LAST_EVENT_COLUMNS,
]
WINDOW_COLUMNS = [
    "vehicle_id",
    "window_no",
    "first_time",
    "last_time",
    "last_frame_id",
    "mean_load_t",
    "rolling_retarder",
    "adjusted_pressure",
]

_BLOCK = ["vehicle_id", "block"]


def adjusted_pressure(pressure: Column, retarder_share: Column) -> Column:
    """Reduce the pressure above the onset threshold by up to 23% when retarder use is low."""
    factor = 1 - 0.23 * (1 - 3.3 * retarder_share)
    reduced_pressure = ONSET_PRESSURE_BAR + (pressure - ONSET_PRESSURE_BAR) * factor
    return when(retarder_share < TYPICAL_RETARDER_SHARE, reduced_pressure).otherwise(
        pressure
    )


def number_events(events: DataFrame) -> DataFrame:
    """Select the model inputs and add `event_no`, a chronological row number per vehicle."""
    return add_row_number(
        events.select(MODEL_INPUTS), ["vehicle_id"], EVENT_ORDER, "event_no"
    )


def build_rolling_windows(
    numbered_events: DataFrame, size: int = WINDOW_SIZE
) -> DataFrame:
    """Return one row per window of `size` consecutive events with no null `brake` values."""
    return (
        _build_blocks_with_window_stats(numbered_events, size)
        .filter("complete")
        .select(WINDOW_COLUMNS)
    )


def fit_windows(numbered_events: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Fit a robust regression of `brake` on pressure (x1) and load (x2) per rolling window."""
    return _fit_blocks(
        _build_blocks_with_window_stats(numbered_events, size), col("complete"), size
    )


def scores(
    numbered_events: DataFrame, eligible_vehicles: DataFrame, size: int = WINDOW_SIZE
) -> DataFrame:
    """Estimate deceleration at full pressure and maximum load, plus or minus two standard errors.

    When windows share an end time, the last one provides the score. Devices send braking events
    in batches, so most windows are superseded by the next and do not need to be fitted.
    """
    end_time = when(col("complete"), col("last_time"))
    next_end_time = lead(end_time).over(Window.partitionBy(_BLOCK).orderBy("event_no"))
    should_fit = col("complete") & ~next_end_time.eqNullSafe(end_time)
    fits = _fit_blocks(
        _build_blocks_with_window_stats(numbered_events, size), should_fit, size
    )

    pressure = FULL_PRESSURE_BAR
    load = col("max_load_kg") / 1000
    performance = pressure * col("theta_1") + load * col("theta_2")
    variance = (
        pressure**2 * col("cov_11")
        + 2 * pressure * load * col("cov_12")
        + load * load * col("cov_22")
    )
    margin_of_error = 2 * sqrt(F.abs(variance))
    return (
        top_n_per_key(fits, ["vehicle_id", "last_time"], [desc("window_no")])
        .join(eligible_vehicles, "vehicle_id")
        .select(
            "vehicle_id",
            col("last_time").alias("score_time"),
            "first_time",
            "mean_load_t",
            "rolling_retarder",
            *LAST_EVENT_COLUMNS,
            performance.alias("performance"),
            margin_of_error.alias("confidence_range"),
            (100 - margin_of_error).alias("confidence"),
            (performance + margin_of_error).alias("upper_limit"),
            (performance - margin_of_error).alias("lower_limit"),
        )
    )


def with_consumed(numbered_events: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Flag events that have started a window as `consumed`, since no later window includes them.

    For an event that ends a window, `window_from` is the timestamp of that window's first event.
    """
    counts = numbered_events.groupBy("vehicle_id").count()
    window_starts = numbered_events.selectExpr(
        "vehicle_id",
        f"event_no + {size - 1} AS event_no",
        "message_time AS window_from",
    )
    return (
        numbered_events.join(counts, "vehicle_id")
        .join(window_starts, ["vehicle_id", "event_no"], "left")
        .selectExpr(
            *MODEL_INPUTS, "window_from", f"event_no + {size - 1} <= count AS consumed"
        )
    )


def summarize_weekly_health(score_rows: DataFrame) -> DataFrame:
    """Return score statistics, trend and latest score per vehicle and week (starting Monday)."""
    score_struct = struct(
        "score_time", "performance", "confidence_range", *LAST_EVENT_COLUMNS
    )
    week_start = trunc(to_date("score_time"), "week").alias("week_start")
    weekly_stats = score_rows.groupBy("vehicle_id", week_start).agg(
        count("*").alias("score_count"),
        count_if(isnull("performance")).alias("singular_count"),
        F.min("performance").alias("min_performance"),
        avg("performance").alias("mean_performance"),
        max_by(score_struct, "score_time").alias("latest"),
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("week_start")
    previous_mean = lag("mean_performance").over(vehicle_window)
    return weekly_stats.withColumn("previous_mean", previous_mean).selectExpr(
        "* EXCEPT (latest)", "latest.*"
    )


def compute_scoring_progress(
    eligible_vehicles: DataFrame,
    events: DataFrame,
    score_rows: DataFrame,
    size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return each eligible vehicle's latest score and progress toward its next one."""
    progress = events.groupBy("vehicle_id").agg(
        count("*").alias("valid_events"),
        count_if("consumed").alias("consumed_events"),
        expr("min(IF(consumed, NULL, message_time)) AS oldest_pending"),
    )
    latest_scores = score_rows.groupBy("vehicle_id").agg(
        count("*").alias("score_count"),
        F.max("score_time").alias("score_time"),
        max_by("performance", "score_time").alias("performance"),
    )
    return (
        eligible_vehicles.join(progress, "vehicle_id", "left")
        .join(latest_scores, "vehicle_id", "left")
        .fillna(0, ["valid_events", "consumed_events", "score_count"])
        .selectExpr(
            "vehicle_id",
            "valid_events",
            "consumed_events",
            f"int({size} - (valid_events - consumed_events)) AS events_needed",
            "oldest_pending",
            "score_count",
            "score_time",
            "performance",
        )
    )


def _fit_blocks(blocks: DataFrame, should_fit: Column, size: int) -> DataFrame:
    regression_inputs = blocks.withColumns(
        {
            "x1": col("pressure_bar"),
            "x2": col("load_t"),
            "y": col("brake"),
            "closing_x1": when(should_fit, col("adjusted_pressure")),
        }
    )
    return fit_sliding_windows(
        regression_inputs, _BLOCK, "event_no", size, WINDOW_COLUMNS + LAST_EVENT_COLUMNS
    )


def _build_blocks_with_window_stats(numbered_events: DataFrame, size: int) -> DataFrame:
    """Split events into overlapping blocks and add statistics for each event's trailing window."""
    block_window = Window.partitionBy(_BLOCK).orderBy("event_no")

    def rolling_sum(column: Column | str) -> Column:
        """Subtract cumulative sums, because Spark recomputes a sliding frame for every row."""
        sum_through_end = F.sum(column).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        sum_before_start = F.sum(column).over(
            block_window.rowsBetween(Window.unboundedPreceding, -size)
        )
        return sum_through_end - zeroifnull(sum_before_start)

    mean_retarder_share = rolling_sum("retarder_share") / size
    non_null_brake_count = rolling_sum(isnotnull("brake").cast("int"))
    return split_into_overlapping_blocks(
        numbered_events, "event_no", size, WINDOWS_PER_BLOCK
    ).withColumns(
        {
            "window_no": col("event_no") - (size - 1),
            "complete": col("ends_window") & (non_null_brake_count == size),
            "first_time": lag("message_time", size - 1).over(block_window),
            "last_time": col("message_time"),
            "last_frame_id": col("frame_id"),
            "mean_load_t": rolling_sum("load_t") / size,
            "rolling_retarder": mean_retarder_share,
            "adjusted_pressure": adjusted_pressure(
                col("pressure_bar"), mean_retarder_share
            ),
        }
    )
