"""Point-in-interval joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    last,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from trailerlake.periods import VALID_DATE_RANGE


def tag_with_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add the columns of the interval [start_col, end_col] containing each point, or nulls if none.

    Intervals must not overlap within a key. This is an as-of join: points and interval starts are
    sorted together, and each point takes the most recent start. The keys must keep window
    partitions bounded in size.
    """
    interval_cols = [name for name in intervals.columns if name not in keys]
    starts = intervals.select(
        *keys, col(start_col).alias(time_col), struct(*interval_cols).alias("_start")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, isnull("_start"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_interval = when(col(time_col) <= col(f"_latest.{end_col}"), col("_latest"))
    return (
        points.unionByName(starts, allowMissingColumns=True)
        .withColumn("_latest", last("_start", ignorenulls=True).over(running_window))
        .filter("_start IS NULL")
        .withColumn("_latest", matched_interval)
        .selectExpr("* EXCEPT (_start, _latest)", "_latest.*")
    )


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every range (start_col, end_col] with the same key that contains it.

    Ranges may overlap. Each is exploded to one row per day, and the day is added to the join key.
    A point is thus only compared with ranges on its own day, and hot keys are spread across days.
    """
    days = explode(sequence(_day_number(start_col), _day_number(end_col)))
    ranges_by_day = ranges.filter(f"{start_col} < {end_col}").withColumn("_day", days)
    return (
        points.withColumn("_day", _day_number(time_col))
        .join(ranges_by_day, [*keys, "_day"])
        .filter(f"{time_col} > {start_col} AND {time_col} <= {end_col}")
        .drop("_day")
    )


def _day_number(column: str) -> Column:
    """Return days since the epoch, clamped to `VALID_DATE_RANGE` to bound open-ended ranges."""
    return unix_date(VALID_DATE_RANGE.clamp(to_date(column)))
