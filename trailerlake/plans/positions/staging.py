"""Select the positions that a nightly run must reprocess."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from trailerlake.execution import snapshot
from trailerlake.operators.repeats import deduplicate_wide_rows
from trailerlake.periods import DayRange
from trailerlake.sources.positions import LOOK_BACK_DAYS, filter_incremental_window

STAGING_LOOK_AHEAD_DAYS = 1


def staged_positions(
    local_positions: DataFrame,
    vehicles: DataFrame,
    buckets: Sequence[str],
    insert_days: DayRange,
) -> DataFrame:
    """Return the positions of the vehicle-days affected by the daily runs for `insert_days`.

    Daily metrics require complete days, so one late-arriving position restages all data received
    so far for its vehicle-day. Each position appears once, with the `run_days` that stage it.
    """
    bucket_vehicles = vehicles.filter(col("gmt_bucket").isin(list(buckets)))
    # The lookback window limits a vehicle-day to seven runs, so `run_days` stays small.
    affected_days = snapshot(
        filter_incremental_window(local_positions, insert_days, STAGING_LOOK_AHEAD_DAYS)
        .groupBy("vehicle_id", "local_day")
        .agg(collect_set("insert_day").alias("run_days"))
        .join(bucket_vehicles.select("vehicle_id", "gmt_bucket"), "vehicle_id")
    )
    in_window = insert_days.widen(LOOK_BACK_DAYS, STAGING_LOOK_AHEAD_DAYS).holds(
        "local_day"
    )
    deduplicated = deduplicate_wide_rows(local_positions.filter(in_window), "ingest_id")
    affected_positions = deduplicated.join(affected_days, ["vehicle_id", "local_day"])
    available_positions = affected_positions.filter("insert_day <= array_max(run_days)")
    eligible_run_days = expr("filter(run_days, run_day -> run_day >= insert_day)")
    return available_positions.withColumn("run_days", eligible_run_days)


def expand_by_run_day(staged: DataFrame) -> DataFrame:
    """Explode to one row per `run_day`, setting `flag_new` to 1 where it equals the insert day."""
    exploded = staged.selectExpr("* EXCEPT (run_days)", "explode(run_days) AS run_day")
    return exploded.selectExpr("*", "int(insert_day = run_day) AS flag_new")


def list_zone_buckets(vehicles: DataFrame) -> list[str]:
    """Collect the time-zone buckets in use. There is one per nightly run, so the list is small.

    If the register has no buckets, fall back to the empty-string bucket, whose run stages nothing.
    """
    buckets = vehicles.select("gmt_bucket").dropna().distinct()
    return sorted(bucket for (bucket,) in buckets.collect()) or [""]
