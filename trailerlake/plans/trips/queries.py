"""Trip queries. A trip is identified by `vehicle_id` and `begin_time`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.execution import materialize
from trailerlake.functions.lists import project_fields
from trailerlake.periods import (
    VALID_DATE_RANGE,
    SNAPSHOT_TIME,
    DayRange,
    split_backfill_and_recent,
)
from trailerlake.plans.odometer.totals import READING_EXPR, summarize_odometer_days
from trailerlake.plans.positions.facts import TRUCK_COLUMNS, TRUCK_INPUT_EXPR
from trailerlake.plans.trips import jobs, sensors, summaries
from trailerlake.plans.trips.cold_chain import DEVIATION_INPUT, detect_excursions
from trailerlake.plans.trips.coupling import compute_coupling_periods
from trailerlake.plans.trips.episodes import (
    STOP_MOVE_INPUTS,
    UNIT_STATE,
    compute_daily_totals,
    compute_episode_totals,
)
from trailerlake.plans.trips.segments import (
    RULE_INPUTS,
    TRIP,
    find_trips,
    filter_trip_rows,
    tagged_timeline,
)
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.positions import cached_timeline, timeline
from trailerlake.sources.tables import Store


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's start time, end time, end cause and position count.

    A trip starts on a motion message. It ends on a standstill, a message gap, a GNSS distance
    reset, a transport mode or power change, a safety message or the last message of the day.
    """
    return find_trips(Dataset(spark, data_dir).positions).drop("day")


def trip_stop_move_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each timeline position as stopped or moving, splitting each day into episodes.

    Each row includes its episode number and the minutes and kilometres to the next position.
    """
    return _build_stop_move_rows(spark, data_dir).drop(
        "day", "powered", *UNIT_STATE, *TRUCK_COLUMNS
    )


def stop_move_episode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop/move episode with its location, minutes and kilometres.

    Episodes cover the full vehicle-day and show where trailers are idle.
    """
    return compute_episode_totals(_build_stop_move_rows(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip with its mode, locations, distance, duration and average speed."""
    positions = Dataset(spark, data_dir).positions
    with cached_timeline(
        positions, *RULE_INPUTS, *summaries.route().inputs
    ) as timeline_df:
        return (
            jobs.TripRun(Store.scratch(spark), timeline_df, VALID_DATE_RANGE)
            .write_trips()
            .read()
            .drop("day")
        )


def trip_sensor_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened trip sensor values for tools that cannot read nested arrays.

    Each trip position has one row per combination of tire slot, cargo probe and asset slot.
    """
    positions = Dataset(spark, data_dir).positions
    table = _create_full_run(positions).write_sensor_details(positions)
    return table.read().select(
        "vehicle_id",
        "begin_time",
        "end_time",
        "position_time",
        "device_serial",
        "sensor_index",
        "sensor_id",
        "pressure",
        "temperature",
        "probe_index",
        "probe_temperature",
        "asset_index",
        "asset_id",
        "asset_tag",
        "axle_load",
        "altitude",
    )


def trip_cargo_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfiltered cargo probe temperatures per trip position for cold-chain auditing."""
    return (
        _create_full_run(Dataset(spark, data_dir).positions)
        .write_cargo_temperatures()
        .read()
    )


def trip_last_position_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle-day's last position, which the next run uses for trip carry-over."""
    with cached_timeline(
        Dataset(spark, data_dir).positions, *RULE_INPUTS, READING_EXPR
    ) as timeline_df:
        run = jobs.TripRun(Store.scratch(spark), timeline_df, VALID_DATE_RANGE)
        return run.write_last_positions(summarize_odometer_days(timeline_df)).read()


def daily_trip_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per vehicle: positions, episodes, trips, minutes and kilometres.

    Runs the daily pipeline as a backfill and then incrementally, and aggregates its output tables.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    for days in split_backfill_and_recent(SNAPSHOT_TIME):
        jobs.run_daily_chain(store, dataset.positions, dataset.vehicles, days)
    return compute_daily_totals(
        jobs.stop_move_table(store).read(), jobs.trip_table(store).read()
    )


def truck_coupling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trailer's coupling periods with truck, time range, distance and other assets.

    Reads the stop/move table after three runs of the daily pipeline. The second run requests only
    20 March, so it must catch up on the days since the first run.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    for days in (
        f"{VALID_DATE_RANGE.first}..2024-03-01",
        "2024-03-20",
        f"2024-03-21..{VALID_DATE_RANGE.last}",
    ):
        jobs.run_daily_chain(
            store, dataset.positions, dataset.vehicles, DayRange.parse(days)
        )
    return compute_coupling_periods(jobs.stop_move_table(store).read())


def cold_chain_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods within trips when a cooling compartment was over one degree off setpoint."""
    return detect_excursions(
        tagged_timeline(Dataset(spark, data_dir).positions, DEVIATION_INPUT)
    )


def trip_ebs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brake and stability system activation counts and the average load per trip."""
    return _build_trip_summary(spark, data_dir, summaries.brake_metrics())


def trip_power_climb_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's power supply, start/end battery state and ascent/descent in metres."""
    return _build_trip_summary(spark, data_dir, summaries.power_and_climb_metrics())


def trip_tire_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last, min and max pressure and temperature per trip and tire.

    A sensor that was moved to another slot during a trip has a row for each slot.
    """
    return sensors.summarize_tires(_build_sensor_timeline(spark, data_dir)).drop("day")


def trip_probe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first, min and max temperature above 0 degrees Celsius per trip and cargo probe."""
    return sensors.summarize_probes(_build_sensor_timeline(spark, data_dir)).drop("day")


def trip_asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupled trucks and assets per trip and slot, with the last tag and battery status."""
    return sensors.summarize_assets(_build_sensor_timeline(spark, data_dir)).drop("day")


def trip_status_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip with the status report's tire, receiver, probe and asset arrays."""
    tires = project_fields(
        "tires",
        "sensor",
        "tire_position",
        "first_pressure",
        "last_pressure",
        "min_pressure",
        "max_pressure",
        "min_temperature",
        "max_temperature",
    )
    assets = project_fields("assets", "slot", "asset", "tag", "battery_status")
    tagged_df = materialize(filter_trip_rows(_build_sensor_timeline(spark, data_dir)))
    trips = tagged_df.filter("position_time = begin_time").select(TRIP)
    sensor_lists = sensors.with_sensor_lists(trips, tagged_df).drop("day")
    return sensor_lists.withColumns({"tires": tires, "assets": assets})


def _create_full_run(positions: DataFrame) -> jobs.TripRun:
    """Create a run for writing one table, leaving the timeline uncached to allow column pruning."""
    timeline_df = timeline(positions, *jobs.get_run_inputs())
    return jobs.TripRun(
        Store.scratch(positions.sparkSession), timeline_df, VALID_DATE_RANGE
    )


def _build_stop_move_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    with cached_timeline(
        dataset.positions, *RULE_INPUTS, *STOP_MOVE_INPUTS, TRUCK_INPUT_EXPR
    ) as timeline_df:
        run = jobs.TripRun(Store.scratch(spark), timeline_df, VALID_DATE_RANGE)
        return run.write_stop_move(
            summarize_odometer_days(timeline_df), dataset.vehicles
        ).read()


def _build_trip_summary(
    spark: SparkSession, data_dir: str, metric_group: summaries.MetricGroup
) -> DataFrame:
    tagged_df = tagged_timeline(
        Dataset(spark, data_dir).positions, *metric_group.inputs
    )
    return summaries.summarize(tagged_df, metric_group).drop("day")


def _build_sensor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_timeline(Dataset(spark, data_dir).positions, *sensors.SENSOR_INPUTS)
