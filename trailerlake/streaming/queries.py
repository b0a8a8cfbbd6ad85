"""Queries that run each stream to completion over its source tables and return the output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailerlake.plans.brakes.enrichment import ENRICHMENT_COLUMNS
from trailerlake.plans.brakes.jobs import FLAG_COLUMNS, event_table
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store
from trailerlake.streaming import (
    brakes,
    messages,
    partners,
    positions,
    routing,
    sensor_health,
    timelines,
    tires,
)


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery], *sources: DataFrame, **options
) -> Store:
    """Run a stream into a scratch store until all available input is processed."""
    store = Store.scratch(sources[0].sparkSession)
    start_query(
        *sources, store, store.checkpoint("stream"), interval=None, **options
    ).awaitTermination()
    return store


def _run_message_stream(
    spark: SparkSession, data_dir: str, *outputs: messages.OutputSpec
) -> Store:
    messages_df = Dataset(spark, data_dir).stream("position_messages")
    return _run_stream_to_completion(
        messages.start_message_stream, messages_df, outputs=outputs
    )


def _load_trailer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _run_message_stream(
        spark, data_dir, messages.TRAILER_POSITIONS, messages.NEW_VEHICLES
    )
    return positions.trailer_table(store).read()


def stream_message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route of each live message: TRAILER, TRACKER, or the reason it was excluded.

    Rejected messages are quarantined with their body and never fail the stream.
    """
    store = _run_message_stream(spark, data_dir, messages.ROUTES)
    return routing.route_table(store).read().drop("received_day")


def stream_trailer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live trailer positions with their motion, cause and power labels.

    Rows are deduplicated by vehicle and second, keeping the earliest message.
    """
    return _load_trailer_positions(spark, data_dir).select(
        *positions.BASIC_COLUMNS,
        "session_number",
        "owner_id",
        "motion_label",
        "cause_label",
        "power_label",
        "supply_voltage",
        "battery_percent",
    )


def stream_trailer_ebs_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load, infraction flags and wheel-speed difference per live trailer position.

    These values are zero unless the brake payload is `complete`.
    """
    return _load_trailer_positions(spark, data_dir).select(
        *positions.POSITION_KEY,
        "complete",
        "load_kg",
        "abs_towing",
        "abs_towed",
        "lateral_flag",
        "harsh_brake_flag",
        "towing_diff_pct",
        "vehicle_distance",
    )


def stream_trailer_sensor_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truck IDs, probe temperatures and tire thresholds per live trailer position.

    Each slot has its own column, which is null when the slot is unused.
    """
    return _load_trailer_positions(spark, data_dir).select(
        *positions.POSITION_KEY,
        *(f"truck_id_{slot}" for slot in range(positions.TRUCK_SLOTS)),
        *(f"truck_tag_{slot}" for slot in range(positions.TRUCK_SLOTS)),
        *(f"temperature_{slot}" for slot in range(positions.PROBE_SLOTS)),
        *positions.TIRE_SETTINGS,
        "device_position",
    )


def stream_tracker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live positions from simple trackers, which send no payloads.

    Rows are deduplicated by vehicle and second, keeping the earliest message.
    """
    store = _run_message_stream(
        spark, data_dir, messages.TRACKER_POSITIONS, messages.NEW_VEHICLES
    )
    return positions.tracker_table(store).read().drop("day")


def stream_vehicle_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle registered from the live topic, with its earliest message."""
    store = _run_message_stream(spark, data_dir, messages.NEW_VEHICLES)
    return positions.pending_vehicle_table(store).read()


def stream_tire_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live tire readings, deduplicated by vehicle, second and sensor.

    A retransmitted message adds only the sensors missing from earlier messages.
    """
    store = _run_message_stream(spark, data_dir, messages.TIRE_DETAILS)
    return tires.detail_table(store).read().drop("payload_no", "slot_no", "day")


def stream_tire_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerting messages: each tire payload's sensors by descending temperature.

    The messages are read back from the JSON files that the stream published.
    """
    store = _run_message_stream(spark, data_dir, messages.TIRE_MESSAGES)
    return tires.message_folder(store).read().drop("first_message_id")


def stream_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tire sensor's first and last seen times, position and first battery alert.

    `vehicle_last_seen` distinguishes an inactive sensor from a vehicle that stopped reporting.
    """
    store = _run_message_stream(spark, data_dir, messages.SENSOR_HEALTH)
    return sensor_health.read_sensor_health(store)


def tire_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tire sensors with a low battery or no readings for a day while the vehicle reported.

    Faults are derived from the sensor health table and exclude sensors already replaced.
    """
    store = _run_message_stream(spark, data_dir, messages.SENSOR_HEALTH)
    return sensor_health.detect_sensor_faults(sensor_health.read_sensor_health(store))


def stream_daily_tire_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum tire pressure and maximum tire temperature per vehicle and UTC day.

    A late message updates the row for its event date, regardless of the delay.
    """
    store = _run_message_stream(spark, data_dir, messages.TIRE_EXTREMES)
    return tires.daily_extreme_table(store).read().drop("first_message_id")


def stream_partner_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged notices of positions that a partner already received via another channel.

    There is one row per message with a device ID and a valid timestamp.
    """
    messages_df = Dataset(spark, data_dir).stream("partner_messages")
    return partners.notice_table(
        _run_stream_to_completion(partners.start_notice_stream, messages_df)
    ).read()


def stream_brake_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated braking events, each decoded from its earliest binary frame.

    Each event includes the start time, duration, speeds, altitude change and mean pressure.
    """
    store = _run_stream_to_completion(
        brakes.start_frame_stream, Dataset(spark, data_dir).stream("brake_frames")
    )
    return (
        event_table(store)
        .read()
        .drop(*ENRICHMENT_COLUMNS, *FLAG_COLUMNS, "message_day")
    )


def stream_brake_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return braking events enriched with vehicle and load by joining frame and position streams.

    A frame may arrive before or after its position, with any delay.
    """
    dataset = Dataset(spark, data_dir)
    sources = (
        dataset.stream("brake_frames"),
        dataset.stream("positions"),
        dataset.vehicles,
    )
    enriched_table = brakes.enriched_event_table(
        _run_stream_to_completion(brakes.start_enrichment_stream, *sources)
    )
    return enriched_table.read().select(
        "frame_id",
        "message_time",
        "vehicle_id",
        "customer_id",
        "load_kg",
        "towing_diff_pct",
    )


def stream_cumulative_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's daily distance and cumulative odometer, updated as positions arrive.

    A late position updates its event date and all subsequent days.
    """
    landed_df = Dataset(spark, data_dir).stream("positions")
    return timelines.read_live_odometer(
        _run_stream_to_completion(timelines.start_odometer_stream, landed_df)
    )


def stream_trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip segments, updated incrementally as positions arrive.

    A late position may start, extend, split or merge trips, including on subsequent days.
    """
    landed_df = Dataset(spark, data_dir).stream("positions")
    return timelines.read_live_trips(
        _run_stream_to_completion(timelines.start_trip_stream, landed_df)
    ).drop("day")
