"""Streams produce the same tables regardless of input batching, ordering and interruptions.

The edge-case dataset is shuffled, so later batches hold earlier offsets, duplicates and late rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import (
    append_file,
    at,
    to_message_body,
    frame,
    naive_timestamp,
    payloads,
    position,
    scored_vehicle,
    tires,
)
from tests.comparison import assert_same_rows, run_sql_definition, values
from tests.faults import stopped_before_commit
from tests.traffic import traffic_of
from trailerlake.plans.brakes.jobs import event_table, quarantine_table
from trailerlake.sources import tables as stored_tables
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store
from trailerlake.streaming import (
    brakes,
    messages,
    partners,
    positions,
    routing,
    runner,
    timelines,
)
from trailerlake.streaming import tires as live_tires
from trailerlake.streaming.sensor_health import read_sensor_health


@pytest.fixture
def replay(spark, store, tmp_path) -> Callable[..., Store]:
    """Replay tables through a stream in two halves, optionally failing and retrying the second."""
    source_dir = tmp_path / "topics"
    rows_by_table = generate_edge_case_tables()

    def run(start: Callable, *tables: str, stop_at: str | None = None) -> Store:
        def process_available() -> Store:
            restarted_store = Store(spark, store.root)
            sources = (Dataset(spark, source_dir).stream(table) for table in tables)
            checkpoint = restarted_store.checkpoint("test")
            query = start(
                *sources, store=restarted_store, checkpoint=checkpoint, interval=None
            )
            query.awaitTermination()
            return restarted_store

        for table in tables:
            append_file(source_dir, table, rows_by_table[table][0::2])
        process_available()
        for table in tables:
            append_file(source_dir, table, rows_by_table[table][1::2])
        if stop_at:
            with stopped_before_commit(stop_at):
                process_available()
        return process_available()

    return run


@pytest.fixture
def assert_defined(awkward_dir) -> Callable[[DataFrame, str], None]:
    def assert_matches_definition(actual_df: DataFrame, definition: str) -> None:
        expected = run_sql_definition(definition, awkward_dir)
        assert_same_rows(actual_df.select(*expected[0]), expected)

    return assert_matches_definition


def test_message_stream_outputs_match_sql_definitions(replay, assert_defined):
    store = replay(
        messages.start_message_stream, "position_messages", stop_at="sensor_health"
    )
    for get_table, definition in (
        (routing.route_table, "stream_message_routing"),
        (positions.trailer_table, "stream_trailer_positions"),
        (positions.trailer_table, "stream_trailer_ebs_values"),
        (positions.tracker_table, "stream_tracker_positions"),
        (positions.pending_vehicle_table, "stream_vehicle_registration"),
        (live_tires.detail_table, "stream_tire_details"),
        (live_tires.message_folder, "stream_tire_republish"),
        (live_tires.daily_extreme_table, "stream_daily_tire_extremes"),
    ):
        assert_defined(get_table(store).read(), definition)
    assert_defined(read_sensor_health(store), "stream_sensor_health")
    invalid_df = (
        routing.route_table(store).read().filter("route NOT IN ('TRAILER', 'TRACKER')")
    )
    rejected_df = routing.rejected_message_table(store).read()
    assert values(rejected_df, "message_id", "reason") == values(
        invalid_df, "message_id", "route"
    )


def test_failure_after_publishing_does_not_duplicate_tire_messages(
    replay, assert_defined
):
    start = partial(messages.start_message_stream, outputs=[messages.TIRE_MESSAGES])
    store = replay(start, "position_messages", stop_at="published_tire_messages")
    assert_defined(live_tires.message_folder(store).read(), "stream_tire_republish")


def test_tire_messages_are_published_once_to_custom_sender(store, dataset):
    body = to_message_body(position("05 10:00:00", payload_tpm=tires(800_000)))
    message_rows = [{"message_id": 1, "received_at": at("05 10:00:01"), "body": body}]
    batch_df = dataset(position_messages=message_rows).table("position_messages")
    sent_pressures = []
    for _ in range(2):
        live_tires.publish_tire_messages(
            store,
            routing.route_messages(batch_df, "payload_tpm"),
            send=lambda df: sent_pressures.extend(values(df, "min_pressure")),
        )
    assert sent_pressures == [800_000]


def test_notice_stream_writes_partner_positions_as_orc(replay, assert_defined):
    table = partners.notice_table(
        replay(partners.start_notice_stream, "partner_messages")
    )
    assert_defined(table.read(), "stream_partner_positions")
    assert all(file.endswith(".orc") for file in table.read().inputFiles())


def test_empty_notice_batch_writes_no_files(store, dataset):
    source_df = dataset().stream("partner_messages")
    partners.start_notice_stream(
        source_df, store, store.checkpoint("test"), None
    ).awaitTermination()
    assert not list(Path(store.root).rglob("part-*"))


def test_frame_stream_writes_events_and_quarantines_invalid_frames(
    replay, assert_defined
):
    store = replay(brakes.start_frame_stream, "brake_frames", stop_at="brake_events")
    assert_defined(event_table(store).read(), "stream_brake_frames")
    rejected_df = (
        quarantine_table(store)
        .read()
        .selectExpr("*", "length(payload) AS payload_length")
    )
    assert_defined(rejected_df, "brake_frame_quarantine")


def test_brake_enrichment_is_independent_of_arrival_order(
    replay, assert_defined, awkward
):
    start = partial(brakes.start_enrichment_stream, vehicles=awkward.vehicles)
    store = replay(start, "brake_frames", "positions", stop_at="live_enriched_brakings")
    assert_defined(brakes.enriched_event_table(store).read(), "stream_brake_enrichment")


def test_late_positions_correct_the_odometer(replay, assert_defined):
    store = replay(
        timelines.start_odometer_stream, "positions", stop_at="live_odometer_days"
    )
    assert_defined(timelines.read_live_odometer(store), "stream_cumulative_odometer")


def test_late_positions_correct_the_trips(replay, assert_defined):
    store = replay(timelines.start_trip_stream, "positions", stop_at="live_trip_days")
    assert_defined(timelines.read_live_trips(store), "stream_trip_segments")


def test_later_batch_continues_trip_from_previously_processed_day(
    spark, store, tmp_path
):
    for row in (position("05 23:58:00", cause=4), position("06 00:02:00")):
        append_file(tmp_path, "positions", [row])
        source_df = Dataset(spark, tmp_path).stream("positions")
        timelines.start_trip_stream(
            source_df, store, store.checkpoint("test")
        ).awaitTermination()

    begin_times = values(timelines.read_live_trips(store), "begin_time")
    assert begin_times == [
        naive_timestamp("05 23:58:00"),
        naive_timestamp("06 00:02:00"),
    ]


def make_position(vehicle_id: int, day: int, hour: int = 10) -> dict:
    """Build a position row with two tires, an axle load and an odometer of 100 * day + hour."""
    row = position(
        f"{day:02} {hour}:00:00",
        cause=4,
        veiculo=vehicle_id,
        odometro=100 * day + hour,
        payload_tpm=tires(800_000, 810_000),
        payload_ebs=payloads({"axle_load_sum_mean": 9000}),
    )
    row["pyaload_diag"]["header"]["owner_id"] = vehicle_id
    return row


def append_to_all_sources(source_dir: Path, rows: list[dict]) -> None:
    message_rows = [
        {
            "message_id": row["ingest_id"],
            "received_at": row["data_insert"],
            "body": to_message_body(row),
        }
        for row in rows
    ]
    append_file(source_dir, "position_messages", message_rows)
    append_file(source_dir, "positions", rows)
    append_file(source_dir, "brake_frames", list(map(frame, rows)))


@pytest.mark.parametrize("stream", ["sensors", "odometer", "trips", "brakings"])
def test_single_message_does_not_reprocess_full_history(
    spark, store, dataset, tmp_path, stream
):
    vehicle_ids, days = range(1, 41), range(1, 26)
    vehicles_df = dataset(vehicles=list(map(scored_vehicle, vehicle_ids))).vehicles
    outputs = [messages.SENSOR_HEALTH, messages.TIRE_EXTREMES]
    start, *sources = {
        "sensors": (
            partial(messages.start_message_stream, outputs=outputs),
            "position_messages",
        ),
        "odometer": (timelines.start_odometer_stream, "positions"),
        "trips": (timelines.start_trip_stream, "positions"),
        "brakings": (
            partial(brakes.start_enrichment_stream, vehicles=vehicles_df),
            "brake_frames",
            "positions",
        ),
    }[stream]

    def ingest_batch(rows: list[dict]) -> None:
        append_to_all_sources(tmp_path, rows)
        source_dfs = map(Dataset(spark, tmp_path).stream, sources)
        start(
            *source_dfs, store=store, checkpoint=store.checkpoint("test")
        ).awaitTermination()

    ingest_batch(
        [make_position(vehicle_id, day) for vehicle_id in vehicle_ids for day in days]
    )
    with traffic_of(store) as io_stats:
        ingest_batch([make_position(7, days[-1], hour=11)])
    assert 0 < sum(io_stats.written.values()) <= 4
    assert sum(io_stats.opened.values()) <= (
        0 if stream == "sensors" else 4 * len(vehicle_ids) + 2
    )


def test_out_of_order_days_accumulate_from_preceding_day(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_APPENDS", 1)
    readings_by_day = {10: 50, 20: None, 25: 60, 15: 5, 5: 70}
    for day, reading in readings_by_day.items():
        append_file(
            tmp_path, "positions", [position(f"{day:02} 10:00:00", odometro=reading)]
        )
        source_df = Dataset(spark, tmp_path).stream("positions")
        timelines.start_odometer_stream(
            source_df, store, store.checkpoint("test")
        ).awaitTermination()
        store.compact()
    assert values(timelines.read_live_odometer(store), "closing_total") == [
        70,
        120,
        125,
        180,
    ]


def test_compaction_after_each_batch_preserves_sensor_health(
    replay, assert_defined, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_APPENDS", 0)
    monkeypatch.setattr(runner, "BATCHES_BETWEEN_COMPACTIONS", 1)
    start = partial(messages.start_message_stream, outputs=[messages.SENSOR_HEALTH])
    assert_defined(
        read_sensor_health(replay(start, "position_messages")), "stream_sensor_health"
    )
