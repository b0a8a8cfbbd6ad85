"""End-to-end CLI tests in which jobs read the tables written by upstream jobs."""

from __future__ import annotations

import json
import uuid

import pytest

from tests.builders import (
    at,
    to_message_body,
    payloads,
    position,
    make_request,
    tires,
    make_vehicle,
)
from tests.comparison import values
from trailerlake.cli import main
from trailerlake.plans.bi import jobs as bi
from trailerlake.plans.brakes.jobs import event_table
from trailerlake.plans.nightly.jobs import run_metrics_table
from trailerlake.plans.positions.jobs import position_table
from trailerlake.plans.trips.jobs import stop_move_table, trip_table
from trailerlake.sources.topics import Kafka
from trailerlake.streaming.brakes import enriched_event_table

COMMANDS = """
    load-positions --landed 2024-03-05
    export-days --days 2024-03-01..2024-03-31 --folder {root}/backup
    restore-days --days 2024-03-05 --folder {root}/backup
    stream notices
    merge-delivered --days 2024-03-05
    feed-warehouse --days 2024-03-05 --now 2024-03-06
    daily-trips --days 2024-03-05
    nightly --days 2024-03-05 --buckets ZERO
    customer-vehicles
    stream frames
    stream brakings
    score-brakes --days 2024-03-01..2024-03-05
    serve-reports --now 2024-04-01
    extract-bi --since 2024-03-05 --now 2024-03-12
    trim-log
    list-unused
    query firmware_release
"""


def run_commands(store, data, *commands: str) -> None:
    for command in commands:
        main([*command.split(), "--data", data.folder, "--store", store.root])


def make_short_trips(*days: int) -> list[dict]:
    """Build one two-position trip per day, coupled to truck 77 and adding 10 to the odometer."""
    coupling_payload = payloads({"vid": [{"index": 0, "id": 77, "status": "active"}]})
    return [
        position(
            f"{day:02} 10:0{step}:00",
            cause,
            odometro=10 * (trip_index + step),
            payload_wsn=coupling_payload,
        )
        for trip_index, day in enumerate(days)
        for step, cause in enumerate([4, 10])
    ]


def test_run_backfills_missed_days_in_every_table(store, dataset):
    data = dataset(positions=make_short_trips(1, 5, 20), vehicles=[make_vehicle()])
    jobs = ("daily-trips", "feed-warehouse --now 2024-03-21", "nightly --buckets ZERO")
    commands = (f"{job} --days 2024-03-{day}" for day in ("01", "20") for job in jobs)
    run_commands(store, data, "load-positions", *commands)

    for table, day_column in (
        (trip_table(store), "day"),
        (stop_move_table(store), "day"),
        (store.partitioned("warehouse_positions", "run_day"), "run_day"),
        (store.partitioned("warehouse_sensors", "run_day"), "run_day"),
        (store.versioned("rfms_positions", "received_day"), "received_day"),
        (run_metrics_table(store), "run_day"),
    ):
        days_df = table.read().selectExpr(f"day({day_column}) AS number").distinct()
        assert values(days_df, "number") == [1, 5, 20], table.path
    assert values(stop_move_table(store).read(), "truck_id", "odometer")[-1] == (77, 30)


def test_reports_derive_trips_and_distance_for_unprocessed_days(store, dataset):
    data = dataset(
        positions=make_short_trips(1, 3, 5),
        vehicles=[make_vehicle()],
        report_requests=[
            make_request(1, "STATUS", "04 00:00:00", "06 00:00:00"),
            make_request(2, "STATUS", "02 00:00:00", "06 00:00:00"),
        ],
    )
    report_commands = (
        "serve-reports --now 2024-04-01",
        "extract-bi --since 2024-03-01 --now 2024-03-12",
    )
    run_commands(
        store, data, "load-positions", "daily-trips --days 2024-03-03", *report_commands
    )

    assert values(store.versioned("report_requests").read(), "row_count") == [1, 2]
    assert [
        end.day for end in values(bi.STATUS_TABLE.open(store).read(), "end_time")
    ] == [1, 3, 5]
    assert set(values(bi.INDEX_TABLE.open(store).read(), "total_metres")) == {3000}


def test_publishes_tire_messages_to_kafka_topic(store, dataset, monkeypatch):
    published = []

    def fake_publish(_kafka, rows, topic, key):
        published.extend((topic, *row) for row in values(rows, key, "min_pressure"))

    monkeypatch.setattr(Kafka, "publish", fake_publish)
    body = to_message_body(position("05 10:00:00", payload_tpm=tires(800_000)))
    messages = [{"message_id": 1, "received_at": at("05 10:00:01"), "body": body}]
    command = "stream messages --publish-tires broker.example:9092 tires"
    run_commands(store, dataset(position_messages=messages), command)
    assert published == [("tires", 1, 800_000)]


def test_reads_source_table_from_catalog(spark, store, dataset):
    vehicles_df = dataset(vehicles=[make_vehicle(timezone="Europe/Paris")]).vehicles
    vehicles_df.selectExpr("'unused' AS remark", "*").createOrReplaceTempView(
        "register"
    )
    path_args = [
        "--data",
        dataset(positions=[position("05 10:00:00")]).folder,
        "--store",
        store.root,
    ]
    main(["load-positions", *path_args, "--table", "vehicles", "register"])
    assert values(position_table(store).read(), "local_time") == ["2024-03-05 11:00:00"]
    with pytest.raises(ValueError, match="no source table named trucks"):
        main(["load-positions", *path_args, "--table", "trucks", "register"])


def test_reprocessed_report_request_includes_late_rows(store, dataset):
    data = dataset(
        positions=[
            position("05 10:00:00"),
            position("05 11:00:00", data_insert=at("07 09:00:00")),
        ],
        vehicles=[make_vehicle()],
        report_requests=[
            make_request(request_id, "INDEX", "05 09:00:00", None)
            for request_id in (1, 2)
        ],
    )
    for command in (
        "load-positions --landed 2024-03-05",
        "serve-reports",
        "load-positions --landed 2024-03-05..2024-03-07",
        "serve-reports --again 2",
    ):
        main([*command.split(), "--data", data.folder, "--store", store.root])

    requests_df = store.versioned("report_requests").read()
    assert values(requests_df, "request_id", "row_count") == [(1, 1), (2, 2)]


def test_writes_query_result_to_catalog(spark, store, dataset):
    path_args = [
        "--data",
        dataset(vehicles=[make_vehicle()]).folder,
        "--store",
        store.root,
    ]
    main(["query", "vehicle_dimension", *path_args, "--into", "devices"])
    assert values(spark.table("devices"), "device_name") == ["LDL_CRCU1_S1"]


def test_nightly_command_requires_buckets():
    with pytest.raises(SystemExit):
        main(["nightly", "--days", "2024-03-05", "--data", "in", "--store", "out"])
