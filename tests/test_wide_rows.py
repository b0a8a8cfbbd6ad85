"""Check that jobs minimize shuffles of the wide, nested position rows."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import SparkSession

from tests.builders import at, payloads, position, make_request, tires, make_vehicle
from tests.comparison import assert_same_rows, get_physical_plan, values
from tests.shuffles import count_shuffled_rows, count_sorts
from trailerlake.periods import VALID_DATE_RANGE, ONE_DAY
from trailerlake.plans.bi.tables import sensor_rows
from trailerlake.plans.bi.windows import TumblingWindows
from trailerlake.plans.monitoring.queries import monitoring_document
from trailerlake.plans.positions import jobs as loading
from trailerlake.plans.positions.staging import staged_positions
from trailerlake.plans.reports.monitoring import MONITORING_REPORT
from trailerlake.plans.reports.report import ReportData
from trailerlake.plans.trips import sensors
from trailerlake.plans.trips.jobs import TripRun, get_run_inputs, trip_detail_table
from trailerlake.plans.trips.segments import MOTION, tagged_timeline
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.positions import timeline
from trailerlake.sources.tables import Store


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def fleet(dataset) -> Dataset:
    """Create 20 synthetic positions, one duplicate, and three report requests covering them all."""
    records = [
        position(f"05 10:{n:02}:00", MOTION, payload_tpm=tires(n)) for n in range(20)
    ]
    requests = [
        make_request(n, "MONITORING", "05 00:00:00", "06 00:00:00") for n in range(3)
    ]
    vehicles = [make_vehicle(timezone="Europe/Paris")]
    return dataset(
        positions=records + records[-1:], vehicles=vehicles, report_requests=requests
    )


def test_trip_details_keep_first_arrival_per_second_in_one_shuffle(cluster, dataset):
    records = [
        position(f"05 10:0{n // 2}:00", MOTION, payload_tpm=tires(n)) for n in range(6)
    ]
    positions = Dataset(
        cluster, dataset(positions=records[::-1] + records[:1]).folder
    ).positions
    df = sensors.with_detail_inputs(tagged_timeline(positions), positions)
    assert count_shuffled_rows(df, "pressure") == 7
    pressures = df.selectExpr("payload_tpm[0].content.sensors[0].pressure AS pressure")
    assert values(pressures, "pressure") == [0, 2, 4]


def test_detail_job_shuffles_and_sorts_sensor_arrays_once(cluster, fleet, monkeypatch):
    positions = Dataset(cluster, fleet.folder).positions
    store = Store.scratch(cluster)
    written = []
    table = trip_detail_table(store)
    monkeypatch.setattr(
        table, "replace_partitions", lambda df, *_, **__: written.append(df)
    )
    TripRun(
        store, timeline(positions, *get_run_inputs()), VALID_DATE_RANGE
    ).write_sensor_details(positions)
    (df,) = written
    assert count_shuffled_rows(df, "pressure") == 21
    assert count_sorts(df, "pressure") == 1
    assert values(df, "pressure") == list(range(20))


def test_detail_partitions_balance_skewed_vehicle_and_span_few_days(spark, dataset):
    cores = spark.sparkContext.defaultParallelism
    days = (5, 6, 7)
    offsets = [timedelta(seconds=n) for n in range(4 * cores)]
    records = [
        position(at(f"0{day} 10:00:00") + offset, MOTION)
        for day in days
        for offset in offsets
    ]
    positions = dataset(positions=records).positions
    df = sensors.build_sensor_details(
        tagged_timeline(positions), len(records), positions
    )
    assignments = df.selectExpr("spark_partition_id() AS task", "day").collect()
    assert Counter(task for task, _ in assignments) == dict.fromkeys(range(cores), 12)
    assert len(set(assignments)) < cores + len(days)


def test_cached_trip_timeline_excludes_tire_arrays(fleet):
    assert "payload_tpm" not in get_physical_plan(
        timeline(fleet.positions, *get_run_inputs())
    )


def test_monitoring_documents_shuffle_only_duplicate_positions(spark, fleet):
    documents = monitoring_document(spark, fleet.folder)
    assert 1 <= count_shuffled_rows(documents, "ingest_id") <= 2
    assert documents.count() == 20


def test_report_document_is_shuffled_once_regardless_of_request_count(cluster, fleet):
    data = Dataset(cluster, fleet.folder)
    df = MONITORING_REPORT.build(data.table("report_requests"), ReportData(data))
    assert 20 <= count_shuffled_rows(df, "TirePressure") <= 21
    assert len(df.collect()) == 60


def test_detail_partitions_scale_with_position_count_in_multiples_of_cores(
    spark, fleet
):
    cores = spark.sparkContext.defaultParallelism
    tagged_df = tagged_timeline(fleet.positions, *sensors.DETAIL_INPUTS)
    for position_count, tasks_per_core in (
        (0, 1),
        (2 * cores * sensors.DETAIL_POSITIONS_PER_TASK + 1, 3),
    ):
        plan = get_physical_plan(
            sensors.build_sensor_details(tagged_df, position_count)
        )
        assert f", {tasks_per_core * cores}), REPARTITION_BY_NUM" in plan


def test_load_shuffles_only_duplicate_positions_before_write(cluster, store, fleet):
    data = Dataset(cluster, fleet.folder)
    table = loading.position_table(store)
    df = loading.find_new_positions(table, data.positions, data.vehicles)
    assert 1 <= count_shuffled_rows(df, "pressure") <= 2
    assert df.count() == 20


def test_load_returns_same_rows_when_vehicles_exceed_broadcast_limit(
    store, fleet, monkeypatch
):
    initial_df = fleet.table("positions").filter("minute(data_insert) < 5")
    table = loading.load_landed_positions(store, initial_df, fleet.vehicles)
    broadcast_result = loading.find_new_positions(
        table, fleet.positions, fleet.vehicles
    )
    monkeypatch.setattr(loading, "MAX_BROADCAST_VEHICLES", 0)
    assert_same_rows(
        loading.find_new_positions(table, fleet.positions, fleet.vehicles),
        broadcast_result,
    )
    assert values(broadcast_result, "zone_slug") == ["Europe-Paris"] * 15


def test_staging_shuffles_only_duplicate_positions(fleet):
    staged_df = staged_positions(
        fleet.local_positions, fleet.vehicles, ["ZERO"], fleet.insert_days
    )
    assert 1 <= count_shuffled_rows(staged_df, "pressure") <= 2
    assert staged_df.count() == 20


def test_sensor_deduplication_shuffles_only_positions_in_same_second(dataset):
    def make_wsn_payload(*temperatures: int) -> dict:
        assets = [{"id": 9, "status": status} for status in ("active", "lost")]
        return {
            "vid": assets,
            "tes": [{"temperature": value} for value in temperatures],
            "dos": [],
        }

    distinct_seconds = [
        position(f"05 10:0{n}:00", payload_wsn=payloads(make_wsn_payload(1, 1)))
        for n in range(10)
    ]
    same_second = [
        position(
            "05 11:00:00",
            payload_wsn=payloads(make_wsn_payload(2, 3), make_wsn_payload(3, 4)),
        ),
        position("05 11:00:00", payload_wsn=payloads(make_wsn_payload(4, 5))),
    ]
    data = ReportData(
        dataset(positions=distinct_seconds + same_second, vehicles=[make_vehicle()])
    )
    df = sensor_rows(data, TumblingWindows(at("05 00:00:00"), ONE_DAY))
    assert count_shuffled_rows(df, "probe_temperature") == 4
    assert values(df, "probe_temperature") == [1] * 10 + [2, 3, 4, 5]
