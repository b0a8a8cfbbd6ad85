"""Scalability tests for jobs on a large cluster, where no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.builders import position, make_request, make_vehicle
from tests.comparison import get_physical_plan, values
from trailerlake.execution import materialize
from trailerlake.periods import DayRange
from trailerlake.plans.brakes import scoring
from trailerlake.plans.brakes.kinematics import kinematics_from_frames
from trailerlake.plans.conduct.infractions import (
    infractions,
    get_monitored_speed_limits,
)
from trailerlake.plans.control.run_log import get_latest_runs
from trailerlake.plans.monitoring.document import with_text_document
from trailerlake.plans.odometer import totals
from trailerlake.plans.positions import jobs as position_jobs
from trailerlake.plans.register.vehicles import of_vehicles
from trailerlake.plans.reports.report import ReportData, filter_undelivered
from trailerlake.plans.reports.requests import join_to_requests
from trailerlake.plans.tires.readings import compute_daily_extremes
from trailerlake.plans.trips import segments, sensors, summaries
from trailerlake.session import configure
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.positions import (
    filter_by_event_days,
    filter_incremental_window,
    timeline,
    with_time_zone,
)
from trailerlake.sources.tables import Store
from trailerlake.streaming.routing import route_messages


def odometer_days(data: Dataset) -> DataFrame:
    return totals.summarize_odometer_days(timeline(data.positions, totals.READING_EXPR))


def trip_brakes(data: Dataset) -> DataFrame:
    metrics = summaries.brake_metrics()
    return summaries.summarize(
        segments.tagged_timeline(data.positions, *metrics.inputs), metrics
    )


def trip_probes(data: Dataset) -> DataFrame:
    return sensors.summarize_probes(
        segments.tagged_timeline(data.positions, *sensors.SENSOR_INPUTS)
    )


def tire_days(data: Dataset) -> DataFrame:
    return compute_daily_extremes(data.local_positions, data.vehicles)


def driving_infractions(data: Dataset) -> DataFrame:
    limits_df = get_monitored_speed_limits(data.vehicles, data.table("usage_policies"))
    return infractions(data.positions, limits_df)


def brakings(data: Dataset) -> DataFrame:
    frames_df = data.table("brake_frames")
    versions_df = data.table("vehicle_versions")
    return kinematics_from_frames(frames_df, data.positions, data.vehicles, versions_df)


def requested_alerts(data: Dataset) -> DataFrame:
    alerts_df = data.table("raised_alerts").withColumnRenamed(
        "raised_at", "reported_time"
    )
    return join_to_requests(alerts_df, data.table("report_requests"))


def latest_process_runs(data: Dataset) -> DataFrame:
    return get_latest_runs(data.table("process_runs"))


def routes(data: Dataset) -> DataFrame:
    return route_messages(data.table("position_messages"))


def documents(data: Dataset) -> DataFrame:
    return with_text_document(data.positions)


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def test_duplicates_are_dropped_before_shuffle(cluster, sample_dir):
    plan = get_physical_plan(timeline(Dataset(cluster, sample_dir).positions))
    assert "row_number(), 1, Partial" in plan


def test_incremental_runs_prune_position_partitions(store, dataset):
    data = dataset(positions=[position("05 10:00:00")])
    day = DayRange.parse("2024-03-20")
    table = position_jobs.load_landed_positions(
        store, data.table("positions"), data.vehicles
    )
    stored_df = position_jobs.read_positions(table)
    for df, first_day in (
        (filter_by_event_days(stored_df, day), "19"),
        (filter_incremental_window(stored_df, day), "15"),
    ):
        filter_pattern = rf"PartitionFilters: .*local_day#\d+ >= 2024-03-{first_day}"
        assert re.search(filter_pattern, get_physical_plan(df))


def test_load_shuffles_nested_rows_once_before_write(cluster, store, dataset):
    data = Dataset(cluster, dataset(positions=[position("05 10:00:00")]).folder)
    landed_df = data.table("positions")
    cluster_store = Store(cluster, store.root)
    table = position_jobs.load_landed_positions(cluster_store, landed_df, data.vehicles)
    plan = get_physical_plan(
        position_jobs.find_new_positions(table, data.positions, data.vehicles)
    )
    (shuffle,) = re.findall(r"\) Exchange\nInput .*payload_tpm.*\n(.*)", plan)
    assert "hashpartitioning(ingest_id" in shuffle


def test_disjoint_requests_read_only_relevant_partitions_and_vehicles(store, dataset):
    data = dataset(
        positions=[
            position(f"{d:02} 10:00:00", veiculo=v) for d in (3, 15, 28) for v in (1, 2)
        ],
        vehicles=[make_vehicle(1), make_vehicle(2, partner_id=6)],
        report_requests=[
            make_request(1, "INDEX", "03 01:00:00", "03 23:00:00"),
            make_request(2, "INDEX", "28 01:00:00", "28 23:00:00", partner_id=6),
        ],
    )
    table = position_jobs.load_landed_positions(
        store, data.table("positions"), data.vehicles
    )
    report_data = ReportData(data, position_jobs.read_positions(table))
    df = report_data.requested_positions(data.table("report_requests"))
    (partition_filters,) = re.findall("PartitionFilters: .*", get_physical_plan(df))
    assert re.findall(r"2024-03-(\d\d)", partition_filters) == [
        "02",
        "03",
        "04",
        "27",
        "28",
        "29",
    ]
    assert [
        (vehicle_id, day.day) for vehicle_id, day in values(df, "vehicle_id", "day")
    ] == [(1, 3), (2, 28)]


def largest_task_share(df: DataFrame) -> float:
    counts = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "join",
    [
        with_time_zone,
        of_vehicles,
        lambda df, devices_df: filter_undelivered(df, devices_df, "id"),
    ],
    ids=["outer", "semi", "inner"],
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    # Scale down the AQE thresholds for splitting skewed partitions to match the test data.
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = session.range(300_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS vehicle_id", "md5(string(id)) AS payload"
    )
    vehicles_df = session.range(1000).selectExpr(
        "id AS vehicle_id", "'UTC' AS timezone", "-id - 1 AS delivered_until"
    )
    # Spark measures skew in bytes, so keep the payload column through the join, as real jobs do.
    assert largest_task_share(materialize(join(skewed_df, vehicles_df))) < 0.15


def test_single_vehicle_trip_segmentation_is_distributed_across_tasks(cluster):
    positions_df = cluster.range(0, 30 * 86_400, 600).selectExpr(
        "1L AS vehicle_id",
        "id AS ingest_id",
        "timestamp_seconds(id) AS position_time",
        "to_date(position_time) AS day",
        f"{segments.MOTION} AS cause",
        "2 AS vehicle_motion",
        "id AS gnss_distance",
        "true AS power_source",
        "2 AS can_activity",
    )
    days_df = segments.plan_days(timeline(positions_df, *segments.RULE_INPUTS))
    assert largest_task_share(days_df) < 0.25


def test_single_vehicle_brake_windows_are_distributed_across_tasks(cluster):
    events_df = cluster.range(30_000).selectExpr(
        "1L AS vehicle_id",
        "id AS frame_id",
        "timestamp_seconds(id) AS message_time",
        "timestamp_seconds(id) AS brake_time",
        *(
            f"1D AS {name}"
            for name in ("pressure_bar", "brake", *scoring.LAST_EVENT_COLUMNS)
        ),
    )
    windows_df = scoring.build_rolling_windows(scoring.number_events(events_df))
    assert windows_df.count() == 30_000 - 199
    assert largest_task_share(windows_df) < 0.25
