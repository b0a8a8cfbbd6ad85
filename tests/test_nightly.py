"""Tests for the nightly pipeline with late-arriving data."""

from __future__ import annotations

from datetime import date

from tests.builders import at, position, tires, make_vehicle
from tests.comparison import values
from tests.faults import stopped_before_commit
from trailerlake.periods import DayRange
from trailerlake.plans.conduct.jobs import infraction_table
from trailerlake.plans.control.run_log import RunLog
from trailerlake.plans.nightly import jobs
from trailerlake.plans.positions.jobs import staging_table
from trailerlake.plans.positions.queries import zone_staging
from trailerlake.plans.tires.jobs import daily_tire_table, tire_detail_table


def test_late_position_updates_daily_aggregates_and_retry_adds_no_duplicates(
    store, dataset
):
    speeding_fields = {"velocidade": 95}
    data = dataset(
        positions=[
            position(
                "05 10:00:00",
                payload_tpm=tires(800_000),
                odometro=100,
                **speeding_fields,
            ),
            position(
                "05 11:00:00",
                data_insert=at("07 09:00:00"),
                payload_tpm=tires(700_000, 0),
                odometro=350,
                **speeding_fields,
            ),
        ],
        vehicles=[make_vehicle(services=["WEB_CCA", "WEB_SEG_TPMS"], group_id=3)],
        usage_policies=[
            {"policy_id": 1, "restriction_type": 1, "limit_value": 80, "group_id": 3}
        ],
    )

    def run_nightly(day: str) -> None:
        inputs = (data.local_positions, data.vehicles, data.table("usage_policies"))
        jobs.run_nightly_chain(store, *inputs, ["ZERO"], DayRange.parse(day))

    def read_daily_tire_stats() -> list:
        return values(daily_tire_table(store).read(), "min_pressure", "distance_km")

    run_nightly("2024-03-05")
    with stopped_before_commit("tire_days"):
        run_nightly("2024-03-07")
    assert read_daily_tire_stats() == [(800_000, 0.0)]
    assert RunLog(store, jobs.PROCESS).runs().count() == 1
    run_nightly("2024-03-07")

    assert read_daily_tire_stats() == [(700_000, 25.0)]
    assert values(jobs.infraction_day_table(store).read(), "infraction_count") == [2]
    assert infraction_table(store).read().count() == 2
    assert tire_detail_table(store).read().count() == 3
    metrics_df = jobs.run_metrics_table(store).read()
    assert values(
        metrics_df, "run_day", "staged_positions", "new_infractions", "new_readings"
    ) == [
        (date(2024, 3, 5), 1, 1, 1),
        (date(2024, 3, 7), 2, 1, 2),
    ]
    assert (
        not staging_table(store).partitions()
        and not staging_table(store).unused_folders()
    )


def test_staging_is_empty_when_vehicles_have_no_bucket(spark, dataset):
    data = dataset(
        positions=[position("05 10:00:00")], vehicles=[make_vehicle(gmt_bucket=None)]
    )
    assert zone_staging(spark, data.folder).isEmpty()
