"""Tests for trip rules, carry-over across midnight, the odometer and the daily pipeline."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.builders import at, naive_timestamp, payloads, position
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    run_sql,
    values,
)
from tests.faults import stopped_before_commit
from trailerlake.definitions import build_sql_with_definitions
from trailerlake.periods import VALID_DATE_RANGE, DayRange
from trailerlake.plans.control.carried_state import StateSnapshots
from trailerlake.plans.odometer import jobs as odometer
from trailerlake.plans.positions.facts import TRUCK_COLUMNS
from trailerlake.plans.trips import episodes, jobs, queries, segments, summaries
from trailerlake.sources.positions import timeline

MOTION, UNMOTION, MOVING, SAFETY = 4, 5, 10, 11
POWERED = {"power_source": True}
COUPLED = {"power_source": True, "can_activity": 2}

# Each case pairs input rows (offset in seconds, cause, diagnostics) with
# expected trips (start offset, end offset, end cause).
RULE_CASES = {
    "standing for five minutes": (
        [(0, MOTION), (10, UNMOTION), (200, UNMOTION), (309, 1), (310, 1), (320, 1)],
        [(0, 310, "UNMOTION")],
    ),
    "moving again clears the standstill": (
        [(0, MOTION), (10, UNMOTION), (400, MOTION), (500, MOVING)],
        [(0, 500, "LOSS OF MESSAGES")],
    ),
    "the distance falls": (
        [
            (0, MOTION),
            (10, 1, {"gnss_distance": 9}),
            (20, MOTION, {"gnss_distance": 0}),
        ],
        [(0, 10, "GNSS DISTANCE TO ZERO"), (20, 20, "LOSS OF MESSAGES")],
    ),
    "silence on battery": (
        [(0, MOTION), (899, 1, POWERED), (1799, 1)],
        [(0, 899, "LACK OF MESSAGES")],
    ),
    "silence when started on power": (
        [(0, MOTION, POWERED), (2699, 1), (5399, 1)],
        [(0, 2699, "LACK OF MESSAGES")],
    ),
    "onto a train": (
        [
            (0, MOTION, {"vehicle_motion": 3}),
            (10, SAFETY, {"vehicle_motion": 4}),
            (20, 1),
        ],
        [(0, 10, "TRANSPORT MODE CHANGE")],
    ),
    "a safety message": (
        [
            (0, 1),
            (5, MOTION, {"vehicle_motion": 2}),
            (10, SAFETY, {"vehicle_motion": 4}),
            (20, 1),
        ],
        [(5, 10, "SAFETY MESSAGE")],
    ),
    "uncoupling and coupling": (
        [
            (0, MOTION, COUPLED),
            (1, 1, POWERED),
            (2, MOTION),
            (3, MOTION),
            (4, 1, COUPLED),
            (5, 1),
        ],
        [
            (0, 2, "EBS(CAN_ACTIVITY)/POWERSOURCE"),
            (3, 4, "EBS(CAN_ACTIVITY)/POWERSOURCE"),
        ],
    ),
}


@pytest.mark.parametrize("case", RULE_CASES)
def test_trip_end_rules(dataset, case):
    rows, expected = RULE_CASES[case]
    positions = [
        position(at("05 08:00:00") + timedelta(seconds=row[0]), *row[1:])
        for row in rows
    ]
    trips_df = segments.find_trips(dataset(positions=positions).positions)
    start = naive_timestamp("05 08:00:00")
    assert [
        ((begin - start).seconds, (end - start).seconds, cause)
        for begin, end, cause in values(trips_df, "begin_time", "end_time", "end_cause")
    ] == expected


def test_carry_over_state_propagates_or_inverts_across_days(dataset):
    def make_powered_day(day: int) -> list[dict]:
        times = (
            at(f"0{day} 00:25:00") + timedelta(minutes=30) * step for step in range(48)
        )
        return [position(time, MOVING, POWERED) for time in times]

    # A trip carried into this day starts on battery and ends at the day's only MOTION message.
    def make_inverting_day(day: int) -> list[dict]:
        initial_rows = [
            position(f"0{day} 00:01:00"),
            position(f"0{day} 00:02:00", MOTION, POWERED),
        ]
        return initial_rows + make_powered_day(day)

    rows = [position("01 23:59:00", MOTION), *make_powered_day(2)]
    rows += [
        *make_inverting_day(3),
        *make_powered_day(4),
        *make_inverting_day(5),
        *make_inverting_day(6),
    ]
    days_df = segments.build_trip_days(
        timeline(dataset(positions=rows).positions, *segments.RULE_INPUTS)
    )
    assert [
        row[1:] for row in values(days_df, "day", "carried_in", "ends_in_trip")
    ] == [
        (False, True),
        (True, True),
        (True, False),
        (False, False),
        (False, True),
        (True, False),
    ]


def test_route_metrics_round_half_up_at_each_step(dataset):
    rows = [
        position("05 07:00:00", latitude=47.5),
        position("05 08:00:00", MOTION, {"gnss_distance": 1000}, latitude=0.0),
        position("05 08:00:54", MOVING, {"gnss_distance": 2005}),
    ]
    route = summaries.route()
    tagged_df = segments.tagged_timeline(
        dataset(positions=rows).positions, *route.inputs
    )
    (trip,) = collect_rows(summaries.summarize(tagged_df, route))
    assert (trip["distance_km"], trip["minutes"], trip["speed_kmh"]) == (
        1.01,
        0.9,
        50.5,
    )
    assert (trip["begin_latitude"], trip["end_latitude"]) == (0.0, 47.5)


def test_odometer_load_handles_resets_and_is_idempotent(store, dataset):
    readings = {
        "01 10": 50,
        "01 11": -1,
        "02 10": 70,
        "03 10": 0,
        "03 11": 5,
        "04 10": 3,
    }
    rows = [
        position(f"{hour}:00:00", odometro=value) for hour, value in readings.items()
    ]
    positions_df = dataset(
        positions=[*rows, position("01 10:00:00", veiculo=2, odometro=9)]
    ).positions
    first_half, second_half = DayRange.parse("2024-03-01..2024-03-04").halves()
    for days in (
        first_half,
        second_half,
        second_half,
        first_half,
        DayRange.parse("2024-03-05"),
    ):
        odometer.load_odometer(store, positions_df, days)

    totals_df = odometer.odometer_table(store).read().filter("vehicle_id = 1")
    assert values(totals_df, "total_odometer") == [50, 70, 70, 75, 78]
    state_df = odometer.odometer_state(store).latest()
    assert values(state_df, *state_df.columns) == [
        (1, 78, 3, date(2024, 3, 1), date(2024, 3, 4)),
        (2, 9, 9, date(2024, 3, 1), date(2024, 3, 1)),
    ]
    with pytest.raises(ValueError, match="inside the finished run"):
        odometer.load_odometer(store, positions_df, DayRange.parse("2024-03-02"))


def test_multi_day_rerun_invalidates_intermediate_snapshots(store, spark):
    snapshots = StateSnapshots(store, "state", "total int")
    for days, total in (
        ("2024-03-01", 10),
        ("2024-03-02", 20),
        ("2024-03-01..2024-03-02", 25),
    ):
        snapshots.save(DayRange.parse(days), spark.sql(f"SELECT {total} AS total"))

    assert values(snapshots.before(DayRange.parse("2024-03-03")), "total") == [25]
    with pytest.raises(ValueError, match="Start at 2024-03-01"):
        snapshots.before(DayRange.parse("2024-03-02"))


def test_daily_pipeline_resumes_from_saved_state_and_recovers_from_failure(
    store, awkward
):
    expected_states = run_sql_definition("trip_last_position_state", awkward.folder)
    first_carry_over_day = min(
        state["state_day"] for state in expected_states if state["carried_in"]
    )
    historical_days, recent_days = VALID_DATE_RANGE.split(first_carry_over_day)
    recent_positions_df = awkward.positions.filter(recent_days.holds("day"))

    jobs.run_daily_chain(store, awkward.positions, awkward.vehicles, historical_days)
    with stopped_before_commit("trips"):
        jobs.run_daily_chain(store, recent_positions_df, awkward.vehicles, recent_days)
    jobs.run_daily_chain(store, recent_positions_df, awkward.vehicles, recent_days)

    assert_same_rows(jobs.last_position_table(store).read(), expected_states)
    for get_table, definition in (
        (odometer.odometer_table, "cumulative_odometer"),
        (jobs.stop_move_table, "trip_stop_move_episodes"),
        (jobs.trip_table, "trip_summary"),
        (jobs.trip_temperature_table, "trip_cargo_temperatures"),
    ):
        stored_df = (
            get_table(store)
            .read()
            .drop("day", "powered", *episodes.UNIT_STATE, *TRUCK_COLUMNS)
        )
        assert_same_rows(stored_df, run_sql_definition(definition, awkward.folder))

    passthrough_columns = ("vehicle_id", "position_time", *episodes.UNIT_STATE)
    first_arrivals_sql = build_sql_with_definitions(
        f"SELECT {', '.join(passthrough_columns)} FROM timeline", "timeline"
    )
    stored_df = jobs.stop_move_table(store).read().select(*passthrough_columns)
    assert_same_rows(stored_df, run_sql(first_arrivals_sql, awkward.folder))


def test_coupling_interval_spans_days_and_positions_without_truck_id(spark, dataset):
    def make_coupling_position(
        time: str, odometer: int, *truck_ids: int, cause: int = 1
    ) -> dict:
        assets = [{"id": asset_id, "status": "active"} for asset_id in truck_ids]
        return position(
            time, cause, odometro=odometer, payload_wsn=payloads({"vid": assets})
        )

    rows = [
        make_coupling_position("01 10:00:00", 0, 7, 9),
        make_coupling_position("01 11:00:00", 10, 7, cause=MOTION),
        make_coupling_position("01 11:05:00", 60, cause=SAFETY),
        make_coupling_position("05 10:00:00", 100, 7, 3, 0),
        make_coupling_position("05 11:00:00", 120, 8),
        make_coupling_position("25 10:00:00", 500, 7),
    ]
    intervals_df = queries.truck_coupling_spells(spark, dataset(positions=rows).folder)
    assert values(intervals_df, *intervals_df.columns[1:]) == [
        (
            naive_timestamp("01 10:00:00"),
            naive_timestamp("05 10:00:00"),
            7,
            3,
            8.0,
            5.0,
            [3, 9],
        ),
        (
            naive_timestamp("05 11:00:00"),
            naive_timestamp("05 11:00:00"),
            8,
            1,
            0.0,
            0.0,
            [],
        ),
        (
            naive_timestamp("25 10:00:00"),
            naive_timestamp("25 10:00:00"),
            7,
            1,
            0.0,
            0.0,
            [],
        ),
    ]


def test_temperature_excursion_lasts_until_next_sample(spark, dataset):
    def make_reefer_position(minute: int, temperature: float | None) -> dict:
        reefer = {
            "compartment": [{"setpoint": -18.0}],
            "temperature": [{"value": temperature}],
        }
        cause = MOVING if minute else MOTION
        return position(f"05 10:0{minute}:00", cause, payload_reefer=payloads(reefer))

    rows = [
        make_reefer_position(*sample)
        for sample in enumerate([-17.0, -16.0, None, -14.0, -20.5, -19.5])
    ]
    excursions_df = queries.cold_chain_excursions(spark, dataset(positions=rows).folder)
    assert values(
        excursions_df,
        "first_time",
        "direction",
        "ended_time",
        *excursions_df.columns[-4:],
    ) == [
        (
            naive_timestamp("05 10:01:00"),
            "WARM",
            naive_timestamp("05 10:04:00"),
            180,
            2,
            4.0,
            3.0,
        ),
        (naive_timestamp("05 10:04:00"), "COLD", None, 60, 2, -2.5, -2.0),
    ]
