"""Tests for brake frame decoding and scoring, checked against a per-window reference fit."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import (
    at,
    brakings,
    frame,
    naive_timestamp,
    payloads,
    position,
    scored_vehicle,
)
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    run_sql,
    values,
)
from tests.faults import stopped_before_commit
from tests.traffic import traffic_of
from trailerlake.execution import materialize
from trailerlake.operators.robust_fit import fit_huber
from trailerlake.periods import DayRange
from trailerlake.plans.brakes import jobs, queries, scoring
from trailerlake.plans.brakes.frames import brake_events


def reference_huber_fit(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return the Huber coefficients, scale and covariance for one window, or None if singular."""
    gram = x.T @ x
    if np.linalg.det(gram) <= 1e-12 * gram[0, 0] * gram[1, 1]:
        return None

    def estimate_scale(theta: np.ndarray) -> float:
        return np.median(np.abs(y - x @ theta)) / 0.6744897502

    theta = np.linalg.lstsq(x, y)[0]
    for _ in range(50):
        sqrt_weights = np.sqrt(
            np.minimum(
                1, 1.345 * estimate_scale(theta) / (np.abs(y - x @ theta) + 1e-300)
            )
        )
        theta, prev_theta = (
            np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0],
            theta,
        )
        if np.abs(theta - prev_theta).max() <= 1e-8:
            break
    scale = estimate_scale(theta)
    scaled_residuals = (y - x @ theta) / scale
    inlier_fraction = np.mean(np.abs(scaled_residuals) <= 1.345)
    factor = (
        (1 + (1 - inlier_fraction) / (100 * inlier_fraction)) * scale / inlier_fraction
    )
    clipped_sum_squares = np.sum(scaled_residuals.clip(-1.345, 1.345) ** 2)
    return theta, scale, np.linalg.inv(gram) * factor**2 * clipped_sum_squares / 198


class ReferenceScoring:
    """Compute expected fits, scores and scoring progress from the upstream SQL definitions."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        eligible_sql = (
            "FROM vehicles WHERE 'WEB_OPC_BPSPRC' IN services AND max_load_kg > 0"
        )
        self.max_loads = {
            v["vehicle_id"]: v["max_load_kg"] for v in run_sql(eligible_sql, folder)
        }
        self.events = defaultdict(list)
        for event in sorted(
            run_sql_definition("brake_event_kinematics", folder),
            key=lambda event: (
                event["message_time"],
                event["brake_time"],
                event["frame_id"],
            ),
        ):
            self.events[event["vehicle_id"]].append(event)
        windows = run_sql_definition("brake_rolling_windows", folder)
        windows.sort(key=lambda window: window["window_no"])
        self.fitted = [(window, self.fit(window)) for window in windows]

    def fit(self, window: dict):
        events = self.events[window["vehicle_id"]][window["window_no"] - 1 :][:200]
        x = np.array([[event["pressure_bar"], event["load_t"]] for event in events])
        x[-1, 0] = window["adjusted_pressure"]
        return reference_huber_fit(x, np.array([event["brake"] for event in events]))

    def fits(self) -> list[dict]:
        return [
            {
                "vehicle_id": window["vehicle_id"],
                "window_no": window["window_no"],
                "singular": fit is None,
                "theta_pressure": fit and fit[0][0],
                "theta_load": fit and fit[0][1],
                "scale": fit and fit[1],
            }
            for window, fit in self.fitted
        ]

    def scores(self) -> list[dict]:
        latest_scores = {}
        for window, fit in self.fitted:
            features = np.array([6.5, self.max_loads[window["vehicle_id"]] / 1000])
            prediction = fit and features @ fit[0]
            margin = fit and 2 * np.sqrt(features @ fit[2] @ features)
            passthrough_cols = (
                "vehicle_id",
                "first_time",
                "mean_load_t",
                "rolling_retarder",
            )
            latest_scores[window["vehicle_id"], window["last_time"]] = {
                **{name: window[name] for name in passthrough_cols},
                "score_time": window["last_time"],
                "performance": prediction,
                "confidence_range": margin,
                "confidence": fit and 100 - margin,
                "upper_limit": fit and prediction + margin,
                "lower_limit": fit and prediction - margin,
            }
        return list(latest_scores.values())

    def weeks(self, vehicle_id: int) -> list[dict]:
        scores_by_week, rows = defaultdict(list), []
        for score in self.scores():
            if score["vehicle_id"] == vehicle_id:
                day = score["score_time"].date()
                scores_by_week[day - timedelta(day.weekday())].append(score)
        last_event_by_time = {
            window["last_time"]: self.events[vehicle_id][window["window_no"] + 198]
            for window, _ in self.fitted
            if window["vehicle_id"] == vehicle_id
        }
        for week, scores in sorted(scores_by_week.items()):
            performances = [
                score["performance"]
                for score in scores
                if score["performance"] is not None
            ]
            latest = scores[-1] | last_event_by_time[scores[-1]["score_time"]]
            passthrough_cols = (
                "vehicle_id",
                "score_time",
                "performance",
                "confidence_range",
            )
            rows.append(
                {
                    **{
                        name: latest[name]
                        for name in (*passthrough_cols, *scoring.LAST_EVENT_COLUMNS)
                    },
                    "week_start": week,
                    "score_count": len(scores),
                    "singular_count": len(scores) - len(performances),
                    "min_performance": min(performances, default=None),
                    "mean_performance": np.mean(performances) if performances else None,
                    "previous_mean": rows[-1]["mean_performance"] if rows else None,
                }
            )
        return rows

    def standing(self, vehicle_id: int) -> dict:
        events = self.events[vehicle_id]
        pending = events[-199:]
        scores = [score for score in self.scores() if score["vehicle_id"] == vehicle_id]
        return {
            "vehicle_id": vehicle_id,
            "valid_events": len(events),
            "consumed_events": len(events) - len(pending),
            "events_needed": 200 - len(pending),
            "oldest_pending": pending[0]["message_time"] if pending else None,
            "score_count": len(scores),
            "score_time": scores[-1]["score_time"] if scores else None,
            "performance": scores[-1]["performance"] if scores else None,
        }


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def plain(request) -> ReferenceScoring:
    reference = ReferenceScoring(request.getfixturevalue(request.param))
    assert reference.fitted
    return reference


def test_fits_are_independent_of_block_size(spark, plain, monkeypatch):
    monkeypatch.setattr(scoring, "WINDOWS_PER_BLOCK", 23)
    assert_same_rows(queries.brake_model_fit(spark, plain.folder), plain.fits())


def test_scores_match_reference(spark, plain):
    assert_same_rows(
        queries.brake_performance_scores(spark, plain.folder), plain.scores()
    )


def test_scoring_progress_after_two_incremental_runs(spark, plain):
    expected = [plain.standing(vehicle_id) for vehicle_id in plain.max_loads]
    assert_same_rows(queries.brake_incremental_scoring(spark, plain.folder), expected)


def test_weekly_health_after_two_runs_in_arrival_order(spark, plain):
    expected = [
        week for vehicle_id in plain.max_loads for week in plain.weeks(vehicle_id)
    ]
    assert_same_rows(queries.brake_health_report(spark, plain.folder), expected)


def test_retry_after_partial_failure_does_not_lose_or_duplicate_scores(
    store, awkward, monkeypatch
):
    events_df = materialize(queries.brake_event_kinematics(store.spark, awkward.folder))
    first_batch_df = events_df.filter("message_time < timestamp'2024-03-16 03:00:00'")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(scoring, "with_consumed", lambda *_: 1 / 0)
        jobs.score_new_events(store, first_batch_df, awkward.vehicles)
    assert not jobs.score_table(store).read().isEmpty()
    jobs.score_new_events(store, first_batch_df, awkward.vehicles)
    with stopped_before_commit("brake_scores"):
        jobs.score_new_events(store, events_df, awkward.vehicles)
    jobs.score_new_events(store, events_df, awkward.vehicles)

    expected = ReferenceScoring(awkward.folder).scores()
    assert_same_rows(jobs.score_table(store).read().select(*expected[0]), expected)


def test_window_is_scored_when_next_window_with_same_timestamp_has_null(spark):
    # Events 2 and 3 share a message time, and the later one has a null brake value.
    events_df = spark.range(4).selectExpr(
        "1L AS vehicle_id",
        "id AS frame_id",
        "timestamp_seconds(least(id, 2)) AS message_time",
        "timestamp_seconds(id) AS brake_time",
        "double(1 + id) AS pressure_bar",
        "double(20 - id) AS load_t",
        "0D AS slope",
        "0.5D AS retarder_share",
        "IF(id < 3, pressure_bar / 4, NULL) AS brake",
    )
    eligible_df = spark.sql("SELECT 1L AS vehicle_id, 20000 AS max_load_kg")
    scores_df = scoring.scores(scoring.number_events(events_df), eligible_df, size=3)
    assert values(scores_df, "load_t", "performance") == [(18, pytest.approx(6.5 / 4))]


def test_singular_and_exact_fit_windows_do_not_affect_other_windows():
    rng = np.random.default_rng(5)
    x1, x2, y = rng.uniform(1, 3, (3, 3, 200))
    x2[0] = 4 * x1[0]
    y[1] = 0
    singular_fit, exact_fit, regular_fit = fit_huber(x1, x2, y).T
    assert np.isnan(singular_fit).all()
    assert not exact_fit.any()
    theta, scale, covariance = reference_huber_fit(
        np.column_stack([x1[2], x2[2]]), y[2]
    )
    assert regular_fit == pytest.approx(
        [*theta, scale, *covariance[0], covariance[1, 1]]
    )


def test_frame_encode_decode_round_trip(dataset):
    encoded_frame = frame(
        position("05 10:00:00"), 125, 15, 7604, (15, 5, 1), climb=-28, centibar=155
    )
    (event,) = collect_rows(
        brake_events(dataset(brake_frames=[encoded_frame]).table("brake_frames"))
    )
    assert event == {
        "frame_id": encoded_frame["frame_id"],
        "unit_id": 9,
        "session_number": 7,
        "message_time": naive_timestamp("05 10:00:00"),
        "brake_time": naive_timestamp("05 09:57:55"),
        "software_version": "41603828",
        "payload_version": 1,
        "payload_type": 253,
        "payload_cause": 10,
        "generation_number": 3,
        "payload_number": 4,
        "retarder_s": 1.5,
        "duration_s": 7.604,
        "speed_average": 5,
        "altitude_change": -28,
        "speed_begin": 15,
        "speed_end": 1,
        "pressure_bar": 1.55,
        "speed_variation": pytest.approx(-14 / 3.6),
    }


def test_later_enrichment_updates_only_unenriched_events(store, dataset):
    def make_position_with_load(time: str, load_kg: int) -> dict:
        return position(time, payload_ebs=payloads({"axle_load_sum_mean": load_kg}))

    first = make_position_with_load("05 10:00:00", 9000)
    second = make_position_with_load("05 11:00:00", 9500)
    initial_data = dataset(
        positions=[first], brake_frames=[frame(first), frame(second)]
    )
    late_data = dataset(
        positions=[make_position_with_load("05 10:00:00", 1), second],
        vehicles=[scored_vehicle(1)],
    )
    jobs.store_events(store, initial_data.table("brake_frames"))
    for data, expected_loads in (
        (initial_data, [None, 9000]),
        (late_data, [9000, 9500]),
    ):
        jobs.enrich_stored_events(store, data.positions, late_data.vehicles)
        assert values(jobs.event_table(store).read(), "load_kg") == expected_loads


def test_runs_with_overlapping_day_ranges_match_single_run(store, dataset):
    positions, frames = brakings(
        random.Random(4), 1, 220, first_id=0, start="05 15:30:00"
    )
    data = dataset(
        positions=positions, brake_frames=frames, vehicles=[scored_vehicle(1)]
    )
    inputs = (data.positions, data.vehicles, data.table("vehicle_versions"))
    jobs.store_events(store, data.table("brake_frames"))

    jobs.score_stored_events(store, *inputs, DayRange.parse("2024-03-05"))
    assert jobs.event_table(store).read().filter("vehicle_id IS NULL").count() == 16
    jobs.score_stored_events(store, *inputs, DayRange.parse("2024-03-05..2024-03-06"))

    expected = ReferenceScoring(data.folder).scores()
    assert_same_rows(jobs.score_table(store).read().select(*expected[0]), expected)


def test_load_change_marks_scores_outdated_and_resets_window(store, dataset):
    positions, frames = brakings(
        random.Random(2), 1, 210, first_id=0, start="05 00:00:00"
    )
    load_change = {
        "vehicle_id": 1,
        "version_no": 1,
        "low_load": 1,
        "date_from": at("05 08:30:00"),
    }
    data = dataset(
        positions=positions, brake_frames=frames, vehicles=[scored_vehicle(1)]
    )
    jobs.store_events(store, data.table("brake_frames"))
    for versions in ([], [load_change], [load_change, load_change | {"version_no": 2}]):
        versions_df = dataset(vehicle_versions=versions).table("vehicle_versions")
        jobs.score_stored_events(store, data.positions, data.vehicles, versions_df)

    assert (
        values(jobs.score_table(store).read(), "outdated") == [False] * 2 + [True] * 4
    )
    assert (
        values(jobs.event_table(store).read(), "outdated") == [False] * 4 + [True] * 206
    )
    assert values(
        jobs.read_scoring_progress(store, data.vehicles), "events_needed"
    ) == [196]


def make_daily_braking_events(
    spark, vehicle_id: int, *days: int, without_value: int | None = None
):
    """Build one event per given day of January 1970; `brake` is null on day `without_value`."""
    return spark.sql(f"VALUES {', '.join(map(str, days))} AS days(day)").selectExpr(
        f"{vehicle_id}L AS vehicle_id",
        f"{100 * vehicle_id}L + day AS frame_id",
        "make_timestamp(1970, 1, day, 0, 0, 0) AS message_time",
        "message_time AS brake_time",
        "double(1 + day % 4) AS pressure_bar",
        "double(day) AS load_t",
        "0.5D AS retarder_share",
        "day / 100 AS slope",
        f"IF(day = {without_value or 0}, NULL, pressure_bar / 4) AS brake",
    )


def test_late_events_update_only_affected_scores(spark, store, dataset):
    vehicles_df = dataset(vehicles=[scored_vehicle(1), scored_vehicle(2)]).vehicles

    def score_and_get_windows(*days: int, **kwargs) -> list[tuple[int, int]]:
        jobs.score_new_events(
            store,
            make_daily_braking_events(spark, 1, *days, **kwargs),
            vehicles_df,
            size=3,
        )
        scores_df = jobs.score_table(store).read().filter("vehicle_id = 1")
        return [
            (start.day, end.day)
            for start, end in values(scores_df, "first_time", "score_time")
        ]

    jobs.score_new_events(
        store, make_daily_braking_events(spark, 2, 8, 9, 10), vehicles_df, size=3
    )
    assert score_and_get_windows(2, 4, 6, 8, 10, 12) == [
        (2, 6),
        (4, 8),
        (6, 10),
        (8, 12),
    ]
    assert score_and_get_windows(7) == [(2, 6), (4, 7), (6, 8), (7, 10), (8, 12)]
    assert score_and_get_windows(1, 11, without_value=11) == [
        (1, 4),
        (2, 6),
        (4, 7),
        (6, 8),
        (7, 10),
    ]
    assert score_and_get_windows(3)[:3] == [(1, 3), (2, 4), (3, 6)]
    assert values(jobs.score_table(store).read().filter("vehicle_id = 2"), "slope") == [
        0.1
    ]


def test_incremental_run_does_not_read_consumed_events_or_old_scores(
    spark, store, dataset
):
    vehicles_df = dataset(vehicles=[scored_vehicle(1)]).vehicles
    jobs.score_new_events(
        store, make_daily_braking_events(spark, 1, *range(1, 30)), vehicles_df, size=3
    )
    with traffic_of(store) as io_stats:
        jobs.score_new_events(
            store, make_daily_braking_events(spark, 1, 30), vehicles_df, size=3
        )
    assert (sum(io_stats.opened.values()), sum(io_stats.written.values())) == (2, 4)
