"""Tests that sketch estimates stay within their error bounds and other aggregates are exact."""

from __future__ import annotations

import pytest

from tests.comparison import collect_rows, run_sql
from trailerlake.definitions import build_sql_with_definitions
from trailerlake.plans.analytics import queries


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    estimates_df, exact_sql: str, key: str, folder: str
) -> list[tuple[dict, dict]]:
    """Pair each estimated row with the row from `exact_sql` that has the same key."""
    exact_rows = run_sql(
        build_sql_with_definitions(exact_sql, "usable_positions", "valid_slots"), folder
    )
    estimates_by_key = {row[key]: row for row in collect_rows(estimates_df)}
    assert exact_rows and estimates_by_key.keys() == {row[key] for row in exact_rows}
    return [(estimates_by_key[row[key]], row) for row in exact_rows]


def assert_is_quantile(estimate: int, percentile: int, values: list[int]) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (percentile + 1) / 100 * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (percentile - 1) / 100 * len(values) - 1
    )


def test_arrival_delay_quantiles_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT insert_day AS run_day,
               list(trunc(epoch(data_insert::TIMESTAMP - position_time))::BIGINT) AS delays
        FROM usable_positions GROUP BY ALL"""
    estimates_df = queries.arrival_delay_quantiles(spark, folder)
    for estimated, exact in pair_with_exact_rows(
        estimates_df, exact_sql, "run_day", folder
    ):
        delays = exact["delays"]
        assert (estimated["position_count"], estimated["max_delay"]) == (
            len(delays),
            max(delays),
        )
        assert estimated["over_five_days"] == sum(delay > 432_000 for delay in delays)
        for percentile in (50, 90, 99):
            assert_is_quantile(estimated[f"delay_p{percentile}"], percentile, delays)


def test_tire_pressure_quantiles_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT customer_id, list(pressure) AS pressures,
               count(*) FILTER (100 * pressure < nominal_pressure * low_pressure_warning_thr) AS low
        FROM valid_slots WHERE device_serial > 0 AND pressure <> 0 GROUP BY ALL"""
    estimates_df = queries.tire_pressure_quantiles(spark, folder)
    for estimated, exact in pair_with_exact_rows(
        estimates_df, exact_sql, "customer_id", folder
    ):
        pressures = exact["pressures"]
        assert (estimated["reading_count"], estimated["below_warning"]) == (
            len(pressures),
            exact["low"],
        )
        for percentile in (5, 50, 95):
            assert_is_quantile(
                estimated[f"pressure_p{percentile:02d}"], percentile, pressures
            )


def test_distinct_counts_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT insert_day AS run_day, count(DISTINCT p.ingest_id) AS positions,
               count(DISTINCT p.vehicle_id) AS vehicles, list_distinct(list(sensor_id)) AS sensors
        FROM usable_positions p
        LEFT JOIN valid_slots s ON s.ingest_id = p.ingest_id AND device_serial > 0
        GROUP BY ALL ORDER BY run_day"""
    seen_sensors = set()
    estimates_df = queries.fleet_distinct_counts(spark, folder)
    for estimated, exact in pair_with_exact_rows(
        estimates_df, exact_sql, "run_day", folder
    ):
        seen_sensors |= set(exact["sensors"])
        assert estimated["position_count"] == exact["positions"]
        for column, exact_count in (
            ("vehicle_estimate", exact["vehicles"]),
            ("sensor_estimate", len(exact["sensors"])),
            ("sensors_to_date", len(seen_sensors)),
        ):
            assert estimated[column] == pytest.approx(
                exact_count, rel=0.05, abs=2 if exact_count else 0
            )
