"""Tests for slow leak and sensor fault detection against hand-calculated results."""

from __future__ import annotations

from tests.builders import at, position, tires, make_vehicle
from tests.comparison import values
from trailerlake.plans.tires.queries import tire_slow_leaks
from trailerlake.streaming.sensor_health import HEALTH_COLUMNS, detect_sensor_faults


def test_leak_detection_requires_three_days_of_readings_within_a_week(spark, dataset):
    def make_tire_position(day: int, *pressures: int) -> dict:
        payload = tires(*pressures)
        payload[0]["content"] |= {
            "nominal_pressure": 900_000,
            "low_pressure_warning_thr": 80,
        }
        return position(f"{day:02} 10:00:00", payload_tpm=payload)

    rows = [
        make_tire_position(1, 900_000, 800_000),
        make_tire_position(2, 890_000, 0),
        make_tire_position(2, 880_000, 800_000),
        make_tire_position(3, 860_000, 800_001),
        make_tire_position(9, 700_000),
    ]
    data = dataset(positions=rows, vehicles=[make_vehicle(services=["WEB_SEG_TPMS"])])
    leaks_df = tire_slow_leaks(spark, data.folder).filter("day(check_day) >= 3")
    columns = ("sensor_id", "day_count", "loss_per_day", "leaking", "days_to_warning")
    assert values(leaks_df, *columns) == [
        (100, 2, None, False, None),
        (100, 3, 20_000, True, 7.0),
        (101, 3, -1, False, None),
    ]


def test_replaced_sensor_is_not_reported_as_faulty(spark):
    early, late = at("05 10:00:00"), at("05 20:00:00")
    now, stale = at("06 09:00:00"), at("01 10:00:00")
    sensors = [
        (1, "0x00", early, early),
        (2, "0x00", late, None),
        (3, "0x01", late, early),
        (4, "0x02", stale, None),
        (5, "0x01", stale, None),
    ]
    rows = [
        (10, 1, sensor_id, location, stale, last_seen, alert_time, now)
        for sensor_id, location, last_seen, alert_time in sensors
    ]
    faults_df = detect_sensor_faults(spark.createDataFrame(rows, HEALTH_COLUMNS))
    assert values(faults_df, "sensor_id", "fault") == [
        (3, "LOW_BATTERY"),
        (4, "SILENT"),
    ]
