"""Tests for window scheduling, retries and reloads in BI extracts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.builders import at, naive_timestamp, position, make_vehicle
from tests.comparison import values
from trailerlake.plans.bi import jobs
from trailerlake.plans.bi.windows import TumblingWindows
from trailerlake.plans.reports.report import ReportData


@pytest.mark.parametrize(
    ("hours", "now", "due"),
    [
        (6, "06 23:59:59", 0),
        (6, "07 00:00:00", 1),
        (6, "07 06:00:00", 2),
        (240, "10 23:59:59", 0),
    ],
)
def test_window_is_due_once_closed_and_six_days_old(hours, now, due):
    assert (
        TumblingWindows.due(at("01 00:00:00"), timedelta(hours=hours), at(now)).count
        == due
    )


def test_failed_extract_does_not_advance_window_and_retry_is_idempotent(store, dataset):
    times = ["01 05:59:59", "01 06:00:00", "01 12:00:00"]
    data = ReportData(
        dataset(positions=list(map(position, times)), vehicles=[make_vehicle()])
    )

    def run_extract(now: str, *extra_tables: jobs.BiTable) -> None:
        extract = replace(
            jobs.MONITORING, tables=(jobs.MONITORING_TABLE, *extra_tables)
        )
        jobs.run_extract(store, data, extract, at(now), first_start=at("01 00:00:00"))

    def raise_storage_error(_data, _windows):
        raise OSError("the store is full")

    def read_current_window() -> list:
        return values(
            jobs.current_window_table(store).read(), "window_start", "status", "message"
        )

    run_extract("07 00:00:00")
    with pytest.raises(OSError):
        run_extract("07 06:00:00", jobs.BiTable("broken", raise_storage_error))
    assert read_current_window() == [
        (naive_timestamp("01 06:00:00"), "Erro", "OSError: the store is full")
    ]
    for _ in range(2):
        run_extract("07 06:00:00")

    assert read_current_window() == [
        (naive_timestamp("01 12:00:00"), "A processar", None)
    ]
    assert values(
        jobs.window_history_table(store).read(),
        "window_end",
        "status",
        "position_count",
    ) == [
        (naive_timestamp("01 05:59:59"), "Processado", 1),
        (naive_timestamp("01 11:59:59"), "Erro", None),
        (naive_timestamp("01 11:59:59"), "Processado", 1),
    ]
    stored_df = jobs.MONITORING_TABLE.open(store).read()
    assert values(stored_df, "position_time", "VMotion") == [
        (naive_timestamp(time), 1) for time in times[:2]
    ]
    assert store.spark.read.json(f"{store.root}/bi_copies/monitoring").count() == 2


def test_reloading_an_empty_window_deletes_stale_rows(store, dataset):
    windows = TumblingWindows(at("01 00:00:00"), timedelta(hours=6), count=2)
    for times in (["01 05:00:00", "01 07:00:00"], ["01 07:00:00"]):
        data = ReportData(
            dataset(positions=list(map(position, times)), vehicles=[make_vehicle()])
        )
        jobs.MONITORING_TABLE.load(store, data, windows)
    stored_df = jobs.MONITORING_TABLE.open(store).read()
    assert values(stored_df, "position_time") == [naive_timestamp("01 07:00:00")]
    assert store.spark.read.json(f"{store.root}/bi_copies/monitoring").count() == 1
