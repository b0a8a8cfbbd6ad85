"""Tests for day ranges and the run log."""

from __future__ import annotations

import pytest

from tests.builders import at
from tests.comparison import assert_same_rows, collect_rows, values
from tests.faults import stopped_before_commit
from trailerlake.periods import SNAPSHOT_TIME, DayRange
from trailerlake.plans.control.run_log import RunLog, compute_next_windows


def test_day_ranges_split_without_gap_or_overlap():
    days = DayRange.parse("2024-02-28..2024-03-02")
    assert list(map(str, days.halves())) == [
        "2024-02-28..2024-02-29",
        "2024-03-01..2024-03-02",
    ]
    assert DayRange.parse("2024-03-05").halves() == [DayRange.parse("2024-03-05")]
    assert "2024-03-02" in days and "2024-03-03" not in days and "" not in days
    with pytest.raises(ValueError, match="ends before it starts"):
        DayRange.parse("2024-03-02..2024-03-01")


def test_job_resumes_from_watermark_and_failures_are_not_logged(store):
    log, windows = RunLog(store), []

    def fail(_days):
        raise OSError("no space")

    log.run("feed", DayRange.parse("2024-03-01..2024-03-02"), windows.append)
    with pytest.raises(OSError):
        log.run("feed", DayRange.parse("2024-03-03"), fail)
    for _ in range(2):
        log.run("feed", DayRange.parse("2024-03-05"), windows.append)
    log.run("feed", DayRange.parse("2024-03-02"), windows.append, rerun=True)
    assert list(map(str, windows)) == [
        "2024-03-01..2024-03-02",
        "2024-03-03..2024-03-05",
        "2024-03-02..2024-03-02",
    ]


def test_rerun_past_watermark_does_not_skip_days(store):
    log, windows = RunLog(store, "feed"), []
    log.run("feed", DayRange.parse("2024-03-01"), windows.append)
    log.run("feed", DayRange.parse("2024-03-09"), windows.append, rerun=True)
    assert str(windows[-1]) == "2024-03-02..2024-03-09"
    assert str(log.finished_days()) == "2024-03-01..2024-03-09"
    assert RunLog(store, "other").finished_days() is None


def test_watermark_advances_only_for_successful_jobs(store, dataset):
    runs = [
        {"process_name": name, "filter_end": at("20 00:00:00")}
        for name in ("good", "bad")
    ]
    log = RunLog(store)
    log.table.replace(dataset(process_runs=runs).table("process_runs"))
    log.advance(
        SNAPSHOT_TIME, lambda windows_df: windows_df.filter("process_name = 'good'")
    )
    window_starts = dict(
        values(
            compute_next_windows(log.runs(), SNAPSHOT_TIME),
            "process_name",
            "window_start",
        )
    )
    assert (window_starts["bad"].day, window_starts["good"].day) == (20, 1)


def test_trim_is_atomic_and_idempotent(store, awkward):
    log = RunLog(store)
    log.table.replace(awkward.table("process_runs"))
    with stopped_before_commit("process_runs"):
        log.trim()
    assert_same_rows(log.runs(), awkward.table("process_runs"))
    log.trim()
    trimmed_rows = collect_rows(log.runs())
    log.trim()
    assert len(trimmed_rows) < awkward.table("process_runs").count()
    assert_same_rows(log.runs(), trimmed_rows)
