"""Run log that tracks each job's completed data windows to determine where it resumes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, explode, isnull, lit

from trailerlake.operators.ranking import filter_top_ranks
from trailerlake.periods import ONE_DAY, DayRange, midnight
from trailerlake.sources.schemas import SOURCE_TABLES
from trailerlake.sources.tables import Store

logger = logging.getLogger(__name__)

JOB = ["process_name", "parameters"]
MAX_RETAINED_RUNS = 30
_LOG_TABLE_SUFFIX = "_runs"


def compute_next_windows(runs: DataFrame, now: datetime) -> DataFrame:
    """Return each job's next window, from its high-water mark (or midnight yesterday) to `now`."""
    high_water_mark = F.max("filter_end")
    return runs.groupBy(JOB).agg(
        coalesce(high_water_mark, lit(midnight(now.date() - ONE_DAY))).alias(
            "window_start"
        ),
        lit(now).alias("window_end"),
        high_water_mark.isNull().alias("defaulted"),
    )


def get_latest_runs(runs: DataFrame, max_runs: int = MAX_RETAINED_RUNS) -> DataFrame:
    """Return each job's latest `max_runs` runs by start time, including ties, with `run_rank`."""
    return filter_top_ranks(runs, JOB, "started_at", max_runs, "run_rank")


class RunLog:
    """Persistent log of job runs. A run is recorded only after it succeeds.

    Each job has its own `<process>_runs` table, so concurrent jobs never write to the same table.
    """

    def __init__(self, store: Store, process: str = "process") -> None:
        self.table = store.versioned(process + _LOG_TABLE_SUFFIX)

    @classmethod
    def all_in(cls, store: Store) -> list[RunLog]:
        """Return all run logs in the store."""
        table_names = (
            name for name in store.names() if name.endswith(_LOG_TABLE_SUFFIX)
        )
        return [
            cls(store, name.removesuffix(_LOG_TABLE_SUFFIX)) for name in table_names
        ]

    def runs(self) -> DataFrame:
        """Return all logged runs."""
        return self.table.read(schema=SOURCE_TABLES["process_runs"])

    def run(
        self,
        process: str,
        days: DayRange,
        job: Callable[[DayRange], None],
        rerun: bool = False,
    ) -> None:
        """Run and log `job` for its pending days. If `rerun` is set, include all of `days` too."""
        windows = list(self.pending(process, days))
        if rerun:
            windows = [
                DayRange(
                    min(day_range.first for day_range in [days, *windows]), days.last
                )
            ]
        for window in windows:
            with self.recording(process, window):
                job(window)

    def pending(
        self, process: str, days: DayRange, parameters: Sequence[str | None] = (None,)
    ) -> dict[DayRange, list[str | None]]:
        """Map each unprocessed date range through `days.last` to the parameter values needing it.

        A job resumes where its last run ended, so no day is skipped or reprocessed.
        `days.first` is used only as the start date of the initial run.
        """
        resume_dates = {}
        if self.table.partitions():
            process_runs = self.runs().filter(col("process_name") == process)
            parameter_filter = col("parameters").isin(list(parameters)) | isnull(
                "parameters"
            )
            end_dates = (
                process_runs.filter(parameter_filter)
                .groupBy("parameters")
                .agg(F.max("filter_end").cast("date"))
            )
            resume_dates = dict(end_dates.collect())
        pending: dict[DayRange, list[str | None]] = {}
        for value in parameters:
            start_date = resume_dates.get(value) or days.first
            if start_date <= days.last:
                pending.setdefault(DayRange(start_date, days.last), []).append(value)
        return pending

    def finished_days(self) -> DayRange | None:
        """Return the latest contiguous date range covered by logged runs, if any."""
        if not self.table.partitions():
            return None
        windows = (
            self.runs()
            .selectExpr("date(filter_start)", "date(filter_end) - 1")
            .dropna()
        )
        merged = None
        for first, last in sorted(windows.distinct().collect()):
            is_contiguous = merged and first <= merged.last + ONE_DAY
            merged = (
                DayRange(merged.first, max(merged.last, last))
                if is_contiguous
                else DayRange(first, last)
            )
        return merged

    @contextmanager
    def recording(
        self, process: str, days: DayRange, parameters: Sequence[str | None] = (None,)
    ) -> Iterator[None]:
        """Log one run per parameter value if the `with` block exits without an exception."""
        started_at = datetime.now(timezone.utc)
        logger.info("Running %s for %s.", process, days)
        yield
        windows = self.table.spark.range(1, numPartitions=1).select(
            lit(process).alias("process_name"),
            explode(lit(list(parameters)).cast("array<string>")).alias("parameters"),
            lit(days.start).alias("window_start"),
            lit(days.end).alias("window_end"),
        )
        self._log(windows, started_at)
        logger.info("Finished %s for %s.", process, days)

    def advance(
        self, now: datetime, job: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pass every job's next window to `job`, then log and return the windows it completed."""
        started_at = datetime.now(timezone.utc)
        completed_windows = job(compute_next_windows(self.runs(), now))
        self._log(completed_windows, started_at)
        return completed_windows

    def trim(self, max_runs: int = MAX_RETAINED_RUNS) -> None:
        """Prune the log to the latest `max_runs` runs per job, including ties."""
        self.table.replace(get_latest_runs(self.runs(), max_runs).drop("run_rank"))

    def _log(self, windows: DataFrame, started_at: datetime) -> None:
        self.table.append(
            windows.select(
                *JOB,
                col("window_start").alias("filter_start"),
                col("window_end").alias("filter_end"),
                lit(started_at).alias("started_at"),
                current_timestamp().alias("finished_at"),
            )
        )


def run_logged(
    store: Store,
    process: str,
    days: DayRange,
    job: Callable[[DayRange], None],
    rerun: bool = False,
) -> None:
    """Call `RunLog.run` using the job's own log table."""
    RunLog(store, process).run(process, days, job, rerun)
