"""State snapshots persisted between runs of a daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trailerlake.periods import ONE_DAY, DayRange
from trailerlake.sources.tables import Store


class StateSnapshots:
    """Stores one state snapshot per completed run.

    A run starts from the snapshot preceding its first day rather than the latest one. This makes
    reruns idempotent: they start from the same state as the first attempt and do not double-count.
    """

    def __init__(self, store: Store, name: str, schema: str) -> None:
        self._table = store.versioned(name, "run_days")
        self._schema = schema

    def latest(self) -> DataFrame:
        """Return the snapshot from the run with the latest end date."""
        return self._newest_of(self._runs())

    def before(self, days: DayRange) -> DataFrame:
        """Return the initial state for a run over `days`, which is empty for the first run."""
        runs = self._runs()
        has_adjacent_run = any(run.last + ONE_DAY == days.first for run in runs)
        overlapping_runs = [run for run in runs if run.first < days.first <= run.last]
        if overlapping_runs and not has_adjacent_run:
            raise ValueError(
                f"There is no state for the start of {days}, which lies inside the finished run "
                f"{overlapping_runs[0]}. Start at {overlapping_runs[0].first} instead."
            )
        return self._newest_of([run for run in runs if run.last < days.first])

    def save(self, days: DayRange, state: DataFrame) -> None:
        """Save the state as of the end of `days`, replacing snapshots that end in that range."""
        stale_partitions = {str(run) for run in self._runs() if run.last in days}
        self._table.replace_partitions(
            state.withColumn("run_days", lit(str(days))), stale_partitions
        )

    def _runs(self) -> list[DayRange]:
        return [DayRange.parse(name) for name in sorted(self._table.partitions())]

    def _newest_of(self, runs: list[DayRange]) -> DataFrame:
        latest = sorted(runs, key=lambda run: run.last)[-1:]
        return self._table.read({str(run) for run in latest}, self._schema).drop(
            "run_days"
        )
