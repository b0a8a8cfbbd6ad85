"""Tumbling time windows for incremental extracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from trailerlake.periods import DayRange
from trailerlake.sources.positions import filter_by_event_days

LATE_DATA_DELAY = timedelta(days=6)
_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class TumblingWindows:
    """`count` consecutive windows from `start`. Each ends one second before the next begins."""

    start: datetime
    interval: timedelta
    count: int = 1

    @classmethod
    def due(
        cls, start: datetime, interval: timedelta, now: datetime
    ) -> TumblingWindows:
        """Return the windows from `start` that have ended and began at least six days ago."""
        latest_start = now - max(LATE_DATA_DELAY, interval)
        return cls(start, interval, max(0, (latest_start - start) // interval + 1))

    @property
    def end(self) -> datetime:
        """The inclusive end of the last window."""
        return self.start + self.count * self.interval - _SECOND

    @property
    def days(self) -> DayRange:
        """The date range spanned by the windows."""
        return DayRange(self.start.date(), self.end.date())

    def first(self) -> TumblingWindows:
        """Return only the first window."""
        return TumblingWindows(self.start, self.interval)

    def following(self) -> TumblingWindows:
        """Return the next window after this range."""
        return TumblingWindows(self.end + _SECOND, self.interval)

    def holds(self, time_column: str) -> Column:
        """Return a predicate that checks whether `time_column` falls within the windows."""
        return col(time_column).between(self.start, self.end)

    def positions_in(self, positions: DataFrame) -> DataFrame:
        """Filter to positions whose `position_time` falls within the windows."""
        return filter_by_event_days(positions, self.days).filter(
            self.holds("position_time")
        )

    def start_of(self, time_column: str) -> Column:
        """Truncate `time_column` to the start of its window."""
        epoch_seconds = unix_seconds(time_column)
        offset = (epoch_seconds - int(self.start.timestamp())) % (
            self.interval // _SECOND
        )
        return timestamp_seconds(epoch_seconds - offset)

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per window, with `window_start` and `window_end`."""
        start_s = int(self.start.timestamp())
        interval_s = self.interval // _SECOND
        return spark.range(
            start_s, start_s + self.count * interval_s, interval_s, 1
        ).selectExpr(
            "timestamp_seconds(id) AS window_start",
            f"timestamp_seconds(id + {interval_s - 1}) AS window_end",
        )
