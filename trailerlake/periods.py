"""Date ranges used to run and rerun batch jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

ONE_DAY = timedelta(days=1)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"The range {self} ends before it starts.")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __contains__(self, day: object) -> bool:
        """Check whether a date, or a partition value such as 2024-03-05, is in the range."""
        return self.first.isoformat() <= str(day) <= self.last.isoformat()

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Parse a range such as `2024-03-01..2024-03-07`, or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def spanning(cls, df: DataFrame, date_col: Column | str) -> DayRange:
        """Return the smallest range covering `date_col`, or an arbitrary day if `df` is empty."""
        first, last = df.agg(F.min(date_col), F.max(date_col)).first()
        return (
            cls(first, last)
            if first
            else cls(VALID_DATE_RANGE.first, VALID_DATE_RANGE.first)
        )

    @property
    def is_one_day(self) -> bool:
        """Whether the range is a single day, as in a daily run rather than a backfill."""
        return self.first == self.last

    @property
    def start(self) -> datetime:
        """Inclusive start timestamp: midnight UTC on the first day."""
        return midnight(self.first)

    @property
    def end(self) -> datetime:
        """Exclusive end timestamp: midnight UTC after the last day."""
        return midnight(self.last + ONE_DAY)

    def holds(self, date_col: str) -> Column:
        """Return a predicate that checks whether `date_col` is in the range."""
        return col(date_col).between(self.first, self.last)

    def clamp(self, date_col: Column) -> Column:
        """Clamp a date column to the bounds of the range."""
        return least(greatest(date_col, lit(self.first)), lit(self.last))

    def widen(self, days_before: int, days_after: int) -> DayRange:
        """Return the range extended by the given number of days at each end."""
        return DayRange(
            self.first - days_before * ONE_DAY, self.last + days_after * ONE_DAY
        )

    def split(self, day: date) -> list[DayRange]:
        """Split into the dates before `day` and those from `day` onward, omitting an empty part."""
        if not self.first < day <= self.last:
            return [self]
        return [DayRange(self.first, day - ONE_DAY), DayRange(day, self.last)]

    def halves(self) -> list[DayRange]:
        """Split into two ranges of roughly equal length; a single day yields one range."""
        return self.split(self.last - (self.last - self.first).days // 2 * ONE_DAY)


@dataclass(frozen=True)
class DaySet(DayRange):
    """A date range with gaps, which the `holds` predicate excludes."""

    days: frozenset[date]

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str) -> DayRange:
        """Collect the distinct dates in `date_col`, as a plain `DayRange` if contiguous."""
        days = {day for (day,) in df.select(date_col).distinct().collect()} or {
            VALID_DATE_RANGE.first
        }
        first, last = min(days), max(days)
        has_gaps = len(days) <= (last - first).days
        return cls(first, last, frozenset(days)) if has_gaps else DayRange(first, last)

    def __contains__(self, day: object) -> bool:
        return super().__contains__(day) and date.fromisoformat(str(day)) in self.days

    def holds(self, date_col: str) -> Column:
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(self.days))
        return expr(f"{date_col} IN ({date_literals})")

    def widen(self, days_before: int, days_after: int) -> DaySet:
        widened = {
            day + offset * ONE_DAY
            for day in self.days
            for offset in range(-days_before, days_after + 1)
        }
        return DaySet(min(widened), max(widened), frozenset(widened))


# All dates that a device's 32-bit Unix timestamp can represent.
VALID_DATE_RANGE = DayRange(date(1970, 1, 1), date(2106, 2, 7))

# As-of time and preceding month for the predefined queries. Jobs take these as arguments.
SNAPSHOT_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)
SNAPSHOT_MONTH = DayRange(date(2024, 3, 1), date(2024, 3, 31))


def split_backfill_and_recent(now: datetime, recent_days: int = 16) -> list[DayRange]:
    """Split `VALID_DATE_RANGE` into backfill and recent ranges at `recent_days` before `now`."""
    return VALID_DATE_RANGE.split(now.date() - recent_days * ONE_DAY)
