"""UTC date ranges. Event tables are partitioned and reprocessed by UTC date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

PROCESS_DATE = "process_date"


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(timezone.utc).date()


def to_utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`. A bound of None is open-ended."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def spanning(cls, days: Iterable[date | None]) -> DayRange | None:
        """Return the smallest range containing all non-null dates, or None if there are none."""
        non_null_days = [day for day in days if day is not None]
        return cls(min(non_null_days), max(non_null_days)) if non_null_days else None

    def __contains__(self, day: date) -> bool:
        return self.overlaps(day, day)

    def overlaps(self, first: date, last: date) -> bool:
        return (self.first or date.min) <= last and first <= (self.last or date.max)

    @property
    def moments(self) -> tuple[datetime | None, datetime | None]:
        """The range's start (inclusive) and end (exclusive) as UTC timestamps."""
        end = self.last and to_utc_midnight(self.last + timedelta(days=1))
        return self.first and to_utc_midnight(self.first), end

    def covers(self, timestamp: Column) -> Column:
        """Build a range filter on the raw timestamp, not its date, to allow predicate pushdown."""
        (start, end), predicate = self.moments, F.lit(True)
        if start:
            predicate &= timestamp >= start
        if end:
            predicate &= timestamp < end
        return predicate


ALL_DATES = DayRange()
