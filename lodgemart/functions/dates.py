"""Date and time expressions. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column

SUNDAY, SATURDAY = 0, 6


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. It is empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        """Return the range covering the month that contains `day`."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __and__(self, other: DateRange) -> DateRange:
        return DateRange(max(self.first, other.first), min(self.last, other.last))


ALL_DATES = DateRange(date.min, date.max)
EMPTY_DATE_RANGE = DateRange(date.max, date.min)


def date_literal(day: date) -> Column:
    """Build a date literal from SQL text to avoid calendar and time zone conversions."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_sql(timestamp: datetime | None) -> str:
    """Format a timestamp as a TIMESTAMP_NTZ SQL literal."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        if timestamp
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def instant(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    return F.expr(timestamp_ntz_sql(timestamp))


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def as_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Round a timestamp up to a date: midnight keeps its date, while a change at noon takes effect the next day."""
    day = as_date(timestamp)
    return F.when(start_of_day(day) == as_column(timestamp), day).otherwise(
        F.date_add(day, 1)
    )


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month number, so that subtracting two gives the difference in calendar months."""
    return F.year(day) * 12 + F.month(day)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_week(day: ColumnOrName) -> Column:
    """Return the weekday number, from 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(day) - 1


def is_weekend(weekday: ColumnOrName) -> Column:
    """Check whether a `day_of_week` number is a Saturday or a Sunday."""
    return as_column(weekday).isin(SUNDAY, SATURDAY)


def in_date_range(day: ColumnOrName, date_range: DateRange) -> Column:
    """Check whether a date falls within an inclusive range."""
    return as_column(day).between(
        date_literal(date_range.first), date_literal(date_range.last)
    )
