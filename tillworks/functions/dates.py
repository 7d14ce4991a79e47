"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    datediff,
    last_day,
    lit,
    month,
    sequence,
    timestamp_add,
    to_date,
    to_timestamp_ntz,
    transform,
    when,
    year,
)

from tillworks.functions.columns import ColumnLike, as_column

DAY_FORMAT = "yyyy-MM-dd"

CalendarUnit = Literal["day", "month"]


def parse_timestamp(text: ColumnLike, pattern: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``. Under ANSI mode, malformed input fails the job."""
    return to_timestamp_ntz(text, lit(pattern) if pattern else None)


def parse_day(text: ColumnLike) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def format_timestamp(timestamp: ColumnLike, pattern: str = DAY_FORMAT) -> Column:
    """Format a date or timestamp as a string, ``yyyy-MM-dd`` by default."""
    return date_format(timestamp, pattern)


def add_days(timestamp: ColumnLike, days: ColumnLike) -> Column:
    """Add a per-row number of days to a timestamp, preserving the time of day."""
    return timestamp_add("DAY", days, timestamp)


def days_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def month_end(timestamp: ColumnLike) -> Column:
    """Return the last day of the month, which reports use as the month label."""
    return last_day(to_date(timestamp))


def month_index(timestamp: ColumnLike) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def date_parts(timestamp: ColumnLike) -> dict[str, Column]:
    """Extract ``year`` and ``month`` columns from a timestamp, for use in ``withColumns``."""
    return {"year": year(timestamp), "month": month(timestamp)}


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00, including fractional seconds."""
    elapsed = as_column(timestamp).cast("timestamp_ntz") - parse_timestamp(
        lit("1970-01-01")
    )
    return elapsed.cast("decimal(20, 6)").cast("double")


def calendar_periods(
    start: ColumnLike, end: ColumnLike, unit: CalendarUnit = "day"
) -> Column:
    """Build an array of daily or month-end dates from ``start`` to ``end`` inclusive."""
    start = to_date(start)
    if unit == "day":
        return transform(
            sequence(lit(0), days_between(end, start)),
            lambda offset: date_add(start, offset),
        )
    offsets = sequence(lit(0), month_index(end) - month_index(start))
    return transform(offsets, lambda offset: last_day(add_months(start, offset)))
