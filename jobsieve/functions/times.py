"""Expressions for timezone-naive (``timestamp_ntz``) timestamps.

Spark's formatting and truncation functions convert through the session time zone, where some
wall-clock times don't exist. These expressions return the same result in every time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    make_ym_interval,
    substring,
    translate,
    when,
    year,
)

from jobsieve.functions.text import ColumnOrName, as_column, or_default

# Timestamp resolution: "> x" is equivalent to ">= x + ONE_MICROSECOND".
ONE_MICROSECOND = timedelta(microseconds=1)

DATE_TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_EPOCH = datetime(1970, 1, 1)
_MAX_YEAR = 9999


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast the timestamp to a date."""
    return as_column(time).cast("date")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return to_calendar_date(time).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time)
    )


def format_timestamp(time: ColumnOrName) -> Column:
    """Format the timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return substring(as_column(time).cast("string"), 1, 19)


def format_compact_timestamp(time: ColumnOrName) -> Column:
    """Format the timestamp as ``YYYYMMDD_HHMMSS`` for use in names."""
    return translate(format_timestamp(time), " -:", "_")


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """Format the timestamp as ISO 8601, including any fractional seconds."""
    return translate(as_column(time).cast("string"), " ", "T")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS[.ffffff]``; return null if malformed or invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(rf"\A{DATE_TIME_PATTERN}(\.[0-9]{{1,6}})?\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `seconds_between` rounded down to an integer."""
    return floor(seconds_between(start, end)).cast("bigint")


def get_period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the tumbling window index for ``duration``, using whole seconds since the epoch."""
    return floor(
        whole_seconds_between(timestamp_literal(_EPOCH), time)
        / duration.total_seconds()
    )


def add_periods(
    start: datetime, frequency: ColumnOrName, count: ColumnOrName
) -> Column:
    """Add ``count`` (1 if null) weeks, calendar months or, by default, days to ``start``.

    Month arithmetic clamps to the end of the month. Results outside years 1 to 9999 are null.
    """
    frequency = as_column(frequency)
    count = or_default(count, 1).cast("bigint")
    days = when(frequency == "weekly", count * 7).otherwise(count)

    def null_if_out_of_range(units: Column, units_per_year: int) -> Column:
        return when(F.abs(units) <= _MAX_YEAR * units_per_year, units.cast("int"))

    plus_months = timestamp_literal(start) + make_ym_interval(
        months=null_if_out_of_range(count, 12)
    )
    plus_days = timestamp_literal(start) + make_dt_interval(
        days=null_if_out_of_range(days, 366)
    )
    result = when(frequency == "monthly", plus_months).otherwise(plus_days)
    return when(year(result).between(1, _MAX_YEAR), result)
