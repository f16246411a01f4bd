"""Date expressions. Dates are local to the station, so none of these depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_SECONDS_PER_DAY = 86_400
_MICROSECONDS_PER_HOUR = 3_600_000_000


def parse_strict_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def local_date(local_time: Column) -> Column:
    """Extract the date from a local ISO time string. Parsing it as a timestamp would shift it by the zone offset."""
    return parse_strict_date(substring(local_time, 1, 10))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour. ``date_trunc`` would use the session time zone, such as UTC+05:30."""
    microseconds = unix_micros(timestamp)
    return timestamp_micros(
        microseconds - pmod(microseconds, lit(_MICROSECONDS_PER_HOUR))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring(date.cast("string"), 1, 7)


def weekday_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return lit(list(WEEKDAYS))[weekday(date)]


def weekday_number(name: Column) -> Column:
    """Map a weekday name to its ISO number (Monday = 1, Sunday = 7), or 0 for any other value."""
    return coalesce(array_position(lit(list(WEEKDAYS)), name), lit(0))


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date) >= WEEKDAYS.index("Saturday")


def count_days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return datediff(end_date, start_date) + 1
