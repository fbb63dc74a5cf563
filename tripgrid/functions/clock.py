"""UTC date and time expressions.

All values are derived from Unix epoch seconds, so the session time zone has no effect.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Inclusive hour ranges for the time-of-day buckets. All other hours map to "Night".
MORNING_HOURS = (5, 11)
AFTERNOON_HOURS = (12, 18)
TIMES_OF_DAY = ("Morning", "Afternoon", "Night")

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole ``period_seconds`` intervals from the epoch to ``time``."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``period_seconds``."""
    return F.timestamp_seconds(period_index(time, period_seconds) * period_seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(period_index(time, SECONDS_PER_DAY))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(time, SECONDS_PER_HOUR), 24).cast("int")


def utc_weekday(time: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(time))


def utc_week(time: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing ``time``."""
    return F.trunc(utc_date(time), "week")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a constant timestamp that allows predicate pushdown."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def time_of_day(time: Column | str) -> Column:
    """Bucket ``time`` into ``Morning``, ``Afternoon`` or ``Night``. Null maps to ``Night``."""
    hour = utc_hour(time)
    return (
        F.when(hour.between(*MORNING_HOURS), "Morning")
        .when(hour.between(*AFTERNOON_HOURS), "Afternoon")
        .otherwise("Night")
    )


def weekday_name(time: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(list(WEEKDAYS)), utc_weekday(time))


def month_name(time: Column | str) -> Column:
    """Return the full English month name."""
    return F.get(F.lit(list(MONTHS)), F.month(utc_date(time)) - 1)


def week_label(week_start: Column) -> Column:
    """Format a week as its start and end dates, such as ``2024-12-30/2025-01-05``."""
    return F.concat(
        week_start.cast("string"), F.lit("/"), F.date_add(week_start, 6).cast("string")
    )
