"""Extract date and time parts from timestamps in UTC.

Values are derived from the Unix epoch offset, so results are independent of the session time zone
and jobs never need to change that setting.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from spokehouse.functions import ColumnOrName

HOUR_SEC = 3_600
DAY_SEC = 86_400
MICROS_PER_SEC = 1_000_000

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)
WORKDAYS = (MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY)
WEEKEND = (SATURDAY, SUNDAY)
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def epoch_period_index(instant: ColumnOrName, period_sec: int) -> Column:
    """Return the number of complete ``period_sec`` periods between the epoch and ``instant``."""
    return floor(unix_seconds(instant) / period_sec)


def day(instant: ColumnOrName) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_period_index(instant, DAY_SEC).cast("int"))


def month(instant: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return trunc(day(instant), "month")


def year(instant: ColumnOrName) -> Column:
    """Return the UTC year."""
    return F.year(day(instant)).cast("long")


def hour(instant: ColumnOrName) -> Column:
    """Return the hour of the day (0-23)."""
    return pmod(epoch_period_index(instant, HOUR_SEC), 24)


def weekday(instant: ColumnOrName) -> Column:
    """Return the day of the week (1 = Sunday), offset because the epoch was a Thursday."""
    return pmod(epoch_period_index(instant, DAY_SEC) + (THURSDAY - 1), 7) + 1


def hour_of_week(instant: ColumnOrName) -> Column:
    """Return the number of hours since Sunday 00:00 (0-167)."""
    return pmod(
        epoch_period_index(instant, HOUR_SEC) + 24 * (THURSDAY - 1), 7 * 24
    ).cast("int")


def hour_by_day_type(instant: ColumnOrName) -> Column:
    """Return the hour of the day, encoded as 0-23 on weekdays and 24-47 on weekends."""
    return hour(instant) + when(weekday(instant).isin(*WEEKEND), 24).otherwise(0)


def hour_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(epoch_period_index(instant, HOUR_SEC) * HOUR_SEC)


def midnight(date_col: ColumnOrName) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * DAY_SEC)


def midnight_literal(date_value: date) -> Column:
    """Return 00:00 UTC on the given date as a literal, which allows predicate pushdown."""
    return lit(datetime(date_value.year, date_value.month, date_value.day, tzinfo=UTC))


def date_id(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        F.year(date_col).cast("long") * 10_000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SEC
