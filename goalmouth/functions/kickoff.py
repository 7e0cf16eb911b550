"""Date and time expressions over a column of epoch seconds.

All values are derived arithmetically from the UTC epoch day, so results are independent of the
session and system time zones.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MICROS_PER_SECOND = 1_000_000


def day_start_epoch(day: date) -> int:
    """Return midnight UTC on the given date, in epoch seconds."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def kickoff_timestamp(epoch_col: str = "date_unix") -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(epoch_col)


def epoch_day(epoch_col: str = "date_unix") -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.floor(F.col(epoch_col) / SECONDS_PER_DAY)


def kickoff_date(epoch_col: str = "date_unix") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(epoch_day(epoch_col).cast("int"))


def kickoff_hour(epoch_col: str = "date_unix") -> Column:
    """Return the hour, 0 to 23."""
    return (F.pmod(epoch_col, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def kickoff_day(epoch_col: str = "date_unix") -> Column:
    """Return the day of the month."""
    return F.dayofmonth(kickoff_date(epoch_col))


def kickoff_week(epoch_col: str = "date_unix") -> Column:
    """Return the ISO week number."""
    return F.weekofyear(kickoff_date(epoch_col))


def kickoff_month(epoch_col: str = "date_unix") -> Column:
    """Return the month, 1 to 12."""
    return F.month(kickoff_date(epoch_col))


def kickoff_year(epoch_col: str = "date_unix") -> Column:
    """Return the calendar year, which can differ from the ISO week year around New Year."""
    return F.year(kickoff_date(epoch_col))


def kickoff_weekday(epoch_col: str = "date_unix") -> Column:
    """Return the day of the week, 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(kickoff_date(epoch_col))


def week_start(epoch_col: str = "date_unix") -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(kickoff_date(epoch_col), "week")


def day_label(epoch_col: str = "date_unix") -> Column:
    """Format the date as ``YYYY-MM-DD``, as used in daily batch names."""
    return kickoff_date(epoch_col).cast("string")


def month_label(epoch_col: str = "date_unix") -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.substring_index(day_label(epoch_col), "-", 2)
