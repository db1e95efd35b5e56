"""Date and time column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_datetime(value) -> dt.datetime:
    """Parse a parameter given as ``datetime``, ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def to_date(value) -> dt.date:
    return to_datetime(value).date()


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal (club wall-clock time).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose ``column`` lies in ``[start, end)``."""
    return df.where((F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(end)))


def date_lit(value) -> Column:
    return F.lit(to_date(value))


def month_start(value) -> dt.datetime:
    d = to_datetime(value)
    return dt.datetime(d.year, d.month, 1)


def add_months(value, months: int) -> dt.datetime:
    """Same day ``months`` later (clamped to the month's last day), time kept."""
    d = to_datetime(value)
    index = d.year * 12 + d.month - 1 + months
    year, month = index // 12, index % 12 + 1
    last_day = calendar.monthrange(year, month)[1]
    return d.replace(year=year, month=month, day=min(d.day, last_day))


def month_bounds(value) -> tuple[dt.datetime, dt.datetime]:
    """Half-open bounds of the month holding ``value``."""
    start = month_start(value)
    return start, add_months(start, 1)


def months_crossed(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: Dec 31 to Jan 1 is one."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def days_between(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start``'s date to ``end``'s date."""
    return F.datediff(F.to_date(end), F.to_date(start))


def age_years(dob: Column, at: Column) -> Column:
    """Whole years completed at ``at`` (birthday rule); NULL when ``dob`` is NULL."""
    at_date = F.to_date(at)
    years = F.year(at_date) - F.year(dob)
    before_birthday = (F.month(at_date) < F.month(dob)) | (
        (F.month(at_date) == F.month(dob)) & (F.dayofmonth(at_date) < F.dayofmonth(dob))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_months(dob: Column, at: Column) -> Column:
    """Whole months completed at ``at``: a month is complete once the birth day's number is reached."""
    at_date = F.to_date(at)
    return months_crossed(dob, at_date) - F.when(F.dayofmonth(at_date) < F.dayofmonth(dob), 1).otherwise(0)


def age_by_month(dob: Column, at: Column) -> Column:
    """Age in years that rises on the first day of the birth month."""
    return (F.year(at) - F.year(dob) - F.when(F.month(at) < F.month(dob), 1).otherwise(0)).cast("int")


def age_by_day_of_year(dob: Column, at: Column) -> Column:
    """Age in years that rises on the birthday's number within the year, a day off where leap years differ."""
    return (F.year(at) - F.year(dob) - F.when(F.dayofyear(at) < F.dayofyear(dob), 1).otherwise(0)).cast("int")


def age_at_year_end(dob: Column, at: Column) -> Column:
    """The age reached in the calendar year of ``at``, whether or not the birthday has passed."""
    return (F.year(at) - F.year(dob)).cast("int")


def pay_period(date: Column) -> Column:
    """Half-month pay period: ``yyyyMM1`` for days 1-15, ``yyyyMM2`` otherwise."""
    half = F.when(F.dayofmonth(date) <= 15, F.lit("1")).otherwise(F.lit("2"))
    return F.concat(F.date_format(date, "yyyyMM"), half)


def quarter_hour_bin(ts: Column) -> Column:
    """Quarter-hour bin with edges at minutes 15, 30 and 45 inclusive: 0-15, 16-30, 31-45, 46-59."""
    return F.floor(F.greatest(F.minute(ts) - 1, F.lit(0)) / 15).cast("int")


def first_of_month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")
