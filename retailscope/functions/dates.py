"""Date expressions with the calendar conventions of the reports.

Weeks start on Sunday (day 1) and end on Saturday (day 7); week 1 of a year
holds 1 January, so a year's last week may be number 53 or 54. Month and day
names are full English words. Month differences count calendar-month
boundaries, so 31 January to 1 February is one month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_label(d: Column) -> Column:
    """``yyyy-MM`` of a date; NULL for a NULL date."""
    return F.date_format(d, "yyyy-MM")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_index(d: Column) -> Column:
    """Months since year 0: equal for dates in the same calendar month."""
    return F.year(d) * 12 + F.month(d) - 1


def months_between_boundaries(first: Column, d: Column) -> Column:
    """Calendar-month boundaries crossed from ``first`` to ``d``."""
    return (month_index(d) - month_index(first)).cast("int")


def week_of_year(d: Column) -> Column:
    """Sunday-based week number; week 1 holds 1 January."""
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def week_start(d: Column) -> Column:
    """First day of the date's week within its year: its Sunday, or 1 January."""
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return F.greatest(sunday, F.trunc(d, "year"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date, whatever the session zone."""
    return F.unix_date(d).cast("long") * MICROS_PER_DAY


def utc_day(ts: Column) -> Column:
    """Days since the epoch of the UTC calendar date of a timestamp."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("long")
