"""Calendar features for a trading day. Weeks and weekdays follow ISO 8601."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_MONTH = 4.0


def weekday(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def iso_week(day: Column) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return F.weekofyear(day).cast("bigint")


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year. For example, 2021-01-01 falls in week 53 of 2020."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def months_since_month(day: Column, year: Column, month: Column) -> Column:
    """Return the number of calendar months from the given year and month to `day`; negative if `day` is earlier."""
    return 12 * (F.year(day).cast("bigint") - year) + (F.month(day) - month)


def months_since_week(day: Column, year: Column, week: Column) -> Column:
    """Return the months from the given year and week to `day`, at four weeks per month; negative if `day` is earlier.

    The calendar year is paired with the ISO week, so the value jumps by about 12 around the year boundary.
    """
    return (
        12 * (F.year(day).cast("bigint") - year)
        + (iso_week(day) - week) / WEEKS_PER_MONTH
    )
