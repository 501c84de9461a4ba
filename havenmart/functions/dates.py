"""Helpers for dates whose month or day may be unknown (0), and for quarters like ``2001-Q3``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    make_date,
    raise_error,
    substring,
    when,
)


def is_impossible_date(year: Column, month: Column, day: Column) -> Column:
    """Return true when month and day are both known but do not form a valid date. Never null."""
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        when(month == 2, 28 + is_leap_year.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = month.between(1, 12) & day.between(1, days_in_month)
    return coalesce(_is_complete_date(month, day) & ~is_valid, lit(False))


def partial_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or null when month or day is unknown. An invalid date fails the job."""
    message = concat(lit("impossible date "), concat_ws("-", year, month, day))
    return when(is_impossible_date(year, month, day), raise_error(message)).when(
        _is_complete_date(month, day), make_date(year, month, day)
    )


def _is_complete_date(month: Column, day: Column) -> Column:
    return (month != 0) & (day != 0)


def period_year(period: Column) -> Column:
    """Extract the year from a period, or null when it does not start with four digits."""
    return when(period.rlike("^[0-9]{4}"), substring(period, 1, 4).cast("long"))


def is_quarter_between(period: Column, start: str, end: str) -> Column:
    """Return true for quarters from ``start`` to ``end`` inclusive, false for years and months."""
    return period.rlike(r"^[0-9]{4}-Q[1-4]\z") & period.between(start, end)


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and a quarter (1 to 4) as a period string such as ``2001-Q3``."""
    return concat(year, lit("-Q"), quarter)
