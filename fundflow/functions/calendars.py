"""Month-end and quarter arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    dayofmonth,
    equal_null,
    expr,
    last_day,
    lit,
    month,
    quarter,
    sequence,
    transform,
    trunc,
    weekday,
    when,
    year,
)


def is_month_end(date: Column | str) -> Column:
    """Return whether the date is the last day of its month (false for null)."""
    return equal_null(dayofmonth(date_add(date, 1)), lit(1))


def is_weekday(date: Column | str) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return weekday(date) < 5


def month_index(date: Column | str) -> Column:
    """Return a sequential month number. Subtracting two gives the difference in months."""
    return year(date) * 12 + month(date)


def quarter_index(date: Column | str) -> Column:
    """Return a sequential calendar quarter number."""
    return year(date) * 4 + quarter(date)


def shift_month_end(date: Column | str, months: Column | int) -> Column:
    """Add ``months`` to the date and return the last day of the resulting month."""
    return last_day(add_months(date, months))


def latest_month_end(date: Column | str) -> Column:
    """Return the latest month end on or before the date."""
    return date_sub(trunc(date_add(date, 1), "month"), 1)


def quarter_end(date: Column | str) -> Column:
    """Return the last day of the date's calendar quarter."""
    return shift_month_end(trunc(date, "quarter"), 2)


def days_between(first: Column, last: Column) -> Column:
    """Return an array of days from ``first`` to ``last``, or null if ``last`` is earlier."""
    return when(first <= last, sequence(first, last))


def month_ends_between(first: Column, last: Column) -> Column:
    """Return an array of month ends from ``first`` to ``last``, or null if ``last`` is earlier."""
    month_starts = sequence(trunc(first, "month"), last, expr("INTERVAL 1 MONTH"))
    month_ends = transform(month_starts, lambda start: last_day(start))
    return when(first <= last, F.filter(month_ends, lambda end: end <= last))
