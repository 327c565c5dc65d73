"""Strict parsers for manually entered dates, numbers and sheet names.

Spark's casts are too lenient (``90d`` casts to a double, ``2024`` to a date), so input is validated
with a regex before casting. Invalid input returns null and never raises an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    dayofmonth,
    explode,
    lit,
    lower,
    make_date,
    month,
    nullif,
    regexp_replace,
    substring_index,
    when,
    year,
)

# Matches 1678 to 2261. Other years are treated as typos, which also bounds the calendar size.
_YEAR = r"(?<year>167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_DAY = r"(?<day>\d\d?)"
_DAY_ABOVE_12 = r"(?<day>1[3-9]|[23]\d)"

_YEAR_MONTH_DAY = rf"\A{_YEAR}-{_MONTH}-{_DAY}\z"
_YEAR_DAY_MONTH = rf"\A{_YEAR}(?<sep>[/-]){_DAY_ABOVE_12}\k<sep>{_MONTH}\z"
_DAY_MONTH_YEAR = rf"\A{_DAY_ABOVE_12}(?<sep>[/-]){_MONTH}\k<sep>{_YEAR}\z"
# Allows trailing text after another separator. A dash is a separator only if there is no slash.
_MONTH_DAY_YEAR = (
    rf"(?s)\A{_MONTH}(?<sep>/|-(?=[^/]*+\z)){_DAY}\k<sep>{_YEAR}(?:\k<sep>.*)?\z"
)

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_NON_NUMERIC_CHAR = r"[^0-9.eE +-]"
_PRODUCT_ID = r"\A\d{1,18}\z"


def _to_iso_format(text: Column, pattern: str) -> Column:
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "${year}-${month}-${day}")
    )


def parse_quote_date(text: Column) -> Column:
    """Parse a month-day-year date, or day-month-year if the first number exceeds 12."""
    iso = coalesce(
        _to_iso_format(text, _MONTH_DAY_YEAR), _to_iso_format(text, _DAY_MONTH_YEAR)
    )
    return iso.try_cast("date")


def parse_month_label(text: Column) -> Column:
    """Parse a dash-separated year-month-day, or year-day-month if the middle number exceeds 12."""
    iso = when(text.rlike(_YEAR_MONTH_DAY), text).otherwise(
        _to_iso_format(text, _YEAR_DAY_MONTH)
    )
    return iso.try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-m-d`` with optional zero padding and no surrounding characters."""
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def is_ambiguous_date(date: Column) -> Column:
    """Return whether swapping day and month gives a different valid date (false for null)."""
    day = dayofmonth(date)
    return date.isNotNull() & (day <= 12) & (day != month(date))


def swap_day_and_month(date: Column) -> Column:
    """Swap the day and month of an ambiguous date. Return null for any other date."""
    return when(
        is_ambiguous_date(date), make_date(year(date), dayofmonth(date), month(date))
    )


def is_finite(number: Column) -> Column:
    """Return whether the number is neither infinite nor NaN."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII number with optional sign, decimal point, exponent and spaces."""
    number = when(~text.rlike(_NON_NUMERIC_CHAR), text).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_product_id(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits."""
    return when(text.rlike(_PRODUCT_ID), text).try_cast("bigint")


def is_client_sheet(sheet: Column) -> Column:
    """Return whether the sheet name identifies a client report."""
    return lower(sheet).contains("client")


def parse_sheet_client(sheet: Column) -> Column:
    """Extract the lowercase client id from a sheet named ``<client>_<report date>[_...]``."""
    return lower(substring_index(sheet, "_", 1))


def sheet_report_date(sheet: Column) -> Column:
    """Extract the report date from a sheet name, or null if it is not a valid report name."""
    second_token = substring_index(substring_index(sheet, "_", 2), "_", -1)
    return when(is_client_sheet(sheet), parse_iso_date(second_token))


def prevent_pushdown(column: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown.

    Spark pushes a filter on a computed column below a ``distinct``, which would parse every raw
    row instead of every distinct string. Filters on a generator's output are not pushed down.
    """
    return explode(array(column))
