"""The coverage window of a rolling report, and two compact encodings for months.

A date is encoded as ``january``, the corresponding day in January of its year, and ``slot``, the
month offset from that day. All month ends in a year map to 31 January.

A *month mask* is a bitmask with one bit per expected month of a report, with the oldest month in
the lowest bit. Masks are aggregated with ``bit_or``, so a delivery of any size is reduced to an
integer before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
    transform,
    when,
)

from fundflow.functions.calendars import (
    is_month_end,
    latest_month_end,
    month_index,
    shift_month_end,
)

# Reports arrive every 3 months and cover 12, so the next report restates all but the oldest 3.
MONTHS_COVERED = 12
MONTHS_BETWEEN_REPORTS = 3
ALL_MONTHS_MASK = (1 << MONTHS_COVERED) - 1
SLOTS_PER_YEAR = 12


def year_and_slot_columns(date_col: str) -> dict[str, Column]:
    """Encode a date as ``january`` and ``slot`` columns. ``add_months`` reverses the encoding."""
    day_expr = f"if({date_col} = last_day({date_col}), 31, day({date_col}))"
    return {
        "january": expr(f"make_date(year({date_col}), 1, {day_expr})"),
        "slot": F.month(date_col) - 1,
    }


def month_age(month: Column | str, report_date: Column | str) -> Column:
    """Return the number of months from ``month`` to the last month end the report covers."""
    return month_index(date_add(report_date, 1)) - 1 - month_index(month)


def is_expected_month(month: Column | str, report_date: Column | str) -> Column:
    """Return whether ``month`` is a month end within the report's coverage window."""
    return is_month_end(month) & month_age(month, report_date).between(
        0, MONTHS_COVERED - 1
    )


def month_mask(january: str, filled_slots: str, report_date: str) -> Column:
    """Convert a year's bitmask of filled slots to a mask over the report's expected months."""
    bit_offset = MONTHS_COVERED - 1 - month_age(january, report_date)
    shifted = call_function(
        "shiftleft", expr(f"bigint({filled_slots})"), bit_offset + SLOTS_PER_YEAR
    )
    mask = shiftright(shifted, SLOTS_PER_YEAR).bitwiseAND(ALL_MONTHS_MASK).cast("int")
    return when(
        is_month_end(january) & bit_offset.between(-SLOTS_PER_YEAR, MONTHS_COVERED),
        mask,
    ).otherwise(0)


def months_outside(mask: Column | str, report_date: Column | str) -> Column:
    """Return the expected month ends that are missing from the mask, oldest first."""
    oldest_month = add_months(latest_month_end(report_date), 1 - MONTHS_COVERED)
    offsets = sequence(lit(0), lit(MONTHS_COVERED - 1))
    missing_offsets = F.filter(offsets, lambda offset: getbit(mask, offset) == 0)
    return transform(
        missing_offsets, lambda offset: shift_month_end(oldest_month, offset)
    )


def expected_months(report_date: Column | str) -> Column:
    """Return the month ends in the report's coverage window, oldest first."""
    return months_outside(lit(0), report_date)


def restatement_cutoff(report_date: Column | str) -> Column:
    """Return the date from which a report's months are superseded by the client's next report."""
    return add_months(report_date, -(MONTHS_COVERED - MONTHS_BETWEEN_REPORTS - 1))
