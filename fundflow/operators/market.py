"""Market data time series: daily prices and month-end expense ratios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, when

from fundflow.functions.calendars import days_between, is_month_end, month_ends_between
from fundflow.functions.parsing import parse_iso_date, parse_quote_date
from fundflow.operators import timeseries
from fundflow.operators.timeseries import Fill, Series
from fundflow.schemas import EXPENSE_COLUMNS

NAV = Series(
    date="market_date",
    value="net_asset_value",
    flag="is_nav_backfilled",
    parse_date=parse_quote_date,
    dates_between=days_between,
)
EXPENSE_SERIES = Series(
    date="last_modified_date",
    value="expense_ratio",
    flag="is_expense_ratios_backfilled",
    parse_date=parse_iso_date,
    dates_between=month_ends_between,
)


def is_off_fee_calendar() -> Column:
    """Return whether a fee record's date is not a month end within its ``calendar`` bounds."""
    is_in_bounds = expr(
        f"{EXPENSE_SERIES.date} BETWEEN calendar.first_day AND calendar.last_day"
    )
    return ~(is_month_end(EXPENSE_SERIES.date) & is_in_bounds.eqNullSafe(True))


def expense_ratios(
    fee_records: DataFrame, bounds: DataFrame, fill: Fill = Fill.NEXT
) -> DataFrame:
    """Return an expense ratio for every product with records and every month end within the bounds.

    Off-calendar records are not used to fill gaps, but their products still appear in the output.
    """
    on_calendar = timeseries.with_calendar_bounds(fee_records, bounds).withColumn(
        EXPENSE_SERIES.date, when(~is_off_fee_calendar(), col(EXPENSE_SERIES.date))
    )
    deduplicated = timeseries.deduplicate_observations(on_calendar, EXPENSE_SERIES)
    with_adjacent = timeseries.with_adjacent_observations(
        deduplicated, EXPENSE_SERIES, bounds
    )
    return timeseries.densify(with_adjacent, EXPENSE_SERIES, fill).select(
        EXPENSE_COLUMNS
    )


def quoted_days(deduplicated_quotes: DataFrame) -> DataFrame:
    """Return the days on which each product has an observed price."""
    return deduplicated_quotes.select("product_id", NAV.date, NAV.value).dropna()


def latest_prices(deduplicated_quotes: DataFrame) -> DataFrame:
    """Return each product's latest quote, with the date and NAV of the previous one."""
    date_window = Window.partitionBy("product_id").orderBy(NAV.date)
    return (
        quoted_days(deduplicated_quotes)
        .withColumns(
            {
                "previous_date": lag(NAV.date).over(date_window),
                "previous_nav": lag(NAV.value).over(date_window),
                "is_latest": lead(NAV.date).over(date_window).isNull(),
            }
        )
        .filter("is_latest")
        .drop("is_latest")
    )
