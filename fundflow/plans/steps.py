"""Intermediate stages of the core tables as standalone jobs, for tracing a value to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from fundflow.book import FundBook
from fundflow.functions.calendars import days_between, month_ends_between
from fundflow.functions.reporting import expected_months
from fundflow.operators import holdings, reports, splits, valuation
from fundflow.operators.products import match_products
from fundflow.operators.reports import REPORT_KEY, REPORT_MONTH_KEY
from fundflow.operators.timeseries import Fill
from fundflow.schemas import HOLDINGS_KEY, NAV_KEY, POSITION_MONTH_KEY
from fundflow.sources.tables import TableFolder


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of the years that have quotes, which bound both calendars."""
    return FundBook.read(spark, data_dir).calendar_bounds


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the daily calendar used to fill each product's prices."""
    days = days_between(col("first_day"), col("last_day"))
    return year_bounds(spark, data_dir).select(explode(days).alias("market_date"))


def month_end_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the month-end calendar used to fill each product's expense ratios."""
    months = month_ends_between(col("first_day"), col("last_day"))
    return year_bounds(spark, data_dir).select(explode(months).alias("month_date"))


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and calendar day, with a null price where there is no quote."""
    observed_nav = "if(is_nav_backfilled, NULL, net_asset_value) AS net_asset_value"
    return FundBook.read(spark, data_dir).nav.selectExpr(*NAV_KEY, observed_nav)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NAV table with gaps forward-filled instead of backfilled."""
    return FundBook(TableFolder(spark, data_dir), fill=Fill.PREVIOUS).nav


def coerce_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fee record with its raw date string and parsed date (null if unparseable)."""
    return FundBook.read(spark, data_dir).fee_records.select(
        "product_id", "date_text", "last_modified_date", "expense_ratio", "received_at"
    )


def stamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all deliveries, even superseded ones, with the client and date from the sheet name."""
    cells = FundBook.read(spark, data_dir).raw["report_cells"]
    return reports.with_report_key(cells.select("sheet", "received_at").distinct())


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all effective deliveries, with raw and parsed labels and values."""
    book = FundBook.read(spark, data_dir)
    cells = reports.filter_effective_deliveries(book.cells, book.catalog)
    location_cols = ["sheet", "row_idx", "col_idx"]
    return cells.select(
        *REPORT_KEY,
        *location_cols,
        "ticker",
        "month_label",
        "month_date",
        "holdings",
        "units"
    )


def trailing_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twelve month ends that each report is expected to cover."""
    months = explode(expected_months("quarter_date")).alias("month_date")
    return FundBook.read(spark, data_dir).catalog.select(*REPORT_KEY, months)


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each expected month that is missing from a report."""
    months = explode(reports.missing_months()).alias("month_date")
    return FundBook.read(spark, data_dir).catalog.select(*REPORT_KEY, months)


def missing_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added by padding: one per report, ticker and missing month."""
    return (
        FundBook.read(spark, data_dir)
        .report_months.filter("is_padded")
        .select(REPORT_MONTH_KEY)
    )


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned reports to products on ticker, dropping unmatched tickers."""
    book = FundBook.read(spark, data_dir)
    matched = match_products(book.report_months, book.products)
    return matched.select(*HOLDINGS_KEY, "ticker", "units")


def flag_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in the matched reports with 0, and flag all zeros for imputation."""
    return holdings.flag_missing(join_products(spark, data_dir).drop("ticker"))


def split_adjust_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flagged holdings to the units traded in their month, before imputation."""
    share_splits = FundBook.read(spark, data_dir).raw["share_splits"]
    flagged = splits.with_split_history(flag_imputed(spark, data_dir), share_splits)
    return splits.split_adjust_holdings(flagged)


def repair_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every holding flagged for imputation, with its resulting value and the rule used."""
    repaired = holdings.repair_holdings(split_adjust_holdings(spark, data_dir))
    return repaired.filter("is_holdings_backfilled").select(
        *HOLDINGS_KEY, "holdings", "repair_rule"
    )


def close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each reported month, for every ticker."""
    versioned = holdings.add_validity_periods(
        FundBook.read(spark, data_dir).report_months
    )
    return versioned.select(*REPORT_MONTH_KEY, "start_date", "end_date")


def join_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current holdings with their source report and the NAV used to value them."""
    book = FundBook.read(spark, data_dir)
    return valuation.with_nav(book.current_holdings, book.on_reported_dates(book.nav))


def join_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense ratio used for each daily revenue value in the monthly analytics."""
    return FundBook.read(spark, data_dir).valued_holdings.select(
        *POSITION_MONTH_KEY,
        "expense_ratio",
        "is_expense_ratios_backfilled",
        "daily_revenue"
    )
