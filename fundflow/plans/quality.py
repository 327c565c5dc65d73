"""Jobs that report data quality issues."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundflow import publishing
from fundflow.book import FundBook
from fundflow.execution import run_concurrently
from fundflow.operators import clients, fees
from fundflow.quality import curation, imputation, market, quarantine, reports, tickers
from fundflow.sources.outputs import Outputs


def clean_nav_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct quote date string is parsed, flagging invalid or ambiguous ones."""
    return market.quote_date_spellings(FundBook.read(spark, data_dir).raw["nav_quotes"])


def clean_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each month label is parsed, flagging those that are invalid or not a month end."""
    return reports.month_label_spellings(
        FundBook.read(spark, data_dir).raw["report_cells"]
    )


def report_quality_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write findings for invalid names, labels, tickers, cells and duplicates in client reports."""
    book = FundBook.read(spark, data_dir)
    cells = book.raw["report_cells"]
    findings = reports.report_quality_findings(cells, book.catalog, book.products)
    return Outputs(spark, output_dir).write("report_findings", findings)


def market_quality_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid dates and values, duplicates and unknown products in quotes and fees."""
    book = FundBook.read(spark, data_dir)
    findings = market.market_quality_findings(
        book.quotes, book.fee_records, book.products, book.calendar_bounds
    )
    return Outputs(spark, output_dir).write("market_findings", findings)


def nav_swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose ambiguous date is probably day-first, based on when they were received."""
    book = FundBook.read(spark, data_dir)
    return market.nav_swapped_dates(book.quotes, book.standing_quotes)


def holdings_outliers(
    spark: SparkSession, data_dir: str, limit: float = 20.0
) -> DataFrame:
    """Detect likely unit or sign errors in reported holdings, which would cause spurious flows."""
    return reports.holdings_outliers(
        FundBook.read(spark, data_dir).report_months, limit
    )


def unknown_ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely product for each unmatched ticker."""
    book = FundBook.read(spark, data_dir)
    return tickers.suggest_ticker_matches(book.raw["report_cells"], book.products)


def client_reporting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's timeliness, skipped quarters, resubmissions and gaps."""
    book = FundBook.read(spark, data_dir)
    return reports.client_reporting_scorecard(book.catalog, book.report_months)


def remaining_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in holdings, prices and fees that remain after imputation, per held product."""
    book = FundBook.read(spark, data_dir)
    return imputation.find_remaining_gaps(book.holdings, book.nav, book.expense_ratios)


def imputation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much monthly AUM and revenue depends on imputed holdings, prices or ratios."""
    return imputation.compute_imputation_exposure(
        FundBook.read(spark, data_dir).monthly_analytics
    )


def input_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input row counts: accepted rows, and quarantined rows by reason."""
    book = publishing.staged(FundBook.read(spark, data_dir))
    counts = (
        quarantine.reconcile(
            table_name, book.raw[table_name], publishing.rejected_rows(book, table_name)
        )
        for table_name in publishing.QUARANTINES
    )
    return reduce(DataFrame.union, counts)


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each resubmission's changes. Superseded deliveries do not appear in the holdings."""
    return reports.resubmission_changes(FundBook.read(spark, data_dir).cells)


def overdue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients with an overdue report, and the AUM that depends on their last report."""
    book = FundBook.read(spark, data_dir)
    return reports.overdue_reports(
        book.catalog, clients.client_monthly_aum(book.monthly_analytics)
    )


def fee_register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fee records that do not match the fee change register."""
    book = FundBook.read(spark, data_dir)
    return fees.fee_register_mismatches(book.fee_records, book.raw["fee_changes"])


def curated_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly analytics from corrected inputs, and a log of every correction."""
    book = publishing.staged(FundBook.read(spark, data_dir))
    output_store = Outputs(spark, output_dir)
    curated_book, corrections = curation.curate(book)
    analytics = curation.next_to_uncurated(
        curated_book.monthly_analytics, book.monthly_analytics
    )
    stored_analytics, _ = run_concurrently(
        spark,
        lambda: output_store.write("curated_analytics", analytics),
        lambda: output_store.write("corrections", corrections),
    )
    return stored_analytics
