"""Jobs that query the versioned holdings history."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from fundflow.book import FundBook
from fundflow.operators import versions
from fundflow.operators.strips import add_skipped_quarters
from fundflow.schemas import HOLDINGS_COLUMNS
from fundflow.sources.outputs import Outputs


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings that no later report has superseded, with their source report."""
    return FundBook.read(spark, data_dir).current_holdings


def best_reported_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every holding, including months with no current version."""
    return FundBook.read(spark, data_dir).best_reported_holdings


def holdings_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = datetime.date(2024, 11, 15),
) -> DataFrame:
    """Return a point-in-time snapshot of holdings, to audit or reproduce past figures."""
    return versions.holdings_as_of(FundBook.read(spark, data_dir).holdings, as_of)


def complete_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild holdings with a placeholder report per skipped quarter, so the gap is imputed."""
    book = FundBook.read(spark, data_dir)
    holdings = book.holdings_from(add_skipped_quarters(book.strips))
    return holdings.select(*HOLDINGS_COLUMNS, "is_added")


def compact_holdings_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history with consecutive identical versions of a month merged into one."""
    compacted = versions.compact_history(FundBook.read(spark, data_dir).holdings)
    return Outputs(spark, output_dir).write("compact_holdings", compacted)


def version_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with zero or multiple current versions, which AUM would omit or double-count."""
    return versions.find_version_violations(FundBook.read(spark, data_dir).holdings)


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every holding that a later report restated, with the effect on AUM."""
    book = FundBook.read(spark, data_dir)
    return versions.restatements(book.holdings, book.on_reported_dates(book.nav))


def aum_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's total AUM as of each quarter end, and the restated amount."""
    book = FundBook.read(spark, data_dir)
    return versions.compute_aum_vintages(
        book.holdings, book.on_reported_dates(book.nav)
    )
