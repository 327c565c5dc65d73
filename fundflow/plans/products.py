"""Jobs that report on products: prices, flows and holders."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.book import FundBook
from fundflow.operators import holders, prices, product_flows


def _load_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    book = FundBook.read(spark, data_dir)
    return prices.price_steps(book.standing_quotes, book.raw["share_splits"])


def split_adjusted_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices per original unit, removing the jumps caused by splits."""
    return FundBook.read(spark, data_dir).adjusted_nav


def nav_gap_runs(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Find price gaps of at least ``min_days``; the default excludes holiday weekends."""
    return prices.nav_gap_runs(FundBook.read(spark, data_dir).linked_quotes, min_days)


def nav_jump_alerts(
    spark: SparkSession, data_dir: str, low: float = 0.7, high: float = 1.4
) -> DataFrame:
    """Detect large price jumps and classify them as split-related or likely errors."""
    return prices.nav_jump_alerts(_load_price_steps(spark, data_dir), low, high)


def nav_lookahead_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUM impact of forward-filling missing month-end prices instead of backfilling."""
    book = FundBook.read(spark, data_dir)
    return prices.nav_lookahead_effect(
        book.current_holdings,
        book.on_reported_dates(book.daily_prices),
        book.raw["share_splits"],
    )


def product_nav_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's annual growth, volatility and maximum drawdown."""
    return prices.product_nav_performance(_load_price_steps(spark, data_dir))


def product_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize holders, AUM, flows, market movement and organic growth per product and month."""
    return product_flows.product_monthly_summary(FundBook.read(spark, data_dir).flows)


def product_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts that clients move between products within a month."""
    return product_flows.product_switches(FundBook.read(spark, data_dir).flows)


def top_holders(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the largest holders of each product at each month end."""
    return holders.top_holders(
        FundBook.read(spark, data_dir).best_reported_holdings, count
    )


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's client concentration at each month end."""
    return holders.holder_concentration(
        FundBook.read(spark, data_dir).best_reported_holdings
    )


def position_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients' holding periods per product, and whether each ends in an exit or a data gap."""
    return holders.position_spells(
        FundBook.read(spark, data_dir).best_reported_holdings
    )


def approx_product_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct holders of each product, per year and overall."""
    return holders.approx_product_holders(
        FundBook.read(spark, data_dir).best_reported_holdings
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position size quantiles at each month end, for setting client tiers."""
    return holders.approx_position_quantiles(
        FundBook.read(spark, data_dir).monthly_analytics
    )
