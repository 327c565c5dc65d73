"""Jobs that report on fees and fee revenue."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.book import FundBook
from fundflow.operators import fees, revenue
from fundflow.operators.bridge import aum_bridge
from fundflow.operators.product_flows import product_months
from fundflow.sources.outputs import Outputs


def _load_accrual_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    book = FundBook.read(spark, data_dir)
    prices = revenue.accrual_prices(book.daily_prices, book.raw["share_splits"])
    return book.current_holdings, prices, book.expense_ratios


def client_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each client's monthly revenue, accrued daily, and its share of the monthly total."""
    monthly_revenue = revenue.client_monthly_revenue(
        revenue.client_accruals(*_load_accrual_inputs(spark, data_dir))
    )
    return Outputs(spark, output_dir).write("client_monthly_revenue", monthly_revenue)


def client_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by annual revenue, with their cumulative share of the total."""
    accruals = revenue.client_accruals(*_load_accrual_inputs(spark, data_dir))
    return revenue.client_revenue_ranking(accruals)


def product_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's daily fee accruals, with a year-to-date total."""
    daily_revenue = revenue.product_daily_revenue(
        *_load_accrual_inputs(spark, data_dir)
    )
    return Outputs(spark, output_dir).write("product_daily_revenue", daily_revenue)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and the average fee by product, quarter and year, with subtotals."""
    return revenue.revenue_rollup(
        revenue.product_daily_revenue(*_load_accrual_inputs(spark, data_dir))
    )


def effective_dated_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with each fee applied from its effective date, not backfilled."""
    book = FundBook.read(spark, data_dir)
    return fees.effective_dated_fees(book.valued_holdings, book.raw["fee_changes"])


def fee_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fee change's effect on annual revenue, and the net flows before and after it."""
    book = FundBook.read(spark, data_dir)
    return fees.fee_change_impact(book.raw["fee_changes"], product_months(book.flows))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly change in daily revenue into flow, market and fee effects."""
    book = FundBook.read(spark, data_dir)
    return revenue.revenue_bridge(
        aum_bridge(book.flows, by="product_id"), book.expense_ratios
    )
