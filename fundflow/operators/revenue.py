"""Fee revenue, accrued on every weekday from month-end holdings and that day's price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    last_day,
    lit,
    trunc,
    year,
)

from fundflow.functions.calendars import is_weekday
from fundflow.functions.money import BASIS_POINTS, TRADING_DAYS_PER_YEAR, daily_fee
from fundflow.operators.skew import join_lookup, with_monthly_share, with_running_totals
from fundflow.operators.splits import split_factor, with_adjusted_nav
from fundflow.operators.valuation import PRODUCT_MONTH_KEY, get_monthly_expense_ratios


def accrual_prices(daily_prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each product's price on every weekday, split-adjusted to that month's end.

    Holdings are known at month ends only, so days before a split in the same month are repriced.
    """
    weekday_prices = daily_prices.filter(
        is_weekday("market_date") & col("net_asset_value").isNotNull()
    )
    adjusted_prices = with_adjusted_nav(weekday_prices, splits, "observed_date")
    return adjusted_prices.withColumn("month_date", last_day("market_date")).select(
        *PRODUCT_MONTH_KEY,
        col("market_date").alias("accrual_date"),
        (col("adjusted_nav") / split_factor("month_date")).alias("price"),
    )


def _get_monthly_ratios(expense_ratios: DataFrame) -> DataFrame:
    """Return each product's monthly expense ratios with a sort-merge join hint.

    Spark estimates their size from the few fee records they are expanded from. Without the hint it
    would broadcast them, and every task would hold every month of every product.
    """
    ratios = get_monthly_expense_ratios(expense_ratios).filter(
        "expense_ratio IS NOT NULL"
    )
    return ratios.select(*PRODUCT_MONTH_KEY, "expense_ratio").hint("merge")


def client_accruals(
    current_holdings: DataFrame, prices: DataFrame, expense_ratios: DataFrame
) -> DataFrame:
    """Compute revenue and the number of contributing products per client and month.

    Daily prices are pre-aggregated per product, so positions are never exploded to daily rows.
    """
    unit_fees = (
        prices.groupBy(PRODUCT_MONTH_KEY)
        .agg(F.sum("price").alias("price_days"))
        .join(_get_monthly_ratios(expense_ratios), PRODUCT_MONTH_KEY)
        .select(
            *PRODUCT_MONTH_KEY,
            daily_fee(col("price_days"), col("expense_ratio")).alias("fee"),
        )
    )
    return (
        join_lookup(
            current_holdings.filter("holdings IS NOT NULL"),
            unit_fees,
            PRODUCT_MONTH_KEY,
            "inner",
        )
        .groupBy("client_id", "month_date")
        .agg(expr("sum(holdings * fee) AS revenue"), expr("count(*) AS n_products"))
    )


def client_monthly_revenue(accruals: DataFrame) -> DataFrame:
    """Extend ``client_accruals`` with each client's share of the month's revenue."""
    return with_monthly_share(accruals, "revenue", "revenue_share")


def client_revenue_ranking(accruals: DataFrame) -> DataFrame:
    """Rank clients by revenue within each year, with individual and cumulative shares."""
    yearly_revenue = accruals.groupBy(
        year("month_date").alias("revenue_year"), "client_id"
    ).agg(F.sum("revenue").alias("revenue"))
    ranked = with_running_totals(
        yearly_revenue.withColumn("rounded", F.round("revenue", 6)),
        ["revenue_year"],
        [desc("rounded"), asc("client_id")],
        revenue_rank=lit(1),
        earned=col("revenue"),
    )
    return ranked.selectExpr(
        *yearly_revenue.columns,
        "revenue_rank",
        "try_divide(revenue, earned_total) AS revenue_share",
        "try_divide(earned, earned_total) AS cumulative_share",
    )


def product_daily_revenue(
    current_holdings: DataFrame, prices: DataFrame, expense_ratios: DataFrame
) -> DataFrame:
    """Build each product's daily accrual ledger, with a year-to-date total."""
    product_holdings = (
        current_holdings.filter("holdings IS NOT NULL")
        .groupBy(PRODUCT_MONTH_KEY)
        .agg(F.sum("holdings").alias("holdings"))
        .join(_get_monthly_ratios(expense_ratios), PRODUCT_MONTH_KEY)
    )
    ytd_window = Window.partitionBy("product_id", year("accrual_date")).orderBy(
        "accrual_date"
    )
    assets = expr("holdings * price")
    return (
        prices.join(product_holdings, PRODUCT_MONTH_KEY)
        .select(
            "product_id",
            "accrual_date",
            assets.alias("assets"),
            daily_fee(assets, col("expense_ratio")).alias("revenue"),
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    )


def revenue_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up revenue and average fee per quarter, year and overall, by product and in total."""
    sum_exprs = [F.sum("revenue").alias("revenue"), F.sum("assets").alias("assets")]
    periods_expr = "array(concat(year(quarter), '-Q', quarter(quarter)), string(year(quarter)), 'all')"
    return (
        ledger.groupBy("product_id", trunc("accrual_date", "quarter").alias("quarter"))
        .agg(*sum_exprs)
        .withColumn("period", explode(expr(periods_expr)))
        .groupBy("period", "product_id")
        .agg(*sum_exprs)
        .groupingSets([["period", "product_id"], ["period"]], "period", "product_id")
        .agg(*sum_exprs, count("*").alias("n_products"))
        .selectExpr(
            "if(product_id IS NULL, 'total', 'product') AS level",
            "period",
            "product_id",
            "revenue",
            "n_products",
            f"try_divide({BASIS_POINTS * TRADING_DAYS_PER_YEAR} * revenue, assets) average_fee_bps",
        )
    )


def revenue_bridge(product_bridge: DataFrame, expense_ratios: DataFrame) -> DataFrame:
    """Decompose the change in each product's daily revenue from one month end to the next.

    Flows, market movement and positions entering or leaving the reports (``coverage_effect``) use
    the old fee; the fee change applies to closing AUM. The four effects sum to the total change.
    """
    month_window = Window.partitionBy("product_id").orderBy("month_date")
    old_ratio = col("old_ratio")
    ratio = col("expense_ratio")
    components = {
        "opening_revenue": ("opening_aum", old_ratio),
        "flow_effect": ("net_flow", old_ratio),
        "market_effect": ("market_movement", old_ratio),
        "coverage_effect": ("entered_aum - left_aum", old_ratio),
        "fee_effect": ("closing_aum", ratio - old_ratio),
        "closing_revenue": ("closing_aum", ratio),
    }
    return (
        product_bridge.join(_get_monthly_ratios(expense_ratios), PRODUCT_MONTH_KEY)
        .withColumn("old_ratio", lag(ratio).over(month_window))
        .filter("old_ratio IS NOT NULL")
        .select(
            *PRODUCT_MONTH_KEY,
            *(
                daily_fee(expr(assets), fee).alias(name)
                for name, (assets, fee) in components.items()
            ),
        )
    )
