"""Value positions and decompose their change in value into flows and market movement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead

from fundflow.functions.money import daily_fee
from fundflow.operators.skew import join_lookup
from fundflow.schemas import (
    EXPENSE_COLUMNS,
    NAV_COLUMNS,
    POSITION_KEY,
    POSITION_MONTH_KEY,
)

PRODUCT_MONTH_KEY = ["product_id", "month_date"]


def previous(column: Column | str) -> Column:
    """Return the column's value in the position's previous available month, skipping gaps."""
    return lag(column).over(Window.partitionBy(POSITION_KEY).orderBy("month_date"))


def lead_by_month(column: Column | str) -> Column:
    """Return the column's value in the position's next available month, skipping gaps."""
    return lead(column).over(Window.partitionBy(POSITION_KEY).orderBy("month_date"))


def _nav_by_month(nav: DataFrame) -> DataFrame:
    return nav.select(NAV_COLUMNS).withColumnRenamed("market_date", "month_date")


def get_monthly_expense_ratios(expense_ratios: DataFrame) -> DataFrame:
    """Return expense ratios with the date renamed to ``month_date``, for joining to holdings."""
    ratios = expense_ratios.select(EXPENSE_COLUMNS)
    return ratios.withColumnRenamed("last_modified_date", "month_date")


def with_nav(df: DataFrame, nav: DataFrame) -> DataFrame:
    """Add the product's NAV on ``month_date`` and its backfill flag, both null if unmatched."""
    return df.join(_nav_by_month(nav), PRODUCT_MONTH_KEY, "left")


def monthly_analytics(
    current_holdings: DataFrame, nav: DataFrame, expense_ratios: DataFrame
) -> DataFrame:
    """Add AUM, daily revenue, share change, net flow and market movement to current holdings.

    Prices and expense ratios are joined first, so that the holdings go through only one join.
    Changes are null in a position's first month.
    """
    market_data = _nav_by_month(nav).join(
        get_monthly_expense_ratios(expense_ratios), PRODUCT_MONTH_KEY, "full"
    )
    price = col("net_asset_value")
    aum = col("assets_under_management")
    share_change = col("holdings") - previous("holdings")
    net_flow = share_change * price
    return (
        join_lookup(current_holdings, market_data, PRODUCT_MONTH_KEY)
        .withColumn("assets_under_management", col("holdings") * price)
        .withColumns(
            {
                "daily_revenue": daily_fee(aum, col("expense_ratio")),
                "share_change": share_change,
                "net_flow": net_flow,
                "market_movement": (aum - previous(aum)) - net_flow,
            }
        )
    )


def compute_split_adjusted_flows(
    current_units: DataFrame, adjusted_nav: DataFrame
) -> DataFrame:
    """Compute AUM, net flow and market movement in original units, so splits create no flow."""
    prices = adjusted_nav.select(
        "product_id",
        col("market_date").alias("month_date"),
        col("adjusted_nav").alias("price"),
    )
    units, price = col("units"), col("price")
    return current_units.join(prices, PRODUCT_MONTH_KEY, "left").select(
        *POSITION_MONTH_KEY,
        units,
        price,
        (units * price).alias("aum"),
        ((units - previous(units)) * price).alias("net_flow"),
        (previous(units) * (price - previous(price))).alias("market_movement"),
    )
