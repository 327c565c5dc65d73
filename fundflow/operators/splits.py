"""Share split adjustments between a product's original units and its units on a given date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fundflow.operators.skew import join_lookup


def with_split_history(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the product's splits as a date-sorted array, for use by ``split_factor``.

    Duplicate split records are removed, so a product has at most one split per day.
    """
    histories = splits.groupBy("product_id").agg(
        expr("sort_array(collect_set(struct(effective_date, factor))) AS split_history")
    )
    return join_lookup(df, histories, "product_id")


def split_factor(date_col: str) -> Column:
    """Return the cumulative split factor as of the date, or 1 for no splits or a null date."""
    merge_expr = f"(so_far, split) -> if(split.effective_date <= {date_col}, split.factor, 1) * so_far"
    return expr(f"ifnull(aggregate(split_history, 1D, {merge_expr}), 1D)")


def split_adjust_holdings(holdings: DataFrame) -> DataFrame:
    """Convert original units to the units traded in each month. Requires ``split_history``."""
    traded_units = col("holdings") * split_factor("month_date")
    return holdings.withColumn("holdings", traded_units).drop("split_history")


def with_adjusted_nav(
    prices: DataFrame, splits: DataFrame, quote_date_col: str
) -> DataFrame:
    """Add the split history and ``adjusted_nav``, the price per original unit on the quote date."""
    adjusted_nav = col("net_asset_value") * split_factor(quote_date_col)
    return with_split_history(prices, splits).withColumn("adjusted_nav", adjusted_nav)


def split_adjust_nav(daily_prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each day's ``split_factor``, ``adjusted_nav`` and source ``quote_date``.

    An imputed price is scaled by the factor of its source quote date. Using the imputed day's own
    factor would introduce a price jump in any gap that spans a split.
    """
    return with_adjusted_nav(daily_prices, splits, "observed_date").select(
        "product_id",
        "market_date",
        split_factor("market_date").alias("split_factor"),
        col("observed_date").alias("quote_date"),
        "adjusted_nav",
    )
