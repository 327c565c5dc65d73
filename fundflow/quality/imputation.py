"""Report the gaps left after imputation and how much of the output depends on imputed values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, try_divide, when

from fundflow.functions.money import total


def _select_gap_flags(df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
    valid_df = df.filter("product_id IS NOT NULL")
    return valid_df.select("product_id", col(value_col).isNull().alias(flag_col))


def _series_status(flag_col: str) -> Column:
    has_gap = bool_or(flag_col)
    return when(has_gap, "empty").when(~has_gap, "ok").otherwise("absent")


def find_remaining_gaps(
    holdings: DataFrame, nav: DataFrame, expense_ratios: DataFrame
) -> DataFrame:
    """Count backfilled holdings still null or 0 per held product, with NAV and expense ratio status.

    The inputs are unioned and aggregated once so that each is computed in separate tasks. With a
    join on product, a single task would fill both series, then group and sort all three inputs,
    and would need memory for each of them.
    """
    holdings_df = holdings.select("product_id", "holdings", "is_holdings_backfilled")
    price_flags = _select_gap_flags(nav, "net_asset_value", "lacks_price")
    ratio_flags = _select_gap_flags(expense_ratios, "expense_ratio", "lacks_ratio")
    return (
        holdings_df.withColumn("is_held", lit(True))
        .unionByName(price_flags, allowMissingColumns=True)
        .unionByName(ratio_flags, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            expr("count_if(is_held) AS n_rows"),
            expr("count_if(is_holdings_backfilled) AS n_backfilled"),
            expr(
                "count_if(is_holdings_backfilled AND holdings IS NULL) AS n_still_null"
            ),
            expr("count_if(is_holdings_backfilled AND holdings = 0) AS n_still_zero"),
            _series_status("lacks_price").alias("nav_status"),
            _series_status("lacks_ratio").alias("expense_status"),
        )
        .filter("n_rows > 0")
    )


def _imputation_status(flag_col: str) -> Column:
    return (
        when(col(flag_col), "filled")
        .when(~col(flag_col), "observed")
        .otherwise("absent")
    )


def compute_imputation_exposure(analytics: DataFrame) -> DataFrame:
    """Aggregate monthly AUM and revenue by whether holdings, NAV and expense ratio were imputed."""
    monthly_aum = F.sum("aum").over(Window.partitionBy("month_date"))
    return (
        analytics.groupBy(
            "month_date",
            _imputation_status("is_holdings_backfilled").alias("holdings_source"),
            _imputation_status("is_nav_backfilled").alias("nav_source"),
            _imputation_status("is_expense_ratios_backfilled").alias("ratio_source"),
        )
        .agg(
            count("*").alias("n_rows"),
            total("assets_under_management").alias("aum"),
            total("daily_revenue").alias("daily_revenue"),
        )
        .withColumn("aum_share", try_divide("aum", monthly_aum))
    )
