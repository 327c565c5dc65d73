"""Effective-dated fee rates and the revenue and flow impact of registered fee changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from fundflow.functions.calendars import shift_month_end
from fundflow.functions.money import BASIS_POINTS, daily_fee
from fundflow.operators.market import EXPENSE_SERIES
from fundflow.operators.skew import join_period
from fundflow.operators.timeseries import deduplicate_observations
from fundflow.operators.valuation import PRODUCT_MONTH_KEY
from fundflow.schemas import POSITION_MONTH_KEY


def fee_periods(fee_changes: DataFrame) -> DataFrame:
    """Build each fee's validity period, using the old fee before a product's first change."""
    date_window = "OVER (PARTITION BY product_id ORDER BY effective_date)"
    return (
        fee_changes.distinct()
        .selectExpr(
            "*",
            f"lead(effective_date) {date_window} AS next_change",
            f"row_number() {date_window} = 1 AS is_first",
        )
        .selectExpr(
            "product_id",
            "is_first",
            """stack(2,
                effective_date, next_change, new_bps, 'after_change',
                NULL, effective_date, old_bps, 'before_change'
            ) AS (valid_from, valid_until, fee_bps, rate_source)""",
        )
        .filter("valid_from IS NOT NULL OR is_first")
        .drop("is_first")
    )


def effective_dated_fees(
    valued_holdings: DataFrame, fee_changes: DataFrame
) -> DataFrame:
    """Compute daily revenue at each date's effective fee, alongside that at the backfilled ratio."""
    ratio = coalesce(col("fee_bps") / BASIS_POINTS, "expense_ratio")
    return join_period(valued_holdings, fee_periods(fee_changes), "month_date").select(
        *POSITION_MONTH_KEY,
        ratio.alias("expense_ratio"),
        coalesce("rate_source", lit("records")).alias("rate_source"),
        daily_fee(col("assets_under_management"), ratio).alias("daily_revenue"),
        col("daily_revenue").alias("backfilled_daily_revenue"),
    )


def fee_register_mismatches(
    fee_records: DataFrame, fee_changes: DataFrame
) -> DataFrame:
    """Find deduplicated records with a valid date that differ from the register by at least 0.5 bps."""
    deduplicated = deduplicate_observations(fee_records, EXPENSE_SERIES).dropna(
        subset=EXPENSE_SERIES.date
    )
    return (
        join_period(deduplicated, fee_periods(fee_changes), "last_modified_date")
        .selectExpr(
            "product_id",
            "last_modified_date",
            f"expense_ratio * {BASIS_POINTS} AS recorded_bps",
            "fee_bps AS registered_bps",
        )
        .filter("abs(recorded_bps - registered_bps) >= 0.5")
    )


def fee_change_impact(
    fee_changes: DataFrame, product_months: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute each fee change's annual revenue effect and the net flows before and after it."""
    comparison_months = (
        fee_changes.distinct()
        .selectExpr(
            "product_id",
            "effective_date",
            "new_bps - old_bps AS change_bps",
            f"explode(sequence({-window_months}, {window_months - 1})) AS step",
        )
        .withColumn("month_date", shift_month_end("effective_date", col("step")))
    )
    return (
        comparison_months.join(product_months, PRODUCT_MONTH_KEY, "left")
        .groupBy("product_id", "effective_date", "change_bps")
        .agg(
            expr("max(aum) FILTER (WHERE step = -1) AS aum_before"),
            expr("sum(net_flow) FILTER (WHERE step < 0) AS flow_before"),
            expr("sum(net_flow) FILTER (WHERE step >= 0) AS flow_after"),
        )
        .selectExpr(
            "*", f"aum_before * change_bps / {BASIS_POINTS} AS annual_revenue_effect"
        )
    )
