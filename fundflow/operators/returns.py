"""Client investment returns, computed from the monthly AUM bridge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    product,
    sequence,
    signum,
    when,
    year,
)

# Enough iterations to narrow the default interval to 1e-12.
_BISECTION_STEPS = 39


def time_weighted_return(bridge: DataFrame) -> DataFrame:
    """Compute each client's yearly growth from market movement alone, independent of flow size."""
    growth_factor = expr("1 + market_movement / kept_aum")
    return (
        bridge.filter("kept_aum > 0")
        .groupBy("client_id", year("month_date").alias("return_year"))
        .agg(
            count("*").cast("int").alias("n_months"),
            product(growth_factor).alias("growth"),
            F.min(growth_factor).alias("worst_factor"),
            F.max(growth_factor).alias("best_factor"),
        )
    )


def _net_future_value_sign(growth: Column) -> Column:
    """Return the sign of the contributions, compounded monthly at ``growth``, minus final AUM."""
    future_value = aggregate(
        "contributions", lit(0.0), lambda acc, amount: acc * growth + amount
    )
    return signum(future_value - col("final_aum"))


def money_weighted_return(
    bridge: DataFrame, low: float = 0.8, high: float = 1.25
) -> DataFrame:
    """Compute each client's internal rate of return as monthly and annual growth factors.

    The rate is found by bisection between ``low`` and ``high``, on one row per client. It is null
    if the net future value has the same sign at both bounds.
    """

    def bisect_step(left: Column, step: Column) -> Column:
        midpoint = left + (high - low) / F.pow(lit(2.0), step)
        return when(
            _net_future_value_sign(midpoint) == col("low_sign"), midpoint
        ).otherwise(left)

    cash_flows = bridge.groupBy("client_id").agg(
        expr("int(count(*)) AS n_months"),
        expr("max_by(closing_aum, month_date) AS final_aum"),
        expr("""sort_array(
                collect_list(struct(month_date, entered_aum + net_flow - left_aum AS paid))
            ).paid AS contributions"""),
    )
    has_root = (col("n_months") > 1) & (
        col("low_sign") * _net_future_value_sign(lit(high)) == -1
    )
    root = aggregate(
        sequence(lit(1), lit(_BISECTION_STEPS)), lit(float(low)), bisect_step
    )
    return (
        cash_flows.withColumn("low_sign", _net_future_value_sign(lit(low)))
        .withColumn("monthly_growth", when(has_root, root))
        .withColumn("annual_growth", F.pow("monthly_growth", 12))
        .drop("contributions", "low_sign")
    )
