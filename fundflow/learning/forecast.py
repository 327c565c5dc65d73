"""Forecast each client's net flow rate one month ahead from its own recent rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fundflow.functions.calendars import month_index
from fundflow.functions.money import coalesce_zero
from fundflow.learning.linear import clip, fit_amount, holdout_start
from fundflow.operators.clients import CLIENT_MONTH
from fundflow.sources.scratch import materialize

MAX_ABS_RATE = 0.2
_LOOKBACK_MONTHS = (1, 2, 6, 12)


def _trailing_sum(value: Column, months: int) -> Column:
    client_window = Window.partitionBy("client_id").orderBy("month_no")
    return coalesce_zero(F.sum(value).over(client_window.rangeBetween(-months, -1)))


def forecast_net_flows(aum_bridge: DataFrame, test_months: int = 6) -> DataFrame:
    """Train on earlier months and return actual and predicted rates for the holdout months.

    Rates within the clipping limit tend to persist. A rate at the limit is more often a reporting
    error that reverses the next month, so these spikes are modeled as separate features.
    """
    rate = col("actual_rate")
    inlier_rate = when(F.abs(rate) < MAX_ABS_RATE, rate)
    features = {
        f"last_{months}": _trailing_sum(inlier_rate, months)
        for months in _LOOKBACK_MONTHS
    }
    features["spike_up"] = _trailing_sum(when(rate >= MAX_ABS_RATE, rate), 1)
    features["spike_down"] = _trailing_sum(when(rate <= -MAX_ABS_RATE, rate), 1)
    rates = aum_bridge.filter("kept_aum > 0").select(
        *CLIENT_MONTH,
        month_index("month_date").alias("month_no"),
        clip(expr("net_flow / kept_aum"), MAX_ABS_RATE).alias("actual_rate"),
    )
    examples = materialize(rates.withColumns(features), "flow_rates")

    is_test = col("month_date") >= holdout_start(examples, test_months)
    predicted = fit_amount(examples.filter(~is_test), list(features), "actual_rate")
    return examples.filter(is_test).select(
        *CLIENT_MONTH, rate, clip(predicted, MAX_ABS_RATE).alias("predicted_rate")
    )
