"""Month-over-month AUM reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from fundflow.functions.calendars import is_month_end, shift_month_end
from fundflow.functions.money import coalesce_zero
from fundflow.operators.timeseries import add_missing_months
from fundflow.operators.valuation import lead_by_month, previous


def aum_bridge(flows: DataFrame, by: str = "client_id") -> DataFrame:
    """Reconcile opening and closing AUM per client or product for every month of its history.

    ``opening + entered - left + net_flow + market_movement = closing``, where a position enters
    when it appears in the reports and leaves when it is no longer reported.
    """
    has_prev_month = previous("month_date").eqNullSafe(
        shift_month_end("month_date", -1)
    )
    has_next_month = lead_by_month("month_date").eqNullSafe(
        shift_month_end("month_date", 1)
    )
    units = col("units")
    price = col("price")
    aum = col("aum")
    components = {
        "entered_aum": when(~has_prev_month, aum),
        "leaving_aum": when(~has_next_month, aum),
        "kept_aum": when(has_prev_month, previous(aum)),
        "net_flow": when(has_prev_month, (units - previous(units)) * price),
        "market_movement": when(
            has_prev_month, previous(units) * (price - previous(price))
        ),
        "closing_aum": aum,
    }
    monthly_totals = (
        flows.filter(is_month_end("month_date") & aum.isNotNull())
        .withColumns(components)
        .groupBy(by, "month_date")
        .agg(*(F.sum(name).alias(name) for name in components))
    )
    month_window = Window.partitionBy(by).orderBy("month_date")
    return add_missing_months(monthly_totals, by).select(
        by,
        "month_date",
        coalesce_zero(lag("closing_aum").over(month_window)).alias("opening_aum"),
        coalesce_zero("entered_aum").alias("entered_aum"),
        coalesce_zero(lag("leaving_aum").over(month_window)).alias("left_aum"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("kept_aum", "net_flow", "market_movement", "closing_aum")
        ),
    )
