"""Product inflows, outflows and switches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fundflow.functions.calendars import is_month_end, month_index
from fundflow.functions.money import total
from fundflow.operators.skew import with_monthly_share
from fundflow.operators.valuation import PRODUCT_MONTH_KEY


def product_months(flows: DataFrame) -> DataFrame:
    """Aggregate holder count, AUM, net flow and market movement per product and month end."""
    return (
        flows.filter(is_month_end("month_date"))
        .groupBy(PRODUCT_MONTH_KEY)
        .agg(
            expr("count_if(units > 0) AS n_holders"),
            *(
                total(name).alias(name)
                for name in ("aum", "net_flow", "market_movement")
            ),
        )
    )


def product_monthly_summary(flows: DataFrame) -> DataFrame:
    """Extend ``product_months`` with trailing 12-month flows, organic growth and AUM share."""
    month_window = Window.partitionBy("product_id").orderBy(month_index("month_date"))
    opening_aum = F.max("aum").over(month_window.rangeBetween(-1, -1))
    trends = product_months(flows).withColumns(
        {
            "net_flow_12m": F.sum("net_flow").over(month_window.rangeBetween(-11, 0)),
            "organic_growth": when(opening_aum > 0, col("net_flow") / opening_aum),
        }
    )
    return with_monthly_share(trends, "aum", "aum_share")


def product_switches(flows: DataFrame) -> DataFrame:
    """Infer switches between products by pairing each client's largest monthly sale and purchase."""
    return (
        flows.filter(is_month_end("month_date") & (col("net_flow") != 0))
        .groupBy("client_id", "month_date")
        .agg(
            expr("min(struct(net_flow AS flow, product_id)) AS sale"),
            expr("min(struct(-net_flow AS flow, product_id)) AS purchase"),
        )
        .filter("sale.flow < 0 AND purchase.flow < 0")
        .groupBy(
            col("sale.product_id").alias("from_product_id"),
            col("purchase.product_id").alias("to_product_id"),
        )
        .agg(
            expr("count(*) AS n_switches"),
            expr("count(DISTINCT client_id) AS n_clients"),
            expr("sum(least(-sale.flow, -purchase.flow)) AS amount"),
        )
    )
