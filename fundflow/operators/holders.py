"""Holder analytics per product: top holders, concentration, entries and exits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
    year,
)

from fundflow.functions.calendars import is_month_end, shift_month_end
from fundflow.operators.skew import join_lookup, with_running_totals
from fundflow.operators.valuation import PRODUCT_MONTH_KEY, lead_by_month, previous
from fundflow.schemas import POSITION_KEY, POSITION_MONTH_KEY
from fundflow.sources.scratch import materialize

_SHARE_TOLERANCE = 1e-9
# 2**14 HLL registers give a standard error below 1% and use at most 8 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of the percentiles is about 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def _get_month_end_positions(latest_holdings: DataFrame) -> DataFrame:
    """Return positive month-end holdings, materialized because every caller scans them twice."""
    positions = latest_holdings.filter(
        is_month_end("month_date") & (col("holdings") > 0)
    )
    return materialize(positions.select(*POSITION_MONTH_KEY, "holdings"), "stakes")


def top_holders(latest_holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest holders per product and month end, with their share of total holdings.

    Spark applies the rank limit in every task before the shuffle, so a popular product's holders
    are never all sorted in a single task.
    """
    positions = _get_month_end_positions(latest_holdings)
    rank_window = Window.partitionBy(PRODUCT_MONTH_KEY).orderBy(
        desc("holdings"), "client_id"
    )
    totals = positions.groupBy(PRODUCT_MONTH_KEY).agg(F.sum("holdings").alias("total"))
    return (
        positions.withColumn("holder_rank", row_number().over(rank_window))
        .filter(col("holder_rank") <= top_n)
        .join(totals, PRODUCT_MONTH_KEY, "left")
        .selectExpr(
            *PRODUCT_MONTH_KEY,
            "holder_rank",
            "client_id",
            "holdings",
            "holdings / total holding_share"
        )
    )


def holder_concentration(latest_holdings: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and the fewest holders covering 80%, per product and month end."""
    ranked = with_running_totals(
        _get_month_end_positions(latest_holdings),
        PRODUCT_MONTH_KEY,
        [desc("holdings"), asc("client_id")],
        held=col("holdings"),
    )
    share = expr("holdings / held_total")
    is_below_threshold = expr("held / held_total") < 0.8 - _SHARE_TOLERANCE
    return ranked.groupBy(PRODUCT_MONTH_KEY).agg(
        count("*").alias("n_holders"),
        F.sum(share * share).alias("hhi"),
        F.max(share).alias("largest_share"),
        (count_if(is_below_threshold) + 1).alias("holders_to_80"),
    )


def position_spells(latest_holdings: DataFrame) -> DataFrame:
    """Find the runs of consecutive months in which a client held a product, and how each ended."""
    is_held = expr("coalesce(holdings > 0, false)")
    continues_run = previous("month_date").eqNullSafe(
        shift_month_end("month_date", -1)
    ) & (previous(is_held).eqNullSafe(is_held))
    has_next_month = lead_by_month("month_date").eqNullSafe(
        shift_month_end("month_date", 1)
    )
    running_window = Window.partitionBy(POSITION_KEY).orderBy("month_date")
    runs = materialize(
        latest_holdings.filter(is_month_end("month_date"))
        .withColumns(
            {
                "is_held": is_held,
                "starts_run": ~continues_run,
                "is_followed": has_next_month,
            }
        )
        .withColumn("run", count_if("starts_run").over(running_window))
        .groupBy(*POSITION_KEY, "run", "is_held")
        .agg(
            expr("min(month_date) AS first_month"),
            expr("max(month_date) AS last_month"),
            expr("int(count(*)) AS n_months"),
            expr("max(holdings) AS peak_holdings"),
            expr("int(count_if(is_holdings_backfilled)) AS n_backfilled"),
            expr("every(is_followed) AS is_followed"),
        ),
        "runs",
    )
    latest_months = runs.groupBy("client_id").agg(
        F.max("last_month").alias("latest_month")
    )
    return join_lookup(runs.filter("is_held"), latest_months, "client_id").selectExpr(
        "client_id",
        "product_id",
        "first_month",
        "last_month",
        "n_months",
        "peak_holdings",
        "n_backfilled",
        """CASE
            WHEN last_month = latest_month THEN 'ongoing'
            WHEN is_followed THEN 'closed'
            ELSE 'unreported' END AS ending""",
    )


def approx_product_holders(latest_holdings: DataFrame) -> DataFrame:
    """Estimate distinct holders per year and overall, by product and in total.

    One HLL sketch is built per product and year; all other levels merge those sketches.
    """
    return (
        latest_holdings.filter("holdings > 0")
        .groupBy(*POSITION_KEY, year("month_date").alias("year"))
        .count()
        .groupBy("product_id", "year")
        .agg(
            F.sum("count").alias("n_rows"),
            hll_sketch_agg(xxhash64("client_id"), _SKETCH_BITS).alias("holders"),
        )
        .cube("product_id", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("holders")).alias("n_holders"),
        )
        .selectExpr(
            "if(product_id IS NULL, 'total', 'product') AS level",
            "coalesce(string(year), 'all') AS period",
            "product_id",
            "n_rows",
            "n_holders",
        )
    )


def approx_position_quantiles(
    analytics: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the positive position values at each month end."""
    assets = col("assets_under_management")
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        analytics.filter(is_month_end("month_date") & (assets > 0))
        .groupBy("month_date")
        .agg(
            count("*").alias("n_positions"),
            percentile_approx(assets, fractions, _PERCENTILE_ACCURACY).alias("aum"),
            lit(list(percentiles)).alias("percentile"),
        )
        .select("month_date", "n_positions", inline(arrays_zip("percentile", "aum")))
        .select("month_date", "percentile", "n_positions", "aum")
    )
