"""Model-based imputation of missing holdings.

Each estimate starts from a baseline (``base``): the month's last reported version, falling back to
the nearest reported month in the same line (a position's monthly series within one report). Two
features adjust it on a log scale:

* ``line_hint``: the change implied by interpolating the line's other months;
* ``peer_hint``: the mean residual of the client's other products in that month.

The feature weights are fitted by treating every reported value as if it were missing. A report's
weights use only the reports up to its date, so no future data leaks into an estimate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    ln,
    when,
)

from fundflow.functions.money import coalesce_zero
from fundflow.functions.parsing import is_finite
from fundflow.learning.linear import clip
from fundflow.operators.reports import REPORT_KEY
from fundflow.operators.skew import join_lookup
from fundflow.operators.splits import split_factor, with_split_history
from fundflow.operators.versions import drop_null_months
from fundflow.schemas import POSITION_KEY
from fundflow.sources.scratch import materialize

# Clip log ratios so that unit errors cannot distort the fit or an estimate.
_MAX_ABS_CHANGE = 0.3
_L2_PENALTY = 0.01
_KEY_COLUMNS = ["client_id", "quarter_date", "product_id", "month_date"]


def _with_neighboring_values(holdings: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the reported values from neighboring months and versions, in pre-split units.

    Every sort buffers another copy of a task's rows, so ``lag`` and ``lead`` share each window.
    """
    position_key_sql = ", ".join(POSITION_KEY)
    month_window = f"IGNORE NULLS OVER (PARTITION BY {position_key_sql}, quarter_date ORDER BY month_date)"
    version_window = f"IGNORE NULLS OVER (PARTITION BY {position_key_sql}, month_date ORDER BY quarter_date)"
    reported_holdings = "if(is_holdings_backfilled, NULL, holdings)"
    reported_month = "if(units IS NULL, NULL, month_date)"
    return (
        with_split_history(drop_null_months(holdings), splits)
        .withColumn("split_factor", split_factor("month_date"))
        .selectExpr(
            "*", f"if(holdings > 0, {reported_holdings} / split_factor, NULL) AS units"
        )
        .selectExpr(
            "*",
            f"lead({reported_holdings}) {version_window} AS later_holdings",
            f"lag(units) {version_window} AS last_version",
            f"lag(units) {month_window} AS units_before",
            f"lag({reported_month}) {month_window} AS date_before",
            f"lead(units) {month_window} AS units_after",
            f"lead({reported_month}) {month_window} AS date_after",
        )
    )


def _build_features(with_neighbors: DataFrame) -> DataFrame:
    """Compute each row's segment (``situation``), baseline and ``line_hint``.

    Reported rows also get their interpolation residual (``surprise``) and target (``move``).
    """
    neighbor_units = coalesce("units_before", "units_after")
    baseline = coalesce("last_version", neighbor_units)
    gap_fraction = expr(
        "datediff(month_date, date_before) / datediff(date_after, date_before)"
    )
    log_offset = coalesce_zero(
        clip(expr("ln(units_after) - ln(units_before)"), _MAX_ABS_CHANGE) * gap_fraction
    )
    log_interpolated = ln(neighbor_units) + log_offset
    return with_neighbors.select(
        *_KEY_COLUMNS,
        "is_holdings_backfilled",
        col("holdings").alias("rule_holdings"),
        "later_holdings",
        expr("""CASE
                WHEN last_version IS NOT NULL THEN 'reported_before'
                WHEN units_before IS NOT NULL AND units_after IS NOT NULL THEN 'inside_line'
                ELSE 'edge_of_line' END AS situation"""),
        (baseline * col("split_factor")).alias("base"),
        coalesce_zero(clip(log_interpolated - ln(baseline), _MAX_ABS_CHANGE)).alias(
            "line_hint"
        ),
        clip(ln("units") - log_interpolated, _MAX_ABS_CHANGE).alias("surprise"),
        clip(ln("units") - ln(baseline), _MAX_ABS_CHANGE).alias("move"),
    )


def _with_peer_residual(examples: DataFrame) -> DataFrame:
    """Add the leave-one-out mean residual per report and month, shrunk toward zero."""
    group_keys = [*REPORT_KEY, "month_date"]
    residual_totals = examples.groupBy(group_keys).agg(
        expr("sum(surprise) AS all_surprises"), expr("count(surprise) AS n_surprises")
    )
    peer_mean = (
        "(all_surprises - ifnull(surprise, 0)) / (n_surprises + int(surprise IS NULL))"
    )
    joined = join_lookup(examples, residual_totals, group_keys)
    return joined.selectExpr(
        "*", f"rint(ifnull({peer_mean}, 0) * 1e9) / 1e9 AS peer_hint"
    )


def _weights(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression of ``move`` on both features, per segment over an expanding window.

    Cumulative sums of the normal equations give the fit for every report date in a single pass.
    """
    cross_products = {
        "ll": "line_hint * line_hint",
        "lp": "line_hint * peer_hint",
        "pp": "peer_hint * peer_hint",
        "lm": "line_hint * move",
        "pm": "peer_hint * move",
    }
    cumulative_window = Window.partitionBy("situation").orderBy("quarter_date")
    return (
        examples.groupBy("situation", "quarter_date")
        .agg(
            *(
                expr(f"sum(if(move IS NULL, 0, {cross_products[name]})) AS {name}")
                for name in cross_products
            )
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in cross_products}
        )
        .withColumns({name: col(name) + _L2_PENALTY for name in ("ll", "pp")})
        .selectExpr(
            "situation",
            "quarter_date",
            "round((lm * pp - pm * lp) / (ll * pp - lp * lp), 6) AS line_weight",
            "round((pm * ll - lm * lp) / (ll * pp - lp * lp), 6) AS peer_weight",
        )
    )


def impute_holdings(holdings: DataFrame, splits: DataFrame) -> DataFrame:
    """Return an estimate for each backfilled row, with its rule-based and later reported values.

    Rows without a baseline fall back to the rule-based value, then to 0. The weights table has
    only three rows per report date, so it is broadcast.
    """
    examples = _with_peer_residual(
        materialize(
            _build_features(_with_neighboring_values(holdings, splits)), "repair_cases"
        )
    )
    predicted = expr("base * exp(line_weight * line_hint + peer_weight * peer_hint)")
    estimate = greatest(coalesce(predicted, "rule_holdings"), lit(0.0))
    return (
        examples.filter("is_holdings_backfilled")
        .join(broadcast(_weights(examples)), ["situation", "quarter_date"])
        .select(
            *_KEY_COLUMNS,
            "rule_holdings",
            "later_holdings",
            when(is_finite(estimate), estimate).otherwise(0.0).alias("estimate"),
        )
    )
