"""Predict the risk that a position loses more than 25% of its units by the next quarter end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, ln, try_divide

from fundflow.functions.calendars import is_month_end, month_index
from fundflow.functions.money import coalesce_zero
from fundflow.learning.linear import clip, fit_probability, holdout_start
from fundflow.operators.clients import CLIENT_MONTH
from fundflow.operators.skew import join_lookup
from fundflow.schemas import POSITION_KEY, POSITION_MONTH_KEY
from fundflow.sources.scratch import materialize

REDEMPTION_THRESHOLD = 0.75
# Clip monthly log changes so that a single unit error cannot dominate a position's features.
_MAX_ABS_CHANGE = 0.2
_POSITION_FEATURES = ["trend_3", "trend_9", "unrest"]


def _build_position_features(current_units: DataFrame) -> DataFrame:
    """Return trend, volatility and next-quarter units for positions held at each quarter end."""
    position_window = Window.partitionBy(POSITION_KEY).orderBy("month_no")
    growth = try_divide("units", lag("units").over(position_window))
    return (
        current_units.filter(is_month_end("month_date"))
        .withColumn("month_no", month_index("month_date"))
        .withColumn("move", clip(ln(growth), _MAX_ABS_CHANGE) / _MAX_ABS_CHANGE)
        .select(
            *POSITION_MONTH_KEY,
            "units",
            F.max("units")
            .over(position_window.rangeBetween(3, 3))
            .alias("later_units"),
            coalesce_zero(avg("move").over(position_window.rangeBetween(-2, 0))).alias(
                "trend_3"
            ),
            coalesce_zero(avg("move").over(position_window.rangeBetween(-8, 0))).alias(
                "trend_9"
            ),
            coalesce_zero(avg(F.abs("move")).over(position_window)).alias("unrest"),
        )
        .filter("units > 0 AND month(month_date) IN (3, 6, 9, 12)")
    )


def predict_redemption_risk(
    current_units: DataFrame, test_quarters: int = 2
) -> DataFrame:
    """Train on earlier quarter ends and return labels and predicted risk for the holdout quarters.

    The features are the position's trend and volatility (``unrest``) and their per-client averages.
    """
    positions = materialize(_build_position_features(current_units), "position_habits")
    client_feature_names = [f"client_{name}" for name in _POSITION_FEATURES]
    client_features = positions.groupBy(CLIENT_MONTH).agg(
        *(
            F.round(avg(name), 9).alias(alias)
            for name, alias in zip(_POSITION_FEATURES, client_feature_names)
        )
    )
    labelled = positions.filter("later_units IS NOT NULL").withColumn(
        "is_redeemed", col("later_units") < REDEMPTION_THRESHOLD * col("units")
    )
    examples = materialize(
        join_lookup(labelled, client_features, CLIENT_MONTH), "redemptions"
    )

    is_test = col("month_date") >= holdout_start(examples, test_quarters)
    risk = fit_probability(
        examples.filter(~is_test),
        _POSITION_FEATURES + client_feature_names,
        "is_redeemed",
    )
    return examples.filter(is_test).select(
        *POSITION_MONTH_KEY, "is_redeemed", risk.alias("risk")
    )
