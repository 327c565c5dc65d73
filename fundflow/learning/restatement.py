"""Predict the risk that a newly reported holding is restated by a later report."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, ln, log1p

from fundflow.functions.reporting import MONTHS_BETWEEN_REPORTS, month_age
from fundflow.learning.linear import fit_probability
from fundflow.operators.reports import REPORT_KEY
from fundflow.operators.skew import join_lookup
from fundflow.operators.versions import drop_null_months, version_at_offset
from fundflow.schemas import POSITION_MONTH_KEY
from fundflow.sources.scratch import materialize

# Smoothing prior: each client starts with one restatement in this many observations.
_PRIOR_WEIGHT = 25


def _get_first_versions(holdings: DataFrame) -> DataFrame:
    """Return each month's first reported version, labelled by whether the second restated it.

    ``settled_on`` is the second version's report date. Months with only one version are dropped.
    """
    return (
        drop_null_months(holdings)
        .filter("NOT is_holdings_backfilled")
        .select(
            *POSITION_MONTH_KEY,
            "quarter_date",
            version_at_offset("quarter_date", -1).isNull().alias("is_first"),
            version_at_offset("quarter_date", 1).alias("settled_on"),
            (version_at_offset("holdings", 1) != col("holdings")).alias("is_restated"),
        )
        .filter("is_first AND settled_on IS NOT NULL")
    )


def _compute_restatement_history(first_versions: DataFrame) -> DataFrame:
    """Return each client's cumulative counts of settled and restated values as of each report."""
    cumulative_window = "OVER (PARTITION BY client_id ORDER BY quarter_date)"
    return (
        first_versions.selectExpr(
            "client_id",
            "stack(2, settled_on, is_restated, quarter_date, NULL) AS (quarter_date, outcome)",
        )
        .groupBy(REPORT_KEY)
        .agg(
            expr("count(outcome) AS n_settled"), expr("count_if(outcome) AS n_restated")
        )
        .selectExpr(
            *REPORT_KEY,
            f"sum(n_settled) {cumulative_window} AS n_settled",
            f"sum(n_restated) {cumulative_window} n_restated",
        )
    )


def predict_restatement_risk(
    holdings: DataFrame, test_from: datetime.date
) -> DataFrame:
    """Return labels and predicted risk for values first reported on or after ``test_from``.

    The model is trained on values settled up to ``test_from``. The features are the month's age
    when it was reported and the client's restatement history at that time.
    """
    first_versions = materialize(_get_first_versions(holdings), "first_versions")
    age = month_age(col("month_date"), col("quarter_date"))
    features = {
        "is_latest_month": (age == 0).cast("double"),
        "is_new_month": (age < MONTHS_BETWEEN_REPORTS).cast("double"),
        "log_restated": log1p("n_restated"),
        "log_settled": ln(col("n_settled") + _PRIOR_WEIGHT),
    }
    with_history = join_lookup(
        first_versions, _compute_restatement_history(first_versions), REPORT_KEY
    )
    examples = materialize(with_history.withColumns(features), "restatements")

    training = examples.filter(col("settled_on") <= test_from)
    risk = fit_probability(training, list(features), "is_restated")
    return examples.filter(col("quarter_date") >= test_from).select(
        *POSITION_MONTH_KEY, "quarter_date", "is_restated", risk.alias("risk")
    )
