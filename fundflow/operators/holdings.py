"""Build the versioned holdings history from cleaned reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fundflow.functions import reporting
from fundflow.functions.money import coalesce_zero
from fundflow.operators.products import match_products
from fundflow.operators.splits import split_adjust_holdings, with_split_history
from fundflow.operators.strips import unpack_strips
from fundflow.schemas import POSITION_KEY


def add_validity_periods(report_months: DataFrame) -> DataFrame:
    """Add the period ``[start_date, end_date)`` during which each row is the current version.

    The next report closes every month in its restatement window, even those it does not restate.
    """
    is_superseded = col("month_date") >= reporting.restatement_cutoff(
        col("quarter_date")
    )
    return report_months.withColumns(
        {
            "start_date": col("quarter_date"),
            "end_date": when(is_superseded, col("next_quarter_date")),
        }
    )


def flag_missing(report_months: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Convert ``units`` to ``holdings``, replacing null with 0, and flag the rows to backfill.

    Clients report 0 for a missing value. If ``zero_is_missing`` is false, a reported 0 is a real exit.
    """
    holdings = coalesce_zero("units")
    is_missing = holdings == 0 if zero_is_missing else col("units").isNull()
    new_columns = {"holdings": holdings, "is_holdings_backfilled": is_missing}
    return report_months.withColumns(new_columns).drop("units")


def repair_holdings(flagged_holdings: DataFrame) -> DataFrame:
    """Fill flagged rows from the month's previous version, or else forward-fill within the position.

    The previous version is used as reported, so a month that is blank in two consecutive versions
    stays 0. ``repair_rule`` records the rule applied. Both windows share one shuffle by position.
    """
    partition_clause = f"PARTITION BY {', '.join(POSITION_KEY)}"
    month_window = f"OVER ({partition_clause} ORDER BY month_date, quarter_date)"
    report_window = f"OVER ({partition_clause} ORDER BY quarter_date, month_date NULLS LAST ROWS UNBOUNDED PRECEDING)"
    version_fill_expr = f"""CASE
        WHEN NOT is_holdings_backfilled THEN holdings
        WHEN lag(month_date) {month_window} = month_date THEN lag(holdings) {month_window} END"""
    forward_fill_expr = f"last(versioned) IGNORE NULLS {report_window}"
    repair_rule_expr = """CASE
        WHEN NOT is_holdings_backfilled THEN NULL
        WHEN versioned IS NOT NULL THEN 'previous_version'
        WHEN holdings IS NOT NULL THEN 'carried_forward'
        ELSE 'unrepaired' END"""
    return (
        flagged_holdings.selectExpr(
            "* EXCEPT (holdings)", f"{version_fill_expr} AS versioned"
        )
        .selectExpr("*", f"{forward_fill_expr} AS holdings")
        .selectExpr("* EXCEPT (versioned)", f"{repair_rule_expr} AS repair_rule")
    )


def build_holdings(
    strips: DataFrame,
    products: DataFrame,
    splits: DataFrame | None,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Match reports to products, then split-adjust, repair and version the holdings.

    If ``splits`` is None, the original units are kept. All joins and the single shuffle by position
    run before the reports are unpacked.
    """
    lookup = products if splits is None else with_split_history(products, splits)
    partitioned = match_products(strips, lookup).repartition(*POSITION_KEY)
    report_months = unpack_strips(partitioned, line=[*POSITION_KEY, "quarter_date"])
    holdings = flag_missing(report_months, zero_is_missing)
    if splits is not None:
        holdings = split_adjust_holdings(holdings)
    return add_validity_periods(repair_holdings(holdings))
