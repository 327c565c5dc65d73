"""Select and compare versions in the holdings history.

All grouping and ordering here is within a position, so a freshly built history needs no
additional shuffle.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lead,
    max_by,
    when,
)

from fundflow.functions.calendars import is_month_end, quarter_end
from fundflow.functions.money import total
from fundflow.functions.reporting import is_expected_month
from fundflow.operators.valuation import with_nav
from fundflow.schemas import POSITION_KEY, POSITION_MONTH_KEY
from fundflow.sources.scratch import materialize

VERSION_COLUMNS = [
    *POSITION_MONTH_KEY,
    "quarter_date",
    "holdings",
    "is_holdings_backfilled",
]


def _version_window() -> WindowSpec:
    return Window.partitionBy(POSITION_KEY).orderBy("month_date", "quarter_date")


def version_at_offset(column: str, offset: int) -> Column:
    """Return the same month's column value ``offset`` versions later (earlier if negative)."""
    window = _version_window()
    is_same_month = lead("month_date", offset).over(window) == col("month_date")
    return when(is_same_month, lead(column, offset).over(window))


def drop_null_months(holdings: DataFrame) -> DataFrame:
    """Drop rows whose month label could not be parsed."""
    return holdings.filter(col("month_date").isNotNull())


def _latest_by_quarter(column: Column | str) -> Column:
    return max_by(column, "quarter_date")


def _get_latest_versions(holdings: DataFrame) -> DataFrame:
    return (
        drop_null_months(holdings)
        .withColumn("is_latest", version_at_offset("month_date", 1).isNull())
        .filter("is_latest")
        .select(VERSION_COLUMNS)
    )


def current_holdings(holdings: DataFrame) -> DataFrame:
    """Return the open version per position and month, using the latest if several are open."""
    return _get_latest_versions(holdings.filter(col("end_date").isNull()))


def holdings_as_of(holdings: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return the version of each position and month that was current on ``as_of``."""
    is_still_open = col("end_date").isNull() | (col("end_date") > as_of)
    return _get_latest_versions(
        holdings.filter((col("start_date") <= as_of) & is_still_open)
    )


def best_reported_holdings(holdings: DataFrame) -> DataFrame:
    """Return the latest version of each position and month, even if a later report closed it."""
    return (
        drop_null_months(holdings)
        .groupBy(POSITION_MONTH_KEY)
        .agg(
            F.max("quarter_date").alias("quarter_date"),
            _latest_by_quarter("holdings").alias("holdings"),
            _latest_by_quarter("is_holdings_backfilled").alias(
                "is_holdings_backfilled"
            ),
            count("*").alias("n_versions"),
            _latest_by_quarter(col("end_date").isNull()).alias("is_current"),
        )
    )


def find_version_violations(holdings: DataFrame) -> DataFrame:
    """Find position months that do not have exactly one open version, and classify the cause."""
    cause = (
        when(col("n_open") > 1, "overlap")
        .when(is_expected_month(col("month_date"), col("closed_on")), "dropped")
        .otherwise("not_covered")
    )
    return (
        drop_null_months(holdings)
        .groupBy(POSITION_MONTH_KEY)
        .agg(
            count_if(col("end_date").isNull()).alias("n_open"),
            count("*").alias("n_versions"),
            F.max("quarter_date").alias("last_quarter_date"),
            _latest_by_quarter("end_date").alias("closed_on"),
        )
        .filter(col("n_open") != 1)
        .withColumn("cause", cause)
        .drop("closed_on")
    )


def compact_history(holdings: DataFrame) -> DataFrame:
    """Merge contiguous versions of a month that have identical values into one validity period."""
    continues_run = (
        version_at_offset("end_date", -1).eqNullSafe(col("start_date"))
        & version_at_offset("holdings", -1).eqNullSafe(col("holdings"))
        & version_at_offset("is_holdings_backfilled", -1).eqNullSafe(
            col("is_holdings_backfilled")
        )
    )
    cumulative_window = _version_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        drop_null_months(holdings)
        .withColumn("starts_run", ~continues_run)
        .withColumn("run", count_if("starts_run").over(cumulative_window))
        .groupBy(*POSITION_MONTH_KEY, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            _latest_by_quarter("end_date").alias("end_date"),
            F.max("holdings").alias("holdings"),
            F.max("is_holdings_backfilled").alias("is_holdings_backfilled"),
            count("*").alias("n_versions"),
        )
        .drop("run")
    )


def restatements(holdings: DataFrame, nav: DataFrame) -> DataFrame:
    """Find holdings that differ from the month's previously reported value, with the AUM effect."""
    restated_df = (
        drop_null_months(holdings)
        .filter(~col("is_holdings_backfilled"))
        .select(
            *POSITION_MONTH_KEY,
            "quarter_date",
            version_at_offset("quarter_date", -1).alias("previous_quarter_date"),
            version_at_offset("holdings", -1).alias("old_holdings"),
            col("holdings").alias("new_holdings"),
        )
        .filter(col("old_holdings") != col("new_holdings"))
    )
    aum_effect = (col("new_holdings") - col("old_holdings")) * col("net_asset_value")
    return with_nav(restated_df, nav).select(
        *restated_df.columns, aum_effect.alias("aum_effect")
    )


def compute_aum_vintages(holdings: DataFrame, nav: DataFrame) -> DataFrame:
    """Compute each month's total AUM as of each quarter end, and the restated amount.

    A version is valid from the quarter of its report until the quarter of the next version.
    Versions are pre-aggregated by validity period, so only a few totals are exploded by vintage.
    """
    versions = (
        holdings.filter(is_month_end(col("month_date")))
        .withColumns(
            {
                "known_from": quarter_end("quarter_date"),
                "known_until": quarter_end(version_at_offset("quarter_date", 1)),
            }
        )
        .filter(~col("known_from").eqNullSafe(col("known_until")))
        .withColumn("revision", col("holdings") - version_at_offset("holdings", -1))
    )
    price = col("net_asset_value")
    period_totals = materialize(
        with_nav(versions, nav)
        .groupBy("month_date", "known_from", "known_until")
        .agg(
            count("*").alias("n_positions"),
            F.sum(col("holdings") * price).alias("aum"),
            F.sum(col("revision") * price).alias("restated_aum"),
        ),
        "lifetimes",
    )
    vintages_in_period = expr(
        "filter(vintages, day -> day >= known_from AND (known_until IS NULL OR day < known_until))"
    )
    restated_in_vintage = expr("if(vintage_date = known_from, restated_aum, NULL)")
    return (
        period_totals.withColumn(
            "vintages", period_totals.agg(collect_set("known_from")).scalar()
        )
        .withColumn("vintage_date", explode(vintages_in_period))
        .groupBy("vintage_date", "month_date")
        .agg(
            F.sum("n_positions").alias("n_positions"),
            total("aum").alias("aum"),
            total(restated_in_vintage).alias("restated_aum"),
        )
    )
