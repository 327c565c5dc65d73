"""Convert sparse product observations, including corrections, into a regular time series.

Gaps are filled without a product-by-date cross join. The date range covered by each observation
is computed and then exploded, so only the sparse rows are ever shuffled or sorted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    struct,
    to_date,
)
from pyspark.sql.types import DateType

from fundflow.functions.calendars import month_ends_between
from fundflow.operators.skew import join_lookup
from fundflow.operators.spellings import Parser, build_date_lookup, with_parsed_date


class Fill(Enum):
    """Which observation fills a gap. Falls back to the other direction if there is none."""

    NEXT = "next"
    PREVIOUS = "previous"


@dataclass(frozen=True)
class Series:
    """Column names, date parser and calendar for a measure observed per product and date."""

    date: str
    value: str
    flag: str
    parse_date: Parser
    dates_between: Callable[[Column, Column], Column]

    def precedence(self) -> Column:
        """Return the sort key for deduplication; the observation with the greatest key is kept."""
        return struct("received_at", self.value)


def date_spellings(raw_df: DataFrame, series: Series) -> DataFrame:
    """Build a lookup from each parseable ``date_text`` in the raw observations to its date."""
    date_strings = raw_df.selectExpr(f"CAST({series.date} AS STRING) AS date_text")
    return build_date_lookup(date_strings, "date_text", series.parse_date, series.date)


def parse_observations(
    raw_df: DataFrame, series: Series, date_lookup: DataFrame | None = None
) -> DataFrame:
    """Parse dates, keeping the raw string in ``date_text``, and replace NaN with null.

    A ``DateType`` column is used as is. Given a lookup from ``date_spellings``, each distinct
    string is parsed only once, which is faster for large tables.
    """
    df = raw_df.selectExpr(
        "product_id",
        f"CAST({series.date} AS STRING) AS date_text",
        f"nanvl({series.value}, NULL) AS {series.value}",
        "received_at",
    )
    if isinstance(raw_df.schema[series.date].dataType, DateType):
        return df.withColumn(series.date, to_date("date_text"))
    if date_lookup is not None:
        return with_parsed_date(df, date_lookup, series.parse_date)
    return df.withColumn(series.date, series.parse_date(col("date_text")))


def deduplicate_and_flag_conflicts(
    observations: DataFrame, series: Series
) -> DataFrame:
    """Like ``deduplicate_observations``, but set ``is_contested`` where the duplicates differ."""
    latest = F.max(series.precedence())
    earliest = F.min(series.precedence())
    latest_cols = [f"standing.{series.value}", "standing.received_at"]
    return (
        observations.groupBy("product_id", series.date)
        .agg(latest.alias("standing"), (latest != earliest).alias("is_contested"))
        .select("product_id", series.date, *latest_cols, "is_contested")
    )


def deduplicate_observations(observations: DataFrame, series: Series) -> DataFrame:
    """Keep the latest received row per product and date; ties go to the greatest value, nulls last.

    Rows with a null date collapse to one per product, so products without valid rows are retained.
    To merge incrementally, union the result with new observations and apply this again.
    """
    return deduplicate_and_flag_conflicts(observations, series).drop("is_contested")


def get_year_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with ``first_day`` and ``last_day`` of the calendar years the dates span."""
    return df.selectExpr(
        f"make_date(year(min({date_col})), 1, 1) AS first_day",
        f"make_date(year(max({date_col})), 12, 31) AS last_day",
    )


def with_calendar_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add a ``calendar`` struct containing ``first_day`` and ``last_day``.

    ``bounds`` has either a single row for all products or one row per ``product_id``.
    """
    calendar = struct("first_day", "last_day").alias("calendar")
    if "product_id" in bounds.columns:
        return join_lookup(df, bounds.select("product_id", calendar), "product_id")
    return df.withColumn("calendar", bounds.select(calendar).scalar())


def with_adjacent_observations(
    deduped_df: DataFrame, series: Series, bounds: DataFrame
) -> DataFrame:
    """Return one row per observed value, with its adjacent observations and ``calendar`` bounds.

    A product with no values keeps a single row with a null ``observed_date``.
    """
    over_clause = "OVER (PARTITION BY product_id ORDER BY observed_date NULLS FIRST)"
    adjacent_df = (
        deduped_df.selectExpr(
            "product_id",
            f"if({series.value} IS NULL, NULL, {series.date}) AS observed_date",
            f"if({series.date} IS NULL, NULL, {series.value}) AS {series.value}",
        )
        .selectExpr(
            "*",
            f"lag(observed_date) {over_clause} AS previous_date",
            f"lag({series.value}) {over_clause} AS previous_value",
            f"lead(observed_date) {over_clause} AS next_date",
            f"lead(product_id) {over_clause} IS NULL AS is_last",
        )
        .filter("observed_date IS NOT NULL OR is_last")
    )
    return with_calendar_bounds(adjacent_df, bounds)


def densify(
    adjacent_df: DataFrame, series: Series, fill: Fill = Fill.NEXT
) -> DataFrame:
    """Expand ``with_adjacent_observations`` output to all calendar dates, flagging filled dates."""
    if fill is Fill.NEXT:
        start = "date_add(previous_date, 1)"
        end = "observed_date"
    else:
        start = "observed_date"
        end = "date_sub(next_date, 1)"
    dates = series.dates_between(
        expr(f"if(previous_date IS NULL, calendar.first_day, {start})"),
        expr(f"if(next_date IS NULL, calendar.last_day, {end})"),
    )
    return adjacent_df.withColumn(series.date, explode(dates)).withColumn(
        series.flag, expr(f"{series.date} IS DISTINCT FROM observed_date")
    )


def add_missing_months(
    monthly_df: DataFrame, key_col: str, bounds: DataFrame | None = None
) -> DataFrame:
    """Add null rows for missing month ends. The input must be unique per key and ``month_date``.

    The range is ``bounds`` if given, otherwise each key's first month to its last.
    """
    values = struct(
        *(name for name in monthly_df.columns if name not in (key_col, "month_date"))
    )
    histories = monthly_df.groupBy(key_col).agg(
        map_from_entries(collect_list(struct("month_date", values))).alias("by_month"),
        expr(
            "struct(min(month_date) AS first_day, max(month_date) AS last_day) AS calendar"
        ),
    )
    if bounds is not None:
        histories = with_calendar_bounds(histories, bounds)
    months = month_ends_between(col("calendar.first_day"), col("calendar.last_day"))
    return (
        histories.select(key_col, "by_month", explode(months).alias("month_date"))
        .selectExpr(
            key_col, "month_date", "try_element_at(by_month, month_date) AS month"
        )
        .select(key_col, "month_date", "month.*")
    )
