"""Catalog each client's reports, select the effective deliveries and detect missing months.

A *delivery* is one sheet received at one time. A *report* is identified by client and report date.
Its latest delivery is the *effective* one and fully supersedes the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    col,
    expr,
    size,
    struct,
    upper,
)

from fundflow.functions import parsing, reporting
from fundflow.operators.spellings import build_date_lookup

REPORT_KEY = ["client_id", "quarter_date"]
REPORT_MONTH_KEY = [*REPORT_KEY, "ticker", "month_date"]


def delivery_key(df: DataFrame) -> list[str]:
    """Return the columns that identify a delivery, in order of precedence.

    Cells read directly from workbooks also have their source file's ``path``.
    """
    return [name for name in ("received_at", "sheet", "path") if name in df.columns]


def cell_position() -> Column:
    """Encode a cell's row and column as a single number that sorts in row-major order."""
    return expr("shiftleft(bigint(row_idx), 32) + col_idx")


def with_report_key(df: DataFrame) -> DataFrame:
    """Parse ``client_id`` and ``quarter_date`` from the sheet name, keeping only report sheets."""
    sheet = col("sheet")
    return df.select(
        "*",
        parsing.parse_sheet_client(sheet).alias("client_id"),
        parsing.prevent_pushdown(parsing.sheet_report_date(sheet)).alias(
            "quarter_date"
        ),
    ).filter("quarter_date IS NOT NULL")


def month_labels(cells: DataFrame) -> DataFrame:
    """Map each parseable ``month_label`` to its ``month_date``; the calendar bounds the row count."""
    return build_date_lookup(
        cells, "month_label", parsing.parse_month_label, "month_date"
    )


def with_month(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``month_date``, ``january`` and ``slot`` from ``month_labels``; null if unparseable."""
    labels = labels.withColumns(reporting.year_and_slot_columns("month_date"))
    return cells.join(broadcast(labels), "month_label", "left")


def parse_cells(cells: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Upper-case the ticker and add the month columns and ``units`` (null if not numeric).

    Pass ``labels`` to reuse a precomputed ``month_labels`` lookup.
    """
    parsed_columns = {
        "ticker": upper("ticker"),
        "units": parsing.parse_number(col("holdings")),
    }
    return with_month(
        cells, month_labels(cells) if labels is None else labels
    ).withColumns(parsed_columns)


def get_filled_slots(cells: DataFrame) -> DataFrame:
    """Aggregate parsed cells into a ``filled_slots`` bitmask per delivery and ``january``."""
    return cells.groupBy(*delivery_key(cells), "january").agg(
        expr("bit_or(shiftleft(1, slot)) AS filled_slots")
    )


def get_filled_slots_from_packed(packed_cells: DataFrame) -> DataFrame:
    """Compute the same result as ``get_filled_slots`` from cells that are already packed."""
    return packed_cells.groupBy(*delivery_key(packed_cells), "january").agg(
        expr("bit_or(filled_slots) AS filled_slots")
    )


def summarize_deliveries(filled_slots: DataFrame) -> DataFrame:
    """Aggregate ``get_filled_slots`` output to one row per report delivery, with its ``month_mask``."""
    mask = reporting.month_mask("january", "filled_slots", "quarter_date")
    by_delivery = with_report_key(filled_slots).groupBy(
        *delivery_key(filled_slots), *REPORT_KEY
    )
    return by_delivery.agg(bit_or(mask).alias("month_mask"))


def build_report_catalog(filled_slots: DataFrame) -> DataFrame:
    """Build one row per report, with its effective delivery and per-client sequence number.

    ``filled_slots`` is the output of ``get_filled_slots``.
    """
    date_window = "OVER (PARTITION BY client_id ORDER BY quarter_date)"
    return (
        summarize_deliveries(filled_slots)
        .groupBy(REPORT_KEY)
        .agg(
            F.max(struct(*delivery_key(filled_slots), "month_mask")).alias("standing"),
            expr("count(*) AS n_deliveries"),
            expr("min(received_at) AS first_received_at"),
        )
        .select(
            *REPORT_KEY,
            "standing.*",
            "n_deliveries",
            "first_received_at",
            expr(f"row_number() {date_window} AS report_no"),
            expr(f"lead(quarter_date) {date_window} AS next_quarter_date"),
            reporting.restatement_cutoff("quarter_date").alias("cutoff_date"),
        )
    )


def missing_months() -> Column:
    """Return the array of expected month ends that are absent from a report's ``month_mask``."""
    return reporting.months_outside("month_mask", "quarter_date")


def find_incomplete_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with missing months, adding ``n_missing`` and a comma-separated list."""
    months = missing_months()
    return deliveries.filter(
        col("month_mask") != reporting.ALL_MONTHS_MASK
    ).withColumns(
        {
            "n_missing": size(months),
            "missing_months": array_join(months.cast("array<string>"), ","),
        }
    )


def missing_month_warnings(catalog: DataFrame) -> DataFrame:
    """Return one row per report whose effective delivery has missing months."""
    return find_incomplete_deliveries(catalog).select(
        *REPORT_KEY, "n_missing", "missing_months"
    )


def with_report(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the report key, month mask and next report date; null unless the delivery is effective."""
    join_keys = delivery_key(catalog)
    return df.join(
        catalog.select(*join_keys, *REPORT_KEY, "next_quarter_date", "month_mask"),
        join_keys,
        "left",
    )


def filter_effective_deliveries(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows of effective deliveries and add their report columns.

    The join is kept as a left join so that only the catalog can be broadcast. Cells compress so
    well that Spark might otherwise estimate them to be the smaller side of an inner join.
    """
    is_effective = parsing.prevent_pushdown(expr("quarter_date IS NOT NULL"))
    return (
        with_report(df, catalog)
        .withColumn("stands", is_effective)
        .filter("stands")
        .drop("stands")
    )
