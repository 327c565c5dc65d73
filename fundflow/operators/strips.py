"""Packed representation of reports, used for joins and shuffles.

A *strip* holds one ticker's values in one report for one calendar year, as a twelve-slot array; see
``functions.reporting``. A typical report line of twelve cells produces one or two strips. Strips
are built by a fixed-width aggregation, so any number of cells is deduplicated and packed before the
first shuffle. They are unpacked to one row per month only after the last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence, when

from fundflow.functions.calendars import quarter_end, quarter_index, shift_month_end
from fundflow.functions.reporting import ALL_MONTHS_MASK, SLOTS_PER_YEAR
from fundflow.operators import reports
from fundflow.operators.reports import REPORT_KEY


def _aggregate_per_slot(agg_template: str) -> Column:
    return expr(
        f"array({', '.join(agg_template.format(slot) for slot in range(SLOTS_PER_YEAR))})"
    )


def pack_cells(cells: DataFrame) -> DataFrame:
    """Aggregate parsed cells into strips for each delivery.

    Duplicates for a ticker and month resolve to the last cell in reading order, whose position is
    retained. Cells with an unparseable month share the first slot of a strip with null ``january``.
    """
    return (
        cells.withColumns(
            {"place": reports.cell_position(), "slot": expr("ifnull(slot, 0)")}
        )
        .groupBy(*reports.delivery_key(cells), "ticker", "january")
        .agg(
            expr("count(*) AS n_cells"),
            expr("bit_or(shiftleft(1, slot)) AS filled_slots"),
            _aggregate_per_slot("max_by(units, place) FILTER (WHERE slot = {0})").alias(
                "slot_units"
            ),
            _aggregate_per_slot("max(place) FILTER (WHERE slot = {0})").alias(
                "slot_places"
            ),
        )
    )


def merge_strips(strips: DataFrame) -> DataFrame:
    """Merge the strips of deliveries whose cells were packed in several batches."""
    return strips.groupBy(*reports.delivery_key(strips), "ticker", "january").agg(
        expr("bit_or(filled_slots) AS filled_slots"),
        _aggregate_per_slot("max_by(slot_units[{0}], slot_places[{0}])").alias(
            "slot_units"
        ),
    )


def select_latest_strips(strips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the strips of effective deliveries that have a ticker, and add their report metadata."""
    key_cols = reports.delivery_key(catalog)
    values_df = strips.select(
        *key_cols, "ticker", "january", "filled_slots", "slot_units"
    )
    return reports.filter_effective_deliveries(
        values_df.filter("ticker IS NOT NULL"), catalog
    ).drop(*key_cols)


def unpack_strips(
    strips: DataFrame, line: Sequence[str] = (*REPORT_KEY, "ticker")
) -> DataFrame:
    """Explode strips to one row per ``line`` key and month, padding each report's missing months.

    ``units`` is null where there is no numeric value, and ``is_padded`` flags the added rows.
    """
    is_first = expr(
        f"row_number() OVER (PARTITION BY {', '.join(line)} ORDER BY january) = 1"
    )
    needs_padding = is_first & expr(f"month_mask != {ALL_MONTHS_MASK}")
    padded_slots = (
        "concat(slot_units, array_repeat(double(NULL), ifnull(array_size(padding), 0)))"
    )
    return (
        strips.withColumn("padding", when(needs_padding, reports.missing_months()))
        .selectExpr("*", f"posexplode({padded_slots}) AS (slot, units)")
        .filter(f"slot >= {SLOTS_PER_YEAR} OR getbit(filled_slots, slot) = 1")
        .selectExpr(
            "* EXCEPT (january, filled_slots, slot_units, month_mask, padding, slot)",
            f"ifnull(get(padding, slot - {SLOTS_PER_YEAR}), add_months(january, slot)) AS month_date",
            f"slot >= {SLOTS_PER_YEAR} AS is_padded",
        )
    )


def add_skipped_quarters(strips: DataFrame) -> DataFrame:
    """Add a placeholder report, flagged ``is_added``, for each calendar quarter a client skipped.

    The placeholder has the tickers of the report before the gap, with all months missing.
    ``next_quarter_date`` is updated to include it in the client's sequence of reports.
    """
    n_skipped = quarter_index("next_quarter_date") - quarter_index("quarter_date") - 1
    step = col("step")

    def get_report_date(quarter_offset: Column) -> Column:
        skipped_quarter_end = shift_month_end(
            quarter_end("quarter_date"), 3 * quarter_offset
        )
        return (
            when(quarter_offset == 0, col("quarter_date"))
            .when(quarter_offset <= n_skipped, skipped_quarter_end)
            .otherwise(col("next_quarter_date"))
        )

    updated_cols = {
        "quarter_date": get_report_date(step),
        "next_quarter_date": get_report_date(step + 1),
        "filled_slots": expr("if(step = 0, filled_slots, 0)"),
        "month_mask": expr("if(step = 0, month_mask, 0)"),
        "is_added": step > 0,
    }
    steps = sequence(lit(0), greatest(n_skipped, lit(0)))
    return (
        strips.withColumn("step", explode(steps)).withColumns(updated_cols).drop("step")
    )
