"""Declared schemas of the raw inputs, and the columns and keys of the published tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "report_cells": _build_schema(
        sheet=StringType(),
        ticker=StringType(),
        month_label=StringType(),
        holdings=StringType(),
        row_idx=IntegerType(),
        col_idx=IntegerType(),
        received_at=TimestampNTZType(),
    ),
    "nav_quotes": _build_schema(
        product_id=LongType(),
        market_date=StringType(),
        net_asset_value=DoubleType(),
        received_at=TimestampNTZType(),
    ),
    "expense_records": _build_schema(
        product_id=LongType(),
        expense_ratio=DoubleType(),
        last_modified_date=StringType(),
        received_at=TimestampNTZType(),
    ),
    "fund_products": _build_schema(
        product_id=LongType(), ticker=StringType(), product_name=StringType()
    ),
    "share_splits": _build_schema(
        product_id=LongType(), effective_date=DateType(), factor=DoubleType()
    ),
    "fee_changes": _build_schema(
        product_id=LongType(),
        effective_date=DateType(),
        old_bps=IntegerType(),
        new_bps=IntegerType(),
    ),
    "workbook_files": _build_schema(
        path=StringType(), received_at=TimestampNTZType(), content=BinaryType()
    ),
}


def get_schema_ddl(table_name: str) -> str:
    """Return a raw table's schema as a DDL string, to which more columns can be appended."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in INPUT_SCHEMAS[table_name]
    )


# A position is one client's holding in one product. Its row count is bounded by the date range,
# regardless of client size or product popularity, so it is safe to sort in a single task.
POSITION_KEY = ["product_id", "client_id"]
POSITION_MONTH_KEY = ["client_id", "product_id", "month_date"]

NAV_KEY = ["product_id", "market_date"]
NAV_COLUMNS = [*NAV_KEY, "net_asset_value", "is_nav_backfilled"]

EXPENSE_COLUMNS = [
    "product_id",
    "last_modified_date",
    "expense_ratio",
    "is_expense_ratios_backfilled",
]

HOLDINGS_KEY = ["client_id", "quarter_date", "month_date", "product_id"]
HOLDINGS_COLUMNS = [
    *HOLDINGS_KEY,
    "holdings",
    "start_date",
    "end_date",
    "is_holdings_backfilled",
]

ANALYTICS_COLUMNS = [
    *POSITION_MONTH_KEY,
    "is_holdings_backfilled",
    "holdings",
    "is_nav_backfilled",
    "net_asset_value",
    "assets_under_management",
    "is_expense_ratios_backfilled",
    "daily_revenue",
    "share_change",
    "net_flow",
    "market_movement",
]

STATEMENT_MONTH_COLUMNS = [f"aum_{month:02d}" for month in range(1, 13)]
STATEMENT_SCHEMA = _build_schema(
    client_id=StringType(),
    product_id=LongType(),
    statement_year=IntegerType(),
    ticker=StringType(),
    product_name=StringType(),
    **dict.fromkeys(STATEMENT_MONTH_COLUMNS, DoubleType()),
)
