"""Helpers for building small raw tables in tests."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundflow.schemas import INPUT_SCHEMAS

RECEIVED_AT = datetime(2025, 1, 15, 9, 30)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def month_ends(end_date: str, count: int = 12) -> list[date]:
    """Return ``count`` consecutive month-end dates through the month of ``end_date``, oldest first."""
    end_index = parse_date(end_date).year * 12 + parse_date(end_date).month
    next_months = (
        divmod(index + 1, 12) for index in range(end_index - count, end_index)
    )
    return [date(year, month + 1, 1) - timedelta(days=1) for year, month in next_months]


def make_report_cells(
    sheet: str,
    ticker_rows: Mapping[str | None, Sequence] | Iterable[tuple[str | None, Sequence]],
    labels: Sequence | None = None,
    received_at: datetime = RECEIVED_AT,
) -> list[tuple]:
    """Build the cell rows for one sheet. ``labels`` defaults to the 12 month ends through the sheet's date."""
    labels = month_ends(sheet.split("_")[1]) if labels is None else labels
    ticker_rows = (
        ticker_rows.items() if isinstance(ticker_rows, Mapping) else ticker_rows
    )
    return [
        (sheet, ticker, _text(label), _text(value), row_idx, col_idx, received_at)
        for row_idx, (ticker, values) in enumerate(ticker_rows, start=2)
        for col_idx, (label, value) in enumerate(
            zip(labels, values, strict=True), start=2
        )
    ]


def _text(value: object) -> str | None:
    return None if value is None else str(value)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a raw table name or a DDL string."""
    struct = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct), struct)


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, INPUT_SCHEMAS[table]), path)


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables to ``directory`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_file(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
