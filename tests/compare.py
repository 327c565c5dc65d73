"""Helpers for comparing Spark results with DuckDB reference results."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from fundflow.plans import sql
from fundflow.schemas import INPUT_SCHEMAS


def run_sql(folder: Path | str, statement: str, **filters: str) -> pa.Table:
    """Run a DuckDB statement over a folder's input tables, with optional per-table filters."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                condition = filters.get(table, "true")
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path}' WHERE {condition}"
                )
        return pa.table(connection.sql(statement))


def run_reference_query(folder: Path | str, name: str, **filters: str) -> pa.Table:
    """Return the expected result of the named query by running its reference SQL."""
    return run_sql(folder, sql.build_statement(name), **filters)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting the rows Spark computes."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance, because summation order affects rounding.
    """
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(left, right, rtol=1e-9, atol=1e-9, equal_nan=True)
            is_equal &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            is_equal = np.array([a == b for a, b in zip(left, right)])
        mismatch_indices = np.flatnonzero(~is_equal)[:3]
        assert not len(mismatch_indices), (
            f"{field.name} differs in {(~is_equal).sum()} rows:\n"
            f"{actual.take(mismatch_indices).to_pylist()}\n{expected.take(mismatch_indices).to_pylist()}"
        )
