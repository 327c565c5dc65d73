"""Read the raw tables and validate them against their declared schemas."""

from collections.abc import Hashable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, struct, to_json
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from fundflow.functions.parsing import parse_number
from fundflow.schemas import INPUT_SCHEMAS
from fundflow.session import tune_partitioning
from fundflow.sources import csv_files, files

_MEASURE_COLUMNS = ("net_asset_value", "expense_ratio")


class SchemaError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if path.endswith(".csv"):
        return spark.read.format("csv").options(**csv_files.CSV_OPTIONS)
    return spark.read.format("parquet")


@lru_cache(maxsize=256)
def _get_stored_schema(spark: SparkSession, path: str, version: Hashable) -> StructType:
    """Return the stored schema, cached per version because inference triggers a Spark job."""
    return _create_reader(spark, path).load(path).schema


def _cast_to_declared_type(field: StructField, stored_type: DataType) -> Column:
    if field.name == "market_date" and stored_type == DateType():
        return date_format(field.name, "MM/dd/yyyy")
    if stored_type != StringType():
        return col(field.name).cast(field.dataType)
    if field.dataType == DoubleType():
        return parse_number(col(field.name))
    return col(field.name).try_cast(field.dataType)


def read_and_validate_table(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read Parquet, or CSV if the path ends in ``.csv``, and return the valid and rejected rows.

    Valid rows have the declared columns and types. Unparseable prices and ratios become null, as
    they do in workbooks. A row with an unparseable ID, timestamp or other number is rejected and
    returned with its ``path``, the ``row`` as JSON and a ``reason``.

    Raises:
        SchemaError: If a column is missing, which Spark would silently fill with nulls.
    """
    stored_schema = _get_stored_schema(spark, path, files.version(spark, path))
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    missing_columns = [name for name in schema.names if name not in stored_types]
    if missing_columns:
        raise SchemaError(
            f"{path} lacks the required columns: {', '.join(missing_columns)}"
        )
    df = _create_reader(spark, path).schema(stored_schema).load(path)
    columns, is_valid = [], lit(True)
    for field in schema:
        column = _cast_to_declared_type(field, stored_types[field.name])
        columns.append(column.alias(field.name))
        if (
            stored_types[field.name] == StringType() != field.dataType
            and field.name not in _MEASURE_COLUMNS
        ):
            is_valid &= column.isNotNull()
    rejected_df = df.filter(~is_valid).select(
        lit(path).alias("path"),
        to_json(struct("*")).alias("row"),
        lit("unreadable_row").alias("reason"),
    )
    return (
        df if stored_schema == schema else df.filter(is_valid).select(columns)
    ), rejected_df


class TableFolder(dict):
    """Lazily loads raw tables stored in a directory as ``<name>.parquet`` or ``<name>.csv``.

    ``unusable`` maps each loaded table to the rows rejected by ``read_and_validate_table``.
    Loading a large table adjusts the session's partitioning; see ``session.tune_partitioning``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder
        self.unusable: dict[str, DataFrame] = {}

    def __missing__(self, name: str) -> DataFrame:
        for path in (f"{self._folder}/{name}.parquet", f"{self._folder}/{name}.csv"):
            if files.exists(self._spark, path):
                tune_partitioning(self._spark, files.size(self._spark, path))
                valid_df, self.unusable[name] = read_and_validate_table(
                    self._spark, path, INPUT_SCHEMAS[name]
                )
                return self.setdefault(name, valid_df)
        raise FileNotFoundError(
            f"{self._folder} holds neither {name}.parquet nor {name}.csv"
        )
