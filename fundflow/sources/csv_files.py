"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, as spreadsheets expect, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Stay below the spreadsheet limit of 1,048,576 rows.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with CSV files and return a DataFrame that reads them back.

    Nulls are written as empty fields and empty strings as ``""``. The ``folders_by`` partition
    columns appear only in directory names and are not read back.
    """
    rows.write.options(
        **CSV_OPTIONS,
        lineSep="\n",
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).partitionBy(*folders_by).csv(path, mode="overwrite")
    return read_csv(rows.sparkSession, path, rows.drop(*folders_by).schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on any row that does not match the schema."""
    # Spark reads "" as null unless nullValue is overridden, so use a value that occurs in no file.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS,
            lineSep="\n",
            recursiveFileLookup=True,
            nullValue=null_sentinel,
        )
        .csv(path, mode="FAILFAST")
    )
