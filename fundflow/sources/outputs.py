"""Resolve output paths and write a job's tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundflow.sources import files
from fundflow.sources.csv_files import write_csv
from fundflow.sources.parquet_files import write_parquet
from fundflow.sources.scratch import new_scratch_path

WRITERS = {"parquet": write_parquet, "csv": write_csv}

# Entries Spark writes to a table directory: data files, checksums, markers and partitions.
_TABLE_ENTRY_PATTERN = re.compile(
    r"\.?part-.*|\.?_SUCCESS.*|_temporary|\.spark-staging-.*|\w+=.*"
)


class Outputs:
    """Writes each table to ``<folder>/<table_name>``, unless ``paths`` overrides its location.

    If ``folder`` is not set, scratch storage is used. ``has_folders`` indicates whether tables may
    be partitioned by a column. CSV files are opened individually, so they must keep every column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        paths: Mapping[str, str | None] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self._paths = paths or {}
        self._write = WRITERS[file_format]
        self.has_folders = file_format == "parquet"
        self.written: dict[str, DataFrame] = {}

    def path(self, table_name: str) -> str:
        """Return the output path for a table."""
        return self._paths.get(table_name) or f"{self.folder.rstrip('/')}/{table_name}"

    def replaceable_path(self, table_name: str) -> str:
        """Return the output path after checking that it is safe to overwrite.

        Raises:
            FileExistsError: If the path contains anything other than Spark table output.
        """
        path = self.path(table_name)
        for name in files.list_names(self.spark, path):
            if not _TABLE_ENTRY_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"{path} is not replaced, because it holds {name}"
                )
        return path

    def write(
        self, table_name: str, df: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        self.written[table_name] = self._write(
            df, self.replaceable_path(table_name), folders_by
        )
        return self.written[table_name]
