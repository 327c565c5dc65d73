"""Write output tables as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    rows: DataFrame,
    path: str,
    folders_by: Sequence[str] = (),
    keep_other_folders: bool = False,
) -> DataFrame:
    """Overwrite ``path`` with Parquet files and return a DataFrame that reads them back.

    The output is partitioned by ``folders_by``. ``keep_other_folders`` enables dynamic partition
    overwrite, which replaces only the partitions present in ``rows``.
    """
    overwrite_mode = "dynamic" if keep_other_folders else "static"
    writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, "overwrite", list(folders_by) or None)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(rows.columns) if folders_by else written_df
