"""Scratch storage on the shared file system, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundflow.execution import run_concurrently
from fundflow.sources.files import TemporaryFolder
from fundflow.sources.parquet_files import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "passing_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scoped_folder.get():
        return scoped_folder
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        _application_folders[checkpoint_dir] = TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[checkpoint_dir]


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit, as long-running jobs require."""
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark))) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the application or enclosing ``passing_scratch`` exits."""
    return f"{_get_scratch_folder(spark).path}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table to truncate lineage and give Spark size statistics."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession, label))


def materialize_concurrently(
    spark: SparkSession, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Materialize independent DataFrames concurrently and return them by name."""
    write_tasks = (partial(materialize, df, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))
