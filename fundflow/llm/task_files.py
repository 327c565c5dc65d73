"""Helpers for direct file I/O from Spark tasks, on storage shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from fundflow.sources import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a job's output folder and return its URI.

    Raises:
        FileExistsError: If the folder is not empty. Existing output is never overwritten.
    """
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.to_uri(spark, folder).rstrip("/")


def repartition_by_file(listing_df: DataFrame, n_files: int) -> DataFrame:
    """Repartition a file listing by file count, since its small size understates the workload."""
    return listing_df.repartition(max(n_files, 1))


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path, compression=None)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks are safe."""
    file_system, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
