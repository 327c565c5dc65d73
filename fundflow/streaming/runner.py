"""Utilities for running streaming jobs and replaying a stored table as a stream.

These jobs do not use watermarks, because restatements and corrections must be applied no matter
how late they arrive. Each job stores its history in tables versioned by batch ID, so reprocessing
a batch after a restart is idempotent.
"""

import math
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundflow.sources import files
from fundflow.sources.outputs import Outputs
from fundflow.sources.scratch import passing_scratch


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables under ``path``.

    The checkpoint is stored under the same path, because batch IDs are only valid relative to it.
    """

    output_mode = "append"

    def __init__(self, path: str):
        self._checkpoint = f"{path}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``apply``. No-op by default."""
        return stream

    def sweep(self) -> None:
        """Enqueue input the stream source cannot detect. Call periodically; no-op by default."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, it stops once it has caught up."""
        self.sweep()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with passing_scratch(batch.sparkSession):
            self.apply(batch, batch_id)


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch to executor disk for reuse within the ``with`` block.

    Spark does not push filters or projections into a micro-batch, so each use would otherwise scan
    the whole batch from the source. The cache is populated eagerly so that concurrent jobs do not
    each recompute it.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        batch.count()
        yield
    finally:
        batch.unpersist()


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream rows from the Parquet files arriving in a folder or any of its subfolders."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(df: DataFrame, folder: str, n_batches: int) -> DataFrame:
    """Copy a stored table to a staging folder and stream it in batches, to backfill a job.

    Rows are partitioned by a hash of ``received_at``, so they arrive in no particular order. If a
    previous run already populated the folder, it is reused so that the job can resume.
    """
    spark = df.sparkSession
    partition_id = pmod(xxhash64("received_at"), lit(n_batches))
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        parent, name = posixpath.split(folder)
        Outputs(spark, parent).write(
            name, df.withColumn("wave", partition_id), ["wave"]
        )
    n_files = sum(
        name.endswith(".parquet")
        for partition in range(n_batches)
        for name in files.list_names(spark, f"{folder}/wave={partition}")
    )
    return watch_folder(
        spark, folder, df.schema, max(1, math.ceil(n_files / n_batches))
    )
