"""SparkSession configuration and partition tuning."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Applies to runtime statistics, not to planner estimates.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Report cells compress to a few bytes each, so even a small file or shuffle is worth splitting.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs share most of their generated code. These two settings let Spark compile it only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

FIT_TASKS_SETTING = "spark.fundflow.fitTasks"

# Spark sizes partitions by compressed bytes. Packed reports expand about 30x when unpacked and
# sorted, so the defaults of 128 and 64 MB would require gigabytes of memory per task.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    # By default, one join task can get up to 256 MB of a skewed key (popular ticker, large client).
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}
# About a million cells or quotes.
_TABLE_BYTES_PER_PARTITION = 4 << 20
# Above this, shuffle blocks get so small that the partition count should be tuned per cluster.
_MAX_PARTITIONS = 20_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("fundflow").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``64MB``, ``1g`` or ``4096`` to bytes."""
    normalized = size.strip().lower().removesuffix("b")
    exponent = "kmgtp".find(normalized[-1]) + 1
    return int(normalized[:-1] if exponent else normalized) * 1024**exponent


def tune_partitioning(spark: SparkSession, table_bytes: int) -> None:
    """Scale the partition count with table size so that partition sizes stay bounded.

    Partition sizes are only ever reduced, and a table that fits in one task is a no-op. The
    settings persist on the session because Spark reads them at execution time. Set
    ``FIT_TASKS_SETTING`` to false to keep your own configuration.
    """
    is_enabled = spark.conf.get(FIT_TASKS_SETTING, "true").lower() != "false"
    if not is_enabled or table_bytes <= max(_TASK_SIZE_SETTINGS.values()):
        return
    for key, max_bytes in _TASK_SIZE_SETTINGS.items():
        if _parse_byte_size(spark.conf.get(key)) > max_bytes:
            spark.conf.set(key, max_bytes)
    n_partitions = min(
        math.ceil(table_bytes / _TABLE_BYTES_PER_PARTITION), _MAX_PARTITIONS
    )
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < n_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
