"""Jobs that backfill the streaming tables by replaying the raw tables in micro-batches.

The replayed rows, the checkpoint and the output tables are all stored in ``output_dir``. Rerunning
a job with the same directory resumes it from its checkpoint.

To consume a live feed instead, pass ``watch_folder`` or any other stream to the job's ``start``.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from fundflow.book import FundBook
from fundflow.sources.outputs import Outputs
from fundflow.sources.tables import TableFolder
from fundflow.sources.workbook_folder import WorkbookFolder
from fundflow.streaming.live_aum import LiveAum, union_feeds
from fundflow.streaming.quotes import LatestNav, NavFeedHealth
from fundflow.streaming.reports import HoldingsUpsert, MissingMonthAlerts
from fundflow.streaming.runner import replay_as_stream
from fundflow.streaming.workbooks import WorkbookInbox


def _replay_table(
    outputs: Outputs, data_dir: str, table_name: str, batches: int
) -> DataFrame:
    df = TableFolder(outputs.spark, data_dir)[table_name]
    return replay_as_stream(df, outputs.path(f"replayed_{table_name}"), batches)


def stream_holdings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert streamed report cells into the versioned holdings table."""
    outputs = Outputs(spark, output_dir)
    job = HoldingsUpsert(
        spark, outputs.path("live_holdings"), FundBook.read(spark, data_dir)
    )
    return job.catch_up(_replay_table(outputs, data_dir, "report_cells", batches))


def stream_missing_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Alert on reports with missing months, and resolve alerts when a complete report arrives."""
    outputs = Outputs(spark, output_dir)
    job = MissingMonthAlerts(spark, outputs.path("month_alerts"))
    return job.catch_up(_replay_table(outputs, data_dir, "report_cells", batches))


def stream_latest_nav(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain the latest price per product, handling late quotes and corrections."""
    outputs = Outputs(spark, output_dir)
    job = LatestNav(spark, outputs.path("latest_nav"))
    return job.catch_up(_replay_table(outputs, data_dir, "nav_quotes", batches))


def stream_nav_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Count the price feed's unparseable, empty, late and future-dated quotes per day."""
    outputs = Outputs(spark, output_dir)
    job = NavFeedHealth(spark, outputs.path("feed_health"))
    return job.catch_up(_replay_table(outputs, data_dir, "nav_quotes", batches))


def stream_live_aum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Value each client's latest holdings at the latest prices from the report and quote streams."""
    outputs = Outputs(spark, output_dir)
    job = LiveAum(spark, outputs.path("live_aum"), FundBook.read(spark, data_dir))
    cells = _replay_table(outputs, data_dir, "report_cells", batches)
    return job.catch_up(
        union_feeds(cells, _replay_table(outputs, data_dir, "nav_quotes", batches))
    )


def stream_workbook_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest each distinct workbook in a watched directory exactly once and return the ledger."""
    outputs = Outputs(spark, output_dir)
    files_df = TableFolder(spark, data_dir)["workbook_files"]
    folder = WorkbookFolder.of_table(files_df, outputs.path("replayed_workbooks"))
    job = WorkbookInbox(spark, outputs.path("workbook_ledger"), folder)
    return job.catch_up(job.arrivals(max(1, math.ceil(files_df.count() / batches))))
