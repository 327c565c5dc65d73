"""Connect the streaming jobs to a landing directory on a shared file system."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundflow.book import FundBook
from fundflow.schemas import INPUT_SCHEMAS
from fundflow.sources.workbook_folder import WorkbookFolder
from fundflow.streaming.live_aum import LiveAum, union_feeds
from fundflow.streaming.quotes import LatestNav, NavFeedHealth
from fundflow.streaming.reports import HoldingsUpsert, MissingMonthAlerts
from fundflow.streaming.runner import StreamJob, watch_folder
from fundflow.streaming.workbooks import WorkbookInbox

WATCHED_TABLES = (
    "holdings",
    "missing_months",
    "latest_nav",
    "feed_health",
    "live_aum",
    "ledger",
)


@dataclass(frozen=True)
class Inbox:
    """A landing directory with one subdirectory per source.

    Parquet files arrive in ``report_cells`` and ``nav_quotes``, and .xlsx files in ``workbooks``.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int

    def rows(self, table_name: str) -> DataFrame:
        """Return a streaming DataFrame for a raw table."""
        path = f"{self.folder}/{table_name}"
        return watch_folder(
            self.spark, path, INPUT_SCHEMAS[table_name], self.files_per_batch
        )

    def connect(
        self, table_name: str, path: str, book: FundBook
    ) -> tuple[StreamJob, DataFrame]:
        """Return the job and input stream that maintain one of ``WATCHED_TABLES`` at ``path``."""
        match table_name:
            case "holdings":
                return HoldingsUpsert(self.spark, path, book), self.rows("report_cells")
            case "missing_months":
                return MissingMonthAlerts(self.spark, path), self.rows("report_cells")
            case "latest_nav":
                return LatestNav(self.spark, path), self.rows("nav_quotes")
            case "feed_health":
                return NavFeedHealth(self.spark, path), self.rows("nav_quotes")
            case "live_aum":
                combined_stream = union_feeds(
                    self.rows("report_cells"), self.rows("nav_quotes")
                )
                return LiveAum(self.spark, path, book), combined_stream
            case "ledger":
                workbook_folder = WorkbookFolder(self.spark, f"{self.folder}/workbooks")
                job = WorkbookInbox(self.spark, path, workbook_folder)
                return job, job.arrivals(self.files_per_batch)
        raise ValueError(f"{table_name} is none of {WATCHED_TABLES}")
