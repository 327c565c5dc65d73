"""Streaming jobs that consume report cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr

from fundflow.book import FundBook
from fundflow.execution import run_concurrently
from fundflow.functions.parsing import parse_month_label
from fundflow.functions.reporting import ALL_MONTHS_MASK, year_and_slot_columns
from fundflow.incremental.holdings import HoldingsStore
from fundflow.incremental.tables import AppendTable, MergeTable
from fundflow.operators import reports
from fundflow.operators.reports import REPORT_KEY
from fundflow.operators.skew import join_lookup
from fundflow.quality.quarantine import unusable_cells
from fundflow.schemas import get_schema_ddl
from fundflow.streaming.runner import StreamJob, read_once


class HoldingsUpsert(StreamJob):
    """Upserts reports into the versioned holdings table. ``book`` supplies products and splits."""

    def __init__(self, spark: SparkSession, path: str, book: FundBook):
        super().__init__(path)
        book = book.storing("products")
        self._products = book.products
        self._store = HoldingsStore(spark, path, book)
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            f"{get_schema_ddl('report_cells')}, reason string",
            cluster_by="sheet",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with read_once(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._store.load_reports(batch_df, batch_id),
                lambda: self.quarantine.append(
                    unusable_cells(batch_df, self._products), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self._store.holdings.read().drop("batch_id")


def build_missing_month_alerts(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with missing months, resolved if the report's latest one is complete."""
    report_status = deliveries.groupBy(REPORT_KEY).agg(
        expr(
            f"max_by(month_mask, (received_at, sheet)) = {ALL_MONTHS_MASK} AS is_resolved"
        )
    )
    return join_lookup(
        reports.find_incomplete_deliveries(deliveries), report_status, REPORT_KEY
    )


class MissingMonthAlerts(StreamJob):
    """Creates, updates and retracts alerts for deliveries with missing months.

    Spark's state store tracks the months seen in each delivery as a few integers.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._masks = AppendTable(
            spark,
            f"{path}/month_masks",
            "sheet string, received_at timestamp_ntz, client_id string, quarter_date date, "
            "month_mask int",
            cluster_by="client_id",
        )
        self._warnings = MergeTable(
            spark,
            f"{path}/warnings",
            key="sheet string, received_at timestamp_ntz, client_id string, quarter_date date",
            values="n_missing int, missing_months string, is_resolved boolean",
            cluster_by="client_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = stream.withColumn(
            "month_date", parse_month_label(col("month_label"))
        )
        return reports.get_filled_slots(
            parsed_df.withColumns(year_and_slot_columns("month_date"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._masks.has_batch(batch_id):
            # Spark commits a batch's state only after the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        self._masks.append(reports.summarize_deliveries(batch_df), batch_id)
        client_scope = self._masks.touched_after(self._warnings.last_batch())
        deliveries = (
            self._masks.read(client_scope)
            .groupBy("sheet", "received_at", *REPORT_KEY)
            .agg(bit_or("month_mask").alias("month_mask"))
        )
        self._warnings.merge(
            build_missing_month_alerts(deliveries), batch_id, client_scope
        )

    def result(self) -> DataFrame:
        return self._warnings.read().drop("batch_id")
