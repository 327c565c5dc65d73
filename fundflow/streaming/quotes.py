"""Streaming jobs that consume price quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from fundflow.incremental.prices import LatestPriceStore
from fundflow.incremental.tables import AppendTable, MergeTable
from fundflow.quality.market import feed_health
from fundflow.schemas import get_schema_ddl
from fundflow.streaming.runner import StreamJob


class LatestNav(StreamJob):
    """Maintains the latest price per product, handling late-arriving rows and corrections."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._store = LatestPriceStore(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.load_quotes(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._store.prices.read().drop("batch_id")


class NavFeedHealth(StreamJob):
    """Maintains daily counts of unparseable, empty, late and future-dated quotes.

    Duplicates of a quote share its received date, so each batch recomputes only the affected dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._quotes = AppendTable(
            spark,
            f"{path}/received_quotes",
            f"{get_schema_ddl('nav_quotes')}, received_date date",
            cluster_by="received_date",
        )
        self._days = MergeTable(
            spark,
            f"{path}/feed_health",
            key="received_date date",
            values="""n_quotes bigint, n_products bigint, n_bad_dates bigint, n_empty_values bigint,
                n_late bigint, n_future bigint""",
            cluster_by="received_date",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quotes.append(
            batch_df.withColumn("received_date", to_date("received_at")), batch_id
        )
        date_scope = self._quotes.touched_after(self._days.last_batch())
        self._days.merge(
            feed_health(self._quotes.read(date_scope)), batch_id, date_scope
        )

    def result(self) -> DataFrame:
        return self._days.read().drop("batch_id")
