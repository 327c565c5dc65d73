"""Value each client's latest holdings at the latest prices from the report and quote streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fundflow.book import FundBook
from fundflow.execution import run_concurrently
from fundflow.incremental.holdings import CellLog
from fundflow.incremental.prices import LatestPriceStore
from fundflow.incremental.tables import AppendTable, MergeTable, Scope
from fundflow.operators.products import match_products
from fundflow.operators.reports import REPORT_KEY
from fundflow.operators.skew import join_lookup
from fundflow.operators.splits import with_adjusted_nav
from fundflow.operators.strips import select_latest_strips, unpack_strips
from fundflow.sources.scratch import materialize
from fundflow.streaming.runner import StreamJob, read_once


def get_latest_positions(
    packed_cells: DataFrame, catalog: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the most recent non-zero units of each product in each client's latest report.

    Each client also gets a row with a null product, so clients without positions are retained.
    """
    latest_reports = materialize(
        catalog.filter("next_quarter_date IS NULL"), "latest_reports"
    )
    positions = (
        unpack_strips(select_latest_strips(packed_cells, latest_reports))
        .filter("month_date IS NOT NULL AND units != 0")
        .groupBy(*REPORT_KEY, "ticker")
        .agg(expr("max_by(units, month_date) AS units"))
    )
    matched_df = match_products(positions, products).drop("ticker")
    return matched_df.unionByName(
        latest_reports.select(REPORT_KEY), allowMissingColumns=True
    )


def value_positions(
    positions: DataFrame, latest_prices: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute AUM per client from ``get_latest_positions`` at the latest split-adjusted NAV."""
    prices = with_adjusted_nav(latest_prices, splits, "market_date")
    return (
        join_lookup(
            positions, prices.select("product_id", "adjusted_nav"), "product_id"
        )
        .groupBy(REPORT_KEY)
        .agg(
            expr("count(product_id) AS n_products"),
            expr("count(product_id) - count(adjusted_nav) AS n_unpriced"),
            expr("sum(units * adjusted_nav) AS aum"),
        )
    )


def union_feeds(cells: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union both feeds into one stream so they share a batch order and a checkpoint."""
    return cells.withColumn("is_quote", lit(False)).unionByName(
        quotes.withColumn("is_quote", lit(True)), allowMissingColumns=True
    )


class LiveAum(StreamJob):
    """Recomputes a client's AUM when its positions change or a product it holds is repriced.

    Consumes the stream returned by ``union_feeds``. ``book`` supplies products and splits.
    """

    def __init__(self, spark: SparkSession, path: str, book: FundBook):
        super().__init__(path)
        self._book = book.storing("products")
        self._cells = CellLog(spark, f"{path}/report_cells")
        self._market = LatestPriceStore(spark, path)
        self._positions = MergeTable(
            spark,
            f"{path}/positions",
            key="client_id string, product_id bigint",
            values="quarter_date date, units double",
            cluster_by="client_id",
        )
        # Index of all past and present holders by product, so price updates avoid a full scan.
        self._holders = AppendTable(
            spark,
            f"{path}/holders",
            "product_id bigint, client_id string",
            cluster_by="product_id",
        )
        self._values = MergeTable(
            spark,
            f"{path}/live_aum",
            key="client_id string",
            values="quarter_date date, n_products bigint, n_unpriced bigint, aum double",
            cluster_by="client_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._values.has_batch(batch_id):
            return
        with read_once(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._load_reports(batch_df.filter("NOT is_quote"), batch_id),
                lambda: self._market.load_quotes(batch_df.filter("is_quote"), batch_id),
            )
        client_scope = (
            None
            if self._values.last_batch() is None
            else self._affected_clients(batch_id)
        )
        positions = self._positions.read(client_scope)
        prices = self._market.prices.read()
        aum_df = value_positions(positions, prices, self._book.raw["share_splits"])
        self._values.merge(aum_df, batch_id, client_scope)

    def result(self) -> DataFrame:
        return self._values.read().drop("batch_id")

    def _load_reports(self, cells: DataFrame, batch_id: int) -> None:
        self._cells.add(cells, batch_id)
        client_scope = self._cells.touched_after(self._positions.last_batch())
        book = self._cells.feed(self._book, client_scope)
        positions = get_latest_positions(
            book.packed_cells, book.catalog, self._book.products
        )
        self._positions.merge(positions, batch_id, client_scope)
        inserted_df = self._positions.changes(batch_id).filter("change_type = 'insert'")
        is_new_index = self._holders.last_batch() is None
        self._holders.append(
            self._positions.read() if is_new_index else inserted_df, batch_id
        )

    def _affected_clients(self, batch_id: int) -> Scope:
        holders = self._holders.read(
            Scope(self._market.prices.changes(batch_id), "product_id")
        )
        position_changes = self._positions.changes(batch_id)
        return Scope(
            holders.select("client_id").union(position_changes.select("client_id")),
            "client_id",
        )
