"""Incremental updates to the holdings history from new deliveries and late-arriving splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from fundflow.book import FundBook
from fundflow.execution import run_concurrently
from fundflow.functions.parsing import parse_sheet_client
from fundflow.incremental.tables import (
    AppendTable,
    MergeTable,
    Scope,
    ScopeSince,
    hash_bucket,
)
from fundflow.operators.reports import (
    REPORT_KEY,
    parse_cells,
    build_report_catalog,
    with_report_key,
)
from fundflow.operators.skew import join_lookup
from fundflow.operators.strips import merge_strips, pack_cells
from fundflow.schemas import get_schema_ddl
from fundflow.sources.scratch import materialize


class CellLog(AppendTable):
    """Append-only log of parsed, packed report cells. Late cells can change a client's history."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """client_id string, sheet string, received_at timestamp_ntz, ticker string,
            january date, filled_slots int, slot_units array<double>, slot_places array<bigint>"""
        super().__init__(spark, path, schema, cluster_by="client_id")

    def add(self, cells: DataFrame, batch_id: int) -> None:
        """Parse, pack and append a batch of raw cells."""
        packed = pack_cells(parse_cells(cells))
        self.append(
            packed.withColumn("client_id", parse_sheet_client(col("sheet"))), batch_id
        )

    def slots(self, clients: Scope | None) -> DataFrame:
        """Return ``get_filled_slots`` for the log, with each row's first and last source batch."""
        by_year = self.read(clients).groupBy("received_at", "sheet", "january")
        slots = by_year.agg(
            expr("bit_or(filled_slots) AS filled_slots"),
            expr("min(batch_id) AS first_batch"),
            expr("max(batch_id) AS last_batch"),
        )
        return materialize(slots, "slots")

    def feed(
        self, book: FundBook, clients: Scope | None, slots: DataFrame | None = None
    ) -> FundBook:
        """Return a copy of the book using the logged reports of ``clients`` (all if ``None``).

        Pass ``slots`` to reuse an existing result of ``self.slots(clients)``.
        """
        slots = self.slots(clients) if slots is None else slots
        strips = _combine_split_deliveries(self.read(clients).drop("client_id"), slots)
        return book.with_stored(
            packed_cells=strips, catalog=build_report_catalog(slots)
        )


def _combine_split_deliveries(packed: DataFrame, slots: DataFrame) -> DataFrame:
    """Apply ``merge_strips`` to multi-batch deliveries, avoiding a shuffle for the rest.

    Multi-batch deliveries are matched by the hash bucket of their sheet, which bounds the broadcast
    size. Bucket collisions are harmless, because merging a single-batch delivery is a no-op.
    """
    multi_batch_buckets = (
        slots.filter("first_batch < last_batch").select(hash_bucket("sheet")).distinct()
    )
    bucketed = packed.select("*", hash_bucket("sheet"))
    merged = merge_strips(
        bucketed.join(broadcast(multi_batch_buckets), "bucket", "left_semi")
    )
    single_batch = bucketed.join(broadcast(multi_batch_buckets), "bucket", "left_anti")
    return merged.union(single_batch.select(merged.columns))


def _get_earliest_affected_reports(
    slots: DataFrame, last_merged_batch: int
) -> DataFrame:
    """Return each client's earliest report date (``since``) that unmerged batches can affect.

    Imputation only looks backward, and a report only closes its predecessor. The earliest affected
    report is therefore the predecessor, if any, of the oldest report with new cells.
    """
    next_is_new = "lead(is_new) OVER (PARTITION BY client_id ORDER BY quarter_date)"
    return (
        with_report_key(slots)
        .groupBy(REPORT_KEY)
        .agg((F.max("last_batch") > last_merged_batch).alias("is_new"))
        .withColumn("can_change", expr(f"is_new OR {next_is_new}"))
        .filter("can_change")
        .groupBy("client_id")
        .agg(F.min("quarter_date").alias("since"))
    )


def _build_holdings_since(book: FundBook, earliest_affected: DataFrame) -> DataFrame:
    """Build holdings for each client's reports dated on or after ``since``.

    Earlier reports are used for imputation and then dropped. They are flagged by setting
    ``next_quarter_date`` to their own date, because a separate flag column would widen every row
    in the imputation sorts.
    """
    close_date = expr("if(quarter_date >= since, next_quarter_date, quarter_date)")
    catalog = join_lookup(book.catalog, earliest_affected, "client_id")
    flagged_book = book.with_stored(
        catalog=catalog.withColumn("next_quarter_date", close_date)
    )
    return book.holdings_from(flagged_book.strips).filter(
        "NOT (next_quarter_date <=> quarter_date)"
    )


class HoldingsStore:
    """Incrementally maintained holdings table that matches a full rebuild after every load.

    Clients are independent, so a load rebuilds only the affected clients, compares only the reports
    it can change, and writes only changed rows. The clients affected by a split are looked up in a
    ticker-to-client index. Report loads and split loads share one sequence of load ids.

    Args:
        book: Provides the products, initial splits and imputation settings. These must not change
            between loads.
    """

    def __init__(self, spark: SparkSession, path: str, book: FundBook):
        self._spark = spark
        self._book = book
        self._cells = CellLog(spark, f"{path}/report_cells")
        self._holders = AppendTable(
            spark,
            f"{path}/holders",
            "ticker string, client_id string",
            cluster_by="ticker",
        )
        self._late_splits = AppendTable(
            spark,
            f"{path}/late_splits",
            get_schema_ddl("share_splits"),
            cluster_by="product_id",
        )
        self.holdings = MergeTable(
            spark,
            f"{path}/holdings",
            key="client_id string, quarter_date date, month_date date, product_id bigint",
            values="""holdings double, start_date date, end_date date,
                is_holdings_backfilled boolean""",
            cluster_by="client_id",
            series=["client_id", "product_id"],
        )

    def load_reports(self, cells: DataFrame, load_id: int) -> None:
        """Merge new, late or replacement deliveries, which may be partial."""
        if not self.holdings.has_batch(load_id):
            self._cells.add(cells, load_id)
            self._merge_stored_reports()

    def register_splits(self, splits: DataFrame, load_id: int) -> None:
        """Restate the affected products from reported units, so no split is applied twice."""
        if self.holdings.has_batch(load_id):
            return
        self._merge_stored_reports()
        self._late_splits.append(splits, load_id)
        products = Scope(self._late_splits.batch(load_id), "product_id")
        product_lookup = products.restrict(self._book.products)
        holders = self._holders.read(Scope(product_lookup, "ticker"))
        clients = Scope(holders, "client_id")
        restated = self._book_of(clients).with_stored(products=product_lookup).holdings
        self.holdings.merge(
            restated, load_id, Scope(clients.values, "client_id", within=products)
        )

    def _merge_stored_reports(self) -> None:
        """Merge all pending cells from the log, including those from an interrupted load."""
        if (load_id := self._cells.last_batch()) is not None:
            run_concurrently(
                self._spark,
                lambda: self._rebuild(load_id),
                lambda: self._index(load_id),
            )

    def _rebuild(self, load_id: int) -> None:
        last_merged_batch = self.holdings.last_batch()
        if last_merged_batch is None:
            self.holdings.merge(self._book_of(None).holdings, load_id)
        elif not self.holdings.has_batch(load_id):
            clients = self._cells.touched_after(last_merged_batch)
            slots = self._cells.slots(clients)
            earliest_affected = _get_earliest_affected_reports(slots, last_merged_batch)
            scope = ScopeSince(clients, earliest_affected, "quarter_date")
            rebuilt = _build_holdings_since(self._book_of(clients, slots), scope.values)
            self.holdings.merge(rebuilt, load_id, scope)

    def _index(self, load_id: int) -> None:
        new_cells = self._cells.added_after(self._holders.last_batch())
        self._holders.append(
            new_cells.select("ticker", "client_id").distinct(), load_id
        )

    def _book_of(
        self, clients: Scope | None, slots: DataFrame | None = None
    ) -> FundBook:
        splits = self._book.raw["share_splits"]
        if self._late_splits.last_batch() is not None:
            splits = splits.unionByName(
                self._late_splits.read(), allowMissingColumns=True
            )
        return self._cells.feed(
            self._book.with_inputs(share_splits=splits), clients, slots
        )
