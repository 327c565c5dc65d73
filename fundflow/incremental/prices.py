"""Incremental updates to the price tables from new, late and corrected quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundflow.execution import run_concurrently
from fundflow.incremental.tables import AppendTable, MergeTable, Scope
from fundflow.operators import timeseries
from fundflow.operators.market import NAV, latest_prices
from fundflow.operators.timeseries import Fill


class QuoteLog(AppendTable):
    """Quotes deduplicated per batch. Late or corrected quotes can affect any day of a product."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "product_id bigint, market_date date, net_asset_value double, received_at timestamp_ntz"
        super().__init__(spark, path, schema, cluster_by="product_id")

    def add(self, quotes: DataFrame, batch_id: int) -> None:
        """Deduplicate and append a batch of parsed quotes."""
        self.append(timeseries.deduplicate_observations(quotes, NAV), batch_id)

    def standing(self, products: Scope | None) -> DataFrame:
        """Return one deduplicated quote per product and day for ``products`` (all if ``None``).

        Repartitions by product so that sorting each product's dates needs no second shuffle.
        """
        return timeseries.deduplicate_observations(
            self.read(products).repartition("product_id"), NAV
        )


class NavStore:
    """Incrementally maintained daily NAV table that matches a full rebuild after every load.

    A load recomputes the products it contains, or all products if it extends the calendar to a new
    year, and writes only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str, fill: Fill = Fill.NEXT):
        self._fill = fill
        self._quotes = QuoteLog(spark, f"{path}/quotes")
        self._years = AppendTable(
            spark,
            f"{path}/years",
            "first_day date, last_day date",
            cluster_by="first_day",
        )
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            "product_id bigint, date_text string, net_asset_value double, "
            "received_at timestamp_ntz, reason string",
            cluster_by="product_id",
        )
        self.nav = MergeTable(
            spark,
            f"{path}/nav",
            key="product_id bigint, market_date date",
            values="net_asset_value double, is_nav_backfilled boolean",
            cluster_by="product_id",
            series=["product_id"],
        )

    def load_quotes(self, raw_quotes: DataFrame, load_id: int) -> None:
        """Merge a batch of raw quotes, quarantining those with an unparseable date."""
        if self.nav.has_batch(load_id):
            return
        date_lookup = timeseries.date_spellings(raw_quotes, NAV)
        quotes = timeseries.parse_observations(raw_quotes, NAV, date_lookup)
        invalid_quotes = quotes.filter("market_date IS NULL").selectExpr(
            "*", "'unreadable_date' AS reason"
        )
        run_concurrently(
            quotes.sparkSession,
            lambda: self._quotes.add(quotes, load_id),
            lambda: self._years.append(
                timeseries.get_year_bounds(quotes, NAV.date), load_id
            ),
            lambda: self.quarantine.append(invalid_quotes, load_id),
        )
        bounds = self._bounds_after(load_id)
        last_load_id = self.nav.last_batch()
        has_same_calendar = bounds.first() == self._bounds_after(last_load_id).first()
        products = (
            self._quotes.touched_after(last_load_id) if has_same_calendar else None
        )
        linked_quotes = timeseries.with_adjacent_observations(
            self._quotes.standing(products), NAV, bounds
        )
        self.nav.merge(
            timeseries.densify(linked_quotes, NAV, self._fill), load_id, products
        )

    def _bounds_after(self, load_id: int | None) -> DataFrame:
        batch_bounds = self._years.read().filter(col("batch_id") <= lit(load_id))
        return batch_bounds.selectExpr(
            "min(first_day) AS first_day", "max(last_day) AS last_day"
        )


class LatestPriceStore:
    """Incrementally maintained table of each product's latest and previous quoted price."""

    def __init__(self, spark: SparkSession, path: str):
        self._quotes = QuoteLog(spark, f"{path}/quotes")
        self.prices = MergeTable(
            spark,
            f"{path}/latest_prices",
            key="product_id bigint",
            values="""market_date date, net_asset_value double,
                previous_date date, previous_nav double""",
            cluster_by="product_id",
        )

    def load_quotes(self, raw_quotes: DataFrame, load_id: int) -> None:
        """Merge a batch of raw quotes. A correction to null retracts that day's price."""
        if self.prices.has_batch(load_id):
            return
        self._quotes.add(timeseries.parse_observations(raw_quotes, NAV), load_id)
        products = self._quotes.touched_after(self.prices.last_batch())
        self.prices.merge(
            latest_prices(self._quotes.standing(products)), load_id, products
        )
