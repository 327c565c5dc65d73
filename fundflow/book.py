"""A fund issuer's core tables, derived from the raw inputs."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from fundflow.operators import market, reports, splits, timeseries, valuation, versions
from fundflow.operators.holdings import build_holdings
from fundflow.operators.market import EXPENSE_SERIES, NAV
from fundflow.operators.products import build_product_lookup
from fundflow.operators.strips import pack_cells, select_latest_strips, unpack_strips
from fundflow.operators.timeseries import Fill
from fundflow.schemas import ANALYTICS_COLUMNS, HOLDINGS_COLUMNS, NAV_COLUMNS
from fundflow.sources.scratch import materialize
from fundflow.sources.tables import TableFolder


@dataclass(frozen=True)
class FundBook:
    """Lazy DataFrames for every core table. Only inputs of the tables accessed are required.

    Attributes:
        raw: The raw tables by name, as declared in ``schemas.INPUT_SCHEMAS``.
        fill: Whether gaps in prices or ratios are filled from the next or previous observation.
        zero_is_missing: Whether a reported 0 is treated as missing and imputed.
        stored: Precomputed tables by name, used instead of building them.
    """

    raw: Mapping[str, DataFrame]
    fill: Fill = Fill.NEXT
    zero_is_missing: bool = True
    stored: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in self.stored:
            if not isinstance(getattr(FundBook, name, None), cached_property):
                raise ValueError(f"A fund book has no table named {name}")
        vars(self).update(self.stored)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FundBook:
        """Create a book from the raw tables in a folder."""
        return cls(TableFolder(spark, folder))

    def with_inputs(self, **tables: DataFrame) -> FundBook:
        """Return a copy with the given raw tables overridden."""
        return replace(self, raw=ChainMap(tables, self.raw))

    def with_stored(self, **tables: DataFrame) -> FundBook:
        """Return a copy that uses the given precomputed tables, such as ``holdings``."""
        return replace(self, stored={**self.stored, **tables})

    def storing(self, *names: str) -> FundBook:
        """Return a book with the named tables materialized in order, for downstream reuse."""
        book = self
        for name in names:
            if name not in book.stored:
                book = book.with_stored(
                    **{name: materialize(getattr(book, name), name)}
                )
        return book

    @cached_property
    def products(self) -> DataFrame:
        """The one-to-one lookup between product id and ticker."""
        return build_product_lookup(self.raw["fund_products"])

    @cached_property
    def quote_spellings(self) -> DataFrame:
        """The distinct parseable date strings in the quotes."""
        return timeseries.date_spellings(self.raw["nav_quotes"], NAV)

    @cached_property
    def quotes(self) -> DataFrame:
        """All price quotes, with dates parsed."""
        return timeseries.parse_observations(
            self.raw["nav_quotes"], NAV, self.quote_spellings
        )

    @cached_property
    def settled_quotes(self) -> DataFrame:
        """``standing_quotes`` with ``is_contested`` set where a conflicting quote was dropped."""
        return timeseries.deduplicate_and_flag_conflicts(self.quotes, NAV)

    @cached_property
    def standing_quotes(self) -> DataFrame:
        """Quotes deduplicated to one per product and day."""
        return self.settled_quotes.drop("is_contested")

    @cached_property
    def calendar_bounds(self) -> DataFrame:
        """The first and last day of the range of years that have quotes."""
        quotes = self.settled_quotes if "settled_quotes" in self.stored else self.quotes
        return timeseries.get_year_bounds(quotes, NAV.date)

    @cached_property
    def linked_quotes(self) -> DataFrame:
        """Each quoted price with its adjacent observations."""
        return timeseries.with_adjacent_observations(
            self.standing_quotes, NAV, self.calendar_bounds
        )

    @cached_property
    def daily_prices(self) -> DataFrame:
        """``nav`` with the source quote of each day's price."""
        return timeseries.densify(self.linked_quotes, NAV, self.fill)

    @cached_property
    def nav(self) -> DataFrame:
        """A price for every product and calendar day."""
        return self.daily_prices.select(NAV_COLUMNS)

    @cached_property
    def adjusted_nav(self) -> DataFrame:
        """The daily split factor and price per original (pre-split) unit."""
        return splits.split_adjust_nav(self.daily_prices, self.raw["share_splits"])

    @cached_property
    def fee_records(self) -> DataFrame:
        """All expense ratio records, with dates parsed."""
        return timeseries.parse_observations(
            self.raw["expense_records"], EXPENSE_SERIES
        )

    @cached_property
    def expense_ratios(self) -> DataFrame:
        """An expense ratio for every product and month end."""
        return market.expense_ratios(self.fee_records, self.calendar_bounds, self.fill)

    @cached_property
    def month_labels(self) -> DataFrame:
        """Each parseable month header with its parsed date."""
        return reports.month_labels(self.raw["report_cells"])

    @cached_property
    def cells(self) -> DataFrame:
        """All report cells, with ticker, month and value parsed."""
        return reports.parse_cells(self.raw["report_cells"], self.month_labels)

    @cached_property
    def catalog(self) -> DataFrame:
        """Each client's reports and the latest delivery of each."""
        if "packed_cells" in self.stored:
            return reports.build_report_catalog(
                reports.get_filled_slots_from_packed(self.packed_cells)
            )
        return reports.build_report_catalog(reports.get_filled_slots(self.cells))

    @cached_property
    def packed_cells(self) -> DataFrame:
        """All deliveries in packed form."""
        return pack_cells(self.cells)

    @cached_property
    def strips(self) -> DataFrame:
        """The latest delivery of each report in packed form."""
        return select_latest_strips(self.packed_cells, self.catalog)

    @cached_property
    def report_months(self) -> DataFrame:
        """The cleaned and padded reports, before any lookup or imputation."""
        return unpack_strips(self.strips)

    @cached_property
    def holdings(self) -> DataFrame:
        """Every version of every reported holding, split-adjusted and with gaps imputed."""
        return self.holdings_from(self.strips).select(HOLDINGS_COLUMNS)

    @cached_property
    def current_holdings(self) -> DataFrame:
        """The current (open) version of each position and month."""
        return versions.current_holdings(self.holdings)

    @cached_property
    def best_reported_holdings(self) -> DataFrame:
        """The latest version of each position and month, whether open or closed."""
        return versions.best_reported_holdings(self.holdings)

    @cached_property
    def valued_holdings(self) -> DataFrame:
        """``monthly_analytics`` with the expense ratio and report date used for each row."""
        nav = self.on_reported_dates(self.nav)
        return valuation.monthly_analytics(
            self.current_holdings, nav, self.expense_ratios
        )

    @cached_property
    def monthly_analytics(self) -> DataFrame:
        """AUM, revenue, net flow and market movement per client, product and month."""
        return self.valued_holdings.select(ANALYTICS_COLUMNS)

    @cached_property
    def current_units(self) -> DataFrame:
        """``current_holdings`` without split adjustment, in the ``units`` column."""
        unadjusted = build_holdings(
            self.strips, self.products, None, self.zero_is_missing
        )
        return versions.current_holdings(unadjusted).withColumnRenamed(
            "holdings", "units"
        )

    @cached_property
    def flows(self) -> DataFrame:
        """AUM, net flow and market movement in original units, excluding split effects."""
        prices = splits.with_adjusted_nav(
            self.on_reported_dates(self.daily_prices),
            self.raw["share_splits"],
            "observed_date",
        )
        return valuation.compute_split_adjusted_flows(self.current_units, prices)

    def holdings_from(self, strips: DataFrame) -> DataFrame:
        """Build holdings from the given reports with this book's products, splits and settings."""
        return build_holdings(
            strips, self.products, self.raw["share_splits"], self.zero_is_missing
        )

    def on_reported_dates(self, daily_df: DataFrame) -> DataFrame:
        """Filter daily rows to month ends and reported dates, to reduce the input to a join.

        Stored tables may derive from different cells than this book's, so the filter is skipped
        unless ``month_labels`` is stored with them.
        """
        if self.stored and "month_labels" not in self.stored:
            return daily_df
        reported_dates = self.month_labels.select("month_date").distinct()
        return (
            daily_df.join(
                broadcast(reported_dates), expr("market_date = month_date"), "left"
            )
            .filter("month_date IS NOT NULL OR market_date = last_day(market_date)")
            .drop("month_date")
        )
