"""Tests that incrementally updated tables match a full rebuild after every load."""

from datetime import datetime
from unittest.mock import patch

import pytest

from fundflow import FundBook
from fundflow.incremental.holdings import CellLog, HoldingsStore
from fundflow.incremental.prices import LatestPriceStore, QuoteLog
from fundflow.operators.market import latest_prices
from tests import worked_example
from tests.compare import get_physical_plan
from tests.tables import (
    parse_date,
    make_dataframe,
    make_report_cells,
    collect_sorted_rows,
    write_tables,
)


def index_by_key(table, key_length):
    rows = (tuple(row.values()) for row in table.to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def with_last_changed_version(snapshots):
    """Return the final snapshot's rows, each with the version in which it last changed appended."""
    changes = list(enumerate(zip([{}, *snapshots], snapshots)))
    return {
        key: (
            *values,
            max(
                version
                for version, (old, new) in changes
                if old.get(key) != new.get(key)
            ),
        )
        for key, values in snapshots[-1].items()
    }


def count_scanned_rows(collected_df):
    """Return the number of rows read by the file scans of an already collected DataFrame."""

    def sum_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def test_stored_quotes_are_deduplicated_and_sorted_in_one_shuffle(
    spark, awkward_dir, tmp_path
):
    log = QuoteLog(spark, str(tmp_path))
    log.add(FundBook.read(spark, awkward_dir).quotes, 0)
    assert get_physical_plan(latest_prices(log.standing(None))).count("Exchange") == 1


def test_load_writes_only_affected_clients_and_applies_late_arriving_splits(
    spark, tmp_path
):
    book = FundBook.read(
        spark, write_tables(tmp_path, **worked_example.build_raw_tables())
    )
    store = HoldingsStore(spark, f"{tmp_path}/store", book)
    store.load_reports(book.raw["report_cells"], 0)
    store.register_splits(
        make_dataframe(spark, [(1, parse_date("2020-01-01"), 2.0)], "share_splits"), 1
    )
    cells = make_dataframe(
        spark,
        make_report_cells("Client3_2024-03-31", {"AAA": [7] * 12}),
        "report_cells",
    )
    store.load_reports(cells, 2)
    changes = (
        store.holdings.changes(2)
        .groupBy("client_id", "change_type", "holdings")
        .count()
    )
    assert collect_sorted_rows(changes) == [("client3", "insert", 14, 12)]


def test_only_deliveries_spanning_batches_are_merged(spark, tmp_path):
    log = CellLog(spark, str(tmp_path))
    single_batch_cells = make_report_cells("Client1_2023-12-31", {"AAA": [1] * 12})
    multi_batch_cells = make_report_cells("Client2_2023-12-31", {None: range(12)})
    log.add(
        make_dataframe(
            spark, single_batch_cells + multi_batch_cells[:7], "report_cells"
        ),
        0,
    )
    packed_cells = log.feed(FundBook({}), None).packed_cells
    assert len(packed_cells.collect()) == 2
    assert "max_by" not in get_physical_plan(packed_cells).partition("Initial Plan")[0]

    log.add(make_dataframe(spark, multi_batch_cells[5:], "report_cells"), 1)
    packed_cells = log.feed(FundBook({}), None).packed_cells
    assert collect_sorted_rows(packed_cells, "ticker", "slot_units") == [
        (None, [*range(12)]),
        ("AAA", [1] * 12),
    ]


def test_share_split_reads_only_clients_holding_the_product(spark, tmp_path):
    book = FundBook.read(
        spark, write_tables(tmp_path, **worked_example.build_raw_tables())
    )
    store = HoldingsStore(spark, f"{tmp_path}/store", book)
    store.load_reports(book.raw["report_cells"], 0)
    with patch.object(store.holdings, "merge", wraps=store.holdings.merge) as merge_spy:
        store.register_splits(
            make_dataframe(spark, [(2, parse_date("2020-01-01"), 2.0)], "share_splits"),
            1,
        )
    assert collect_sorted_rows(merge_spy.call_args.args[2].values) == [("client2",)]
    assert collect_sorted_rows(
        store.holdings.changes(1).groupBy("change_type").count()
    ) == [("update", 12)]


def test_next_load_recovers_from_partially_failed_load(spark, tmp_path):
    store = LatestPriceStore(spark, str(tmp_path))

    def load_quote(product_id):
        quotes = make_dataframe(
            spark, [(product_id, "1/2/2024", 1.0, datetime(2024, 1, 2))], "nav_quotes"
        )
        store.load_quotes(quotes, load_id=product_id)

    load_quote(0)
    with patch.object(store.prices, "merge", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_quote(1)
    load_quote(2)
    assert collect_sorted_rows(store.prices.read(), "product_id", "batch_id") == [
        (0, 0),
        (1, 2),
        (2, 2),
    ]
