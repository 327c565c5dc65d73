"""Test that streaming matches batch results regardless of order, batch boundaries and restarts."""

import hashlib
import random
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from fundflow import FundBook, cli
from fundflow.schemas import INPUT_SCHEMAS
from fundflow.sources import files
from fundflow.streaming.feeds import WATCHED_TABLES, Inbox
from fundflow.streaming.live_aum import LiveAum, union_feeds
from fundflow.streaming.quotes import LatestNav
from fundflow.streaming.reports import HoldingsUpsert
from fundflow.streaming.runner import watch_folder
from tests.awkward import generate_edge_case_tables
from tests.compare import with_row_counter
from tests.spreadsheets import build_workbook
from tests.tables import (
    RECEIVED_AT,
    parse_date,
    make_dataframe,
    make_report_cells,
    collect_sorted_rows,
    write_file,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=11)
LATER_TIMESTAMP = datetime(2025, 6, 1)


@pytest.fixture
def tables_dir(tmp_path):
    return write_tables(tmp_path / "tables", **TABLES)


@pytest.fixture
def shuffled(spark, tmp_path):
    """Return a factory that streams a table's rows in random order as three micro-batches.

    This splits the rows of a single delivery across batches.
    """

    def make_stream(table):
        rows = random.Random(3).sample(TABLES[table], len(TABLES[table]))
        for batch_id in range(3):
            write_file(
                tmp_path / table / f"{batch_id}.parquet", table, rows[batch_id::3]
            )
        return watch_folder(
            spark, str(tmp_path / table), INPUT_SCHEMAS[table], files_per_batch=1
        )

    return make_stream


def run_with_failure_and_restart(job_factory, stream, table):
    """Inject a failure just before the table's second batch commits, then resume with a new job."""
    original_make_folder = files.make_folder

    def failing_commit(spark, path):
        if path.endswith(f"/{table}/_committed/batch-1"):
            raise OSError("stopped for the test")
        original_make_folder(spark, path)

    with patch.object(files, "make_folder", failing_commit):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job_factory().catch_up(stream)
    job = job_factory()
    job.catch_up(stream)
    return job


def test_holdings_upsert_scans_batch_once(spark, tmp_path, tables_dir):
    book = FundBook.read(spark, tables_dir)
    job = HoldingsUpsert(spark, f"{tmp_path}/job", book)
    cells_df, rows_read = with_row_counter(book.raw["report_cells"])
    job.apply(cells_df, 0)
    assert rows_read.value == len(TABLES["report_cells"])
    assert not cells_df.is_cached


def test_live_aum_scans_batch_and_products_once(spark, tmp_path):
    cells = make_report_cells("Client1_2024-03-31", {"AAA": [2] * 12, None: [1] * 12})
    cells += make_report_cells("Client2_2024-03-31", {"AAA": [None] * 12})
    quotes = [(1, "04/02/2024", 10.0, RECEIVED_AT), (1, None, None, RECEIVED_AT)]
    combined_df = union_feeds(
        make_dataframe(spark, cells * 2, "report_cells"),
        make_dataframe(spark, quotes, "nav_quotes"),
    )
    products_df, product_rows_read = with_row_counter(
        make_dataframe(spark, [(1, "AAA", "A")], "fund_products")
    )
    book = FundBook(
        {
            "fund_products": products_df,
            "share_splits": make_dataframe(spark, [], "share_splits"),
        }
    )
    job = LiveAum(spark, str(tmp_path), book)
    for batch_id in range(2):
        batch_df, rows_read = with_row_counter(combined_df)
        job.apply(batch_df, batch_id)
        assert rows_read.value == 2 * len(cells) + len(quotes)
    assert product_rows_read.value == 1
    aum_rows = collect_sorted_rows(job.result(), "client_id", "n_products", "aum")
    assert aum_rows == [("client1", 1, 20.0), ("client2", 0, None)]


def test_null_corrections_retract_quotes_then_remove_product(spark, tmp_path):
    job = LatestNav(spark, str(tmp_path))

    def apply_batch(batch_id, received_at, **prices):
        quotes = [
            (1, f"01/{day_key[1:]}/2024", price, received_at)
            for day_key, price in prices.items()
        ]
        job.apply(make_dataframe(spark, quotes, "nav_quotes"), batch_id)
        return collect_sorted_rows(job.result(), "market_date", "previous_nav")

    assert apply_batch(0, RECEIVED_AT, d1=1.0, d2=2.0, d3=3.0) == [
        (parse_date("2024-01-03"), 2.0)
    ]
    assert apply_batch(1, LATER_TIMESTAMP, d3=None) == [(parse_date("2024-01-02"), 1.0)]
    assert apply_batch(2, LATER_TIMESTAMP, d1=None, d2=None) == []


def test_watch_ingests_only_new_workbooks(spark, tmp_path):
    (tmp_path / "workbooks").mkdir()
    (tmp_path / "workbooks" / "empty.xlsx").touch()
    for file_name in ("a.xlsx", "copy of a.xlsx", "_hidden.xlsx"):
        (tmp_path / "workbooks" / file_name).write_bytes(
            build_workbook({"S": [["h"], [1]]})
        )
        command = [
            "watch",
            "ledger",
            "--inbox",
            str(tmp_path),
            "--state-dir",
            str(tmp_path),
        ]
        assert cli.main(command) == 0
    job, _ = Inbox(spark, str(tmp_path), 1).connect(
        "ledger", f"{tmp_path}/ledger", FundBook({})
    )
    assert collect_sorted_rows(job.result().drop("content_sha256")) == [
        ("a.xlsx", 3, True, 1),
        ("empty.xlsx", 1, False, 0),
    ]
    assert job.cells.read().count() == 1


@pytest.mark.parametrize("table", WATCHED_TABLES)
def test_watch_succeeds_with_empty_inbox(spark, tmp_path, tables_dir, table):
    for feed in ("report_cells", "nav_quotes", "workbooks"):
        (tmp_path / feed).mkdir()
    dir_args = [
        "--inbox",
        str(tmp_path),
        "--input",
        tables_dir,
        "--state-dir",
        str(tmp_path),
    ]
    assert cli.main(["watch", table, *dir_args]) == 0
