"""Tests for reports on small tables, with expected results calculated by hand rather than in SQL."""

from datetime import datetime

import pytest

from fundflow.plans import history, products, quality, revenue
from tests import worked_example
from tests.tables import (
    RECEIVED_AT,
    parse_date,
    month_ends,
    make_report_cells,
    collect_sorted_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = month_ends("2024-06-30", 6)
PRODUCTS = [(1, "AAA", "Fund A"), (2, "BBB", "Fund B")]


def test_each_resubmission_is_compared_with_previous_delivery(spark, tmp_path):
    deliveries = [
        {"AAA": [100]},
        {"AAA": [200], "BBB": [7]},
        {"AAA": [200]},
        {"AAA": ["2e2"]},
    ]
    cells = [
        cell
        for day, ticker_rows in enumerate(deliveries, start=1)
        for cell in make_report_cells(
            "Client1_2024-03-31", ticker_rows, [MARCH], datetime(2024, 4, day)
        )
    ]
    changes = quality.resubmission_changes(
        spark, write_tables(tmp_path, report_cells=cells)
    )
    assert collect_sorted_rows(
        changes, "delivery_no", "ticker", "change_type", "old_units", "new_units"
    ) == [
        (2, "AAA", "changed", 100, 200),
        (2, "BBB", "added", None, 7),
        (3, "BBB", "removed", 7, None),
    ]


def test_off_quarter_and_future_dated_reports_do_not_affect_deadlines(spark, tmp_path):
    sheets = [
        "Client1_2024-12-31",
        "Client2_2025-01-10",
        "Client3_2023-03-31",
        "Client3_2032-03-31",
        "Client4_2024-09-30",
        "Client5_2032-03-31",
    ]
    cells = [
        cell for sheet in sheets for cell in make_report_cells(sheet, {"AAA": [1] * 12})
    ]
    overdue = quality.overdue_reports(spark, write_tables(tmp_path, report_cells=cells))
    assert collect_sorted_rows(
        overdue, "client_id", "last_quarter_date", "n_quarters_behind"
    ) == [
        ("client3", parse_date("2023-03-31"), 7),
        ("client4", parse_date("2024-09-30"), 1),
        ("client5", None, None),
    ]


def test_fee_records_of_any_date_are_reconciled_with_register(spark, tmp_path):
    records = [
        (1, 0.0030, "2024-02-15", RECEIVED_AT),
        (1, 0.0099, "2024-02-20", datetime(2024, 3, 1)),
        (1, 0.0020, "2024-02-20", RECEIVED_AT),
        (1, 0.0020, "2019-12-31", RECEIVED_AT),
        (1, 0.0099, "soon", RECEIVED_AT),
    ]
    register = [(1, parse_date("2024-02-10"), 30, 20)]
    data_dir = write_tables(tmp_path, expense_records=records, fee_changes=register)
    assert collect_sorted_rows(quality.fee_register_mismatches(spark, data_dir)) == [
        (1, parse_date("2019-12-31"), 20, 30),
        (1, parse_date("2024-02-15"), 30, 20),
    ]


def test_revenue_accounts_for_mid_month_share_split(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fund_products=PRODUCTS,
        share_splits=[(1, parse_date("2024-03-18"), 2.0)],
        nav_quotes=[
            (1, "03/15/2024", 100.0, RECEIVED_AT),
            (1, "03/18/2024", 60.0, RECEIVED_AT),
        ],
        expense_records=[(1, 0.0252, "2024-03-31", RECEIVED_AT)],
        report_cells=make_report_cells("Client1_2024-03-31", {"AAA": [10] * 12}),
    )
    # The fee accrues at 1 bp per weekday. March has 11 days of 10 units at 100 and 10 days of 20 units at 60.
    monthly_revenue = collect_sorted_rows(
        revenue.client_monthly_revenue(spark, data_dir), "month_date", "revenue"
    )
    assert dict(monthly_revenue) == pytest.approx(
        {JANUARY: 2.3, FEBRUARY: 2.1, MARCH: 1.1 + 1.2}
    )


@pytest.fixture
def two_reports(tmp_path):
    """Write March and June reports. The June report restates March for AAA, shows it sold off, and omits BBB."""
    return write_tables(
        tmp_path,
        fund_products=PRODUCTS,
        nav_quotes=[
            (1, "01/31/2024", 10.0, RECEIVED_AT),
            (1, "02/29/2024", 12.0, RECEIVED_AT),
            (2, "01/31/2023", 5.0, RECEIVED_AT),
        ],
        report_cells=[
            *make_report_cells(
                "Client1_2024-03-31", {"AAA": [None] * 9 + [1, 2, 3], "BBB": [4] * 12}
            ),
            *make_report_cells(
                "Client1_2024-06-30", {"AAA": [None] * 6 + [1, 2, 5, 5, -1, 6]}
            ),
        ],
    )


def test_vintages_distinguish_restatements_from_new_months(spark, two_reports):
    vintages = history.aum_vintages(spark, two_reports)
    assert collect_sorted_rows(
        vintages.filter("month_date IN ('2024-03-31', '2024-04-30')")
    ) == [
        (MARCH, MARCH, 2, 3 * 12 + 20, 0),
        (JUNE, MARCH, 2, 5 * 12 + 20, 2 * 12),
        (JUNE, APRIL, 1, 5 * 12, 0),
    ]


def test_holding_periods_are_classified_as_closed_unreported_or_ongoing(
    spark, two_reports
):
    assert collect_sorted_rows(
        products.position_spells(spark, two_reports).drop("client_id")
    ) == [
        (1, JANUARY, APRIL, 4, 5, 0, "closed"),
        (1, JUNE, JUNE, 1, 6, 0, "ongoing"),
        (2, parse_date("2023-04-30"), MARCH, 12, 4, 0, "unreported"),
    ]


def test_curation_applies_and_logs_every_rule(spark, tmp_path):
    spike = (1, "03/31/2024", 1000.0, RECEIVED_AT)
    data_dir = write_tables(
        tmp_path,
        fund_products=[(1, "aaa", "Fund A")],
        nav_quotes=[
            (1, "01/31/2024", 10.0, RECEIVED_AT),
            (1, "02/29/2024", 0.0, RECEIVED_AT),
            (1, "04/03/2024", 11.0, datetime(2024, 3, 5)),
            *[spike] * 2,
            (1, "06/30/2024", 12.0, RECEIVED_AT),
        ],
        expense_records=[
            (1, 0.252, "2024-03-31", RECEIVED_AT),
            (1, 0.0252, "2024-06-30", RECEIVED_AT),
        ],
        report_cells=make_report_cells(
            "Client1_2024-03-31", {" Aaa": [5] * 10 + [5000, 6]}
        ),
    )
    curated = quality.curated_analytics(spark, data_dir, f"{data_dir}/out")
    columns = [
        "month_date",
        "holdings",
        "net_asset_value",
        "daily_revenue",
        "uncurated_aum",
    ]
    assert collect_sorted_rows(
        curated.filter("month_date > '2024-01-01'"), *columns
    ) == [
        (JANUARY, 5, 10, pytest.approx(0.0050), None),
        (FEBRUARY, 5, 11, pytest.approx(0.0055), None),
        (MARCH, 6, 12, pytest.approx(0.0072), None),
    ]
    corrections = spark.read.parquet(f"{data_dir}/out/corrections")
    assert collect_sorted_rows(corrections, "rule", "old_value", "new_value") == [
        ("implausible_ratio", "0.252", None),
        ("non_positive_price", "0.0", None),
        ("outlier", "5000.0", "0.0"),
        *[("price_spike", "1000.0", None)] * 2,
        ("swapped_date", "2024-04-03", "2024-03-04"),
        *[("ticker", " AAA", "aaa")] * 12,
    ]


def test_curation_leaves_valid_inputs_unchanged(spark, tmp_path):
    tables = worked_example.build_raw_tables()
    tables["expense_records"].pop()
    tables["nav_quotes"] = [
        (*quote, datetime(2024, 1, 2)) for quote in worked_example.QUOTES
    ]
    curated = quality.curated_analytics(spark, write_tables(tmp_path, **tables))
    actual = collect_sorted_rows(
        curated, "client_id", "month_date", "assets_under_management", "uncurated_aum"
    )
    assert actual == [
        (row[0], row[2], row[7], row[7]) for row in worked_example.EXPECTED_ANALYTICS
    ]
