"""Test dataset with two clients, two products and hand-calculated expected analytics."""

from tests.tables import RECEIVED_AT, parse_date, month_ends, make_report_cells

PRODUCTS = [(1, "AAA", "Fund A"), (2, "BBB", "Fund B")]
SPLITS = [(2, parse_date("2024-03-31"), 3.0)]
QUOTES = [
    (1, "11/30/2023", 25.0),
    (1, "01/02/2024", 30.0),
    (1, "28/03/2024", 32.0),
    (2, "02-29-2024", 60.0),
    (2, "04/01/2024", 20.0),
]
FEES = [
    (1, 0.00252, "2023-11-30"),
    (1, 0.00504, "2023-12-31"),
    (2, 0.00252, "2024-12-31"),
    (2, 0.9, "2024-01-15"),
]
# Maps sheet name to (month labels, ticker, values). The first report has no column for April.
REPORTS = {
    "Client1_2023-12-31": (
        [month for month in month_ends("2023-12-31") if month.month != 4],
        "aaa",
        [80, 85, " ", 90, 0, 100, 100, 100, 100, 100, 104],
    ),
    "Client1_2024-03-31": (
        month_ends("2024-03-31"),
        "AAA",
        [95, 0, 0, 100, 100, 100, 100, 100, 105, 110, None, 120],
    ),
    "Client2_2024-03-31": (month_ends("2024-03-31"), "BBB", [10] * 12),
}

# Fields: client/product ID, end month, number of consecutive months with these values,
# backfill flags (H = holdings, N = NAV, E = expense ratio), holdings, NAV, daily revenue,
# share change, net flow and market movement.
_HAND_CALCULATED_ROWS = [
    (1, "2023-01", 1, "NE", 80, 25, 0.02, None, None, None),
    (1, "2023-02", 1, "NE", 85, 25, 0.02125, 5, 125, 0),
    (1, "2023-03", 1, "HNE", 85, 25, 0.02125, 0, 0, 0),
    (1, "2023-04", 1, "NE", 95, 25, 0.02375, 10, 250, 0),
    (1, "2023-05", 1, "HNE", 90, 25, 0.0225, -5, -125, 0),
    (1, "2023-06", 1, "HNE", 0, 25, 0, -90, -2250, 0),
    (1, "2023-07", 1, "NE", 100, 25, 0.025, 100, 2500, 0),
    (1, "2023-10", 3, "NE", 100, 25, 0.025, 0, 0, 0),
    (1, "2023-11", 1, "", 100, 25, 0.025, 0, 0, 0),
    (1, "2023-12", 1, "N", 105, 30, 0.063, 5, 150, 500),
    (1, "2024-01", 1, "NE", 110, 32, 0.0704, 5, 160, 210),
    (1, "2024-02", 1, "HNE", 110, 32, 0.0704, 0, 0, 0),
    (1, "2024-03", 1, "NE", 120, 32, 0.0768, 10, 320, 0),
    (2, "2023-04", 1, "NE", 10, 60, 0.006, None, None, None),
    (2, "2024-01", 9, "NE", 10, 60, 0.006, 0, 0, 0),
    (2, "2024-02", 1, "E", 10, 60, 0.006, 0, 0, 0),
    (2, "2024-03", 1, "NE", 30, 20, 0.006, 20, 400, -400),
]
EXPECTED_ANALYTICS = [
    (
        f"client{n}",
        n,
        month,
        "H" in backfill_flags,
        holdings,
        "N" in backfill_flags,
        nav,
        holdings * nav,
        "E" in backfill_flags,
    )
    + tuple(metrics)
    for n, end_month, n_months, backfill_flags, holdings, nav, *metrics in _HAND_CALCULATED_ROWS
    for month in month_ends(f"{end_month}-01", n_months)
]
ANALYTICS_SCHEMA = """client_id string, product_id bigint, month_date date,
    is_holdings_backfilled boolean, holdings double, is_nav_backfilled boolean,
    net_asset_value double, assets_under_management double, is_expense_ratios_backfilled boolean,
    daily_revenue double, share_change double, net_flow double, market_movement double"""


def build_raw_tables() -> dict[str, list[tuple]]:
    return {
        "fund_products": PRODUCTS,
        "share_splits": SPLITS,
        "nav_quotes": [(*quote, RECEIVED_AT) for quote in QUOTES],
        "expense_records": [(*fee, RECEIVED_AT) for fee in FEES],
        "report_cells": [
            cell
            for sheet_name, (month_labels, ticker, values) in REPORTS.items()
            for cell in make_report_cells(sheet_name, {ticker: values}, month_labels)
        ],
    }


def sheets() -> dict[str, list]:
    return {
        "Products": [("Product ID", "Ticker", "Product Name"), *PRODUCTS],
        "NAV Data": [("Product ID", "Date", "NAV"), *QUOTES],
        "Expense Ratios": [
            ("Product ID", "Expense Ratio", "last_modified_date"),
            *FEES,
        ],
        **{
            sheet_name: [("Ticker", *month_labels), (ticker, *values)]
            for sheet_name, (month_labels, ticker, values) in REPORTS.items()
        },
    }
