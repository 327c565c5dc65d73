"""Small synthetic input tables in which most rows exercise an edge case."""

import random
from datetime import date, datetime, timedelta

from tests.tables import parse_date, month_ends, make_report_cells

PRODUCTS = [
    (1, "AAA", 'Fund "A", Acc'),
    (1, "AAA", None),
    (2, "BBB", " line\nbreak\r\nand return\r "),
    (3, "STRASSE", "Straße \\ 確認"),
    (4, "DDD", ""),
    (5, "EEE", None),
    (6, "UNPRICED", "#no quotes"),
    (7, "fff", "listed in lower case"),
    (8, "TWICE", "one ticker"),
    (9, "TWICE", "two ids"),
    (9, "NINE", "one id, two tickers"),
    (10, None, "no ticker"),
    (11, "BLANK", "quotes without values"),
]
TICKERS = ["aaa", "AAA", "Bbb", "straße", "DDD", "EEE", "UNPRICED", "BLANK"]
BAD_TICKERS = [None, "", "AAA ", "fff", "TWICE", "NINE", "AAB", "other funds"]
BAD_VALUES = [
    None,
    "",
    " ",
    "  ",
    "0",
    "-0",
    "0.0",
    "n/a",
    "NaN",
    "Infinity",
    "1,200",
    "90d",
]
BAD_VALUES += ["1e999", "\t9", "9\n", "0x10", "１２", "1 2", "e5"]
EDGE_CASE_VALUES = [" 25 ", "+7.", ".5", "1E2", "-40", "250000"]
BAD_LABELS = [
    None,
    "",
    "Total",
    "2024/01/31",
    "2024-30-02",
    "2024-01-31 00:00:00",
    "1677-12-31",
]
BAD_DATES = [None, "", "closed", "2024-01-15", "01/02/24", "31/02/2024"]
BAD_DATES += ["01-04/2024", "13/01/2024/x"]
BAD_SHEETS = [
    "Draft1_2024-06-30",
    "Client3 Q1 2024",
    "Client4_2024-02-30",
    "client5_ 2024-03-31",
]


def _random_timestamp(
    start_date: date, rng: random.Random, within_days: int
) -> datetime:
    delay = timedelta(days=rng.randrange(within_days), hours=rng.choice([9, 18]))
    return datetime.combine(start_date, datetime.min.time()) + delay


def _generate_month_labels(
    report_date: str, rng: random.Random
) -> list[tuple[str | None, date]]:
    months = [month for month in month_ends(report_date, 13) if rng.random() > 0.08]
    months += rng.sample(
        [rng.choice(months), months[3].replace(day=15)], rng.randrange(3)
    )
    date_formats = [
        "{0:%Y-%m-%d}",
        "{0.year}-{0.month}-{0.day}",
        "{0:%Y-%d-%m}",
        "{0:%Y/%d/%m}",
    ]
    labels = [(rng.choice(date_formats).format(month), month) for month in months]
    labels += [(label, months[0]) for label in rng.sample(BAD_LABELS, rng.randrange(3))]
    return rng.sample(labels, len(labels))


def _generate_cell_value(
    client: int, ticker: str | None, month: date, rng: random.Random
) -> object:
    base_value = random.Random(f"{client} {ticker} {month}").randrange(50, 900)
    restated_value = base_value + rng.randrange(9)
    options = [
        base_value,
        restated_value,
        rng.choice(BAD_VALUES),
        rng.choice(EDGE_CASE_VALUES),
    ]
    return rng.choices(options, [68, 8, 20, 4])[0]


def _generate_report_cells(rng: random.Random) -> list[tuple]:
    report_dates = [str(end) for end in month_ends("2025-12-31", 28)[::3]]
    cells = []
    for client in range(1, 13):
        held_tickers = rng.sample(TICKERS, rng.randint(2, 5)) + rng.sample(
            BAD_TICKERS, 1
        )
        client_dates = rng.sample(
            [*report_dates, "2024-05-15", "2024-10-31"], rng.randint(1, 11)
        )
        for version, report_date in enumerate(
            client_dates + rng.choices(client_dates, k=2)
        ):
            sheet_name = f"{rng.choice(['Client', 'CLIENT', 'client'])}{client}_{report_date}_v{version}"
            labels, months = zip(*_generate_month_labels(report_date, rng))
            rows = [
                (
                    ticker,
                    [
                        _generate_cell_value(client, ticker, month, rng)
                        for month in months
                    ],
                )
                for ticker in held_tickers
                if rng.random() > 0.1
            ]
            cells += make_report_cells(
                sheet_name,
                rows,
                labels,
                _random_timestamp(parse_date(report_date), rng, rng.choice([1, 300])),
            )
    for sheet_name in BAD_SHEETS:
        cells += make_report_cells(
            sheet_name, {"AAA": [1] * 12}, month_ends("2024-06-30")
        )
    cells += make_report_cells(
        "Client13_2024-6-30", {None: [1] * 12}, month_ends("2024-06-30")
    )
    cells += make_report_cells("Client14_2024-06-30", {"AAA": [5] * 12})
    cells += make_report_cells("_2024-06-30_client", {"AAA": range(1, 13)})
    cells += make_report_cells("İclient😀_2024-06-30", {"AAA": range(12, 0, -1)})
    cells += make_report_cells(
        "Client15_2204-06-30", {"AAA": [1, 2]}, ["2261-12-31", "1678-01-31"]
    )
    cells += make_report_cells(
        "Client16_2024-02-28", {"AAA": [1, 2]}, ["2024-02-28", "2023-02-28"]
    )
    return cells + rng.sample(cells, 200)


def _generate_nav_quotes(rng: random.Random) -> list[tuple]:
    date_formats = [
        "{0:%m/%d/%Y}",
        "{0.month}-{0.day}-{0.year}",
        "{0:%d/%m/%Y}",
        "{0:%m/%d/%Y}/est",
    ]
    quotes = [
        (11, "01/31/2024", None, datetime(2024, 2, 1)),
        (12, "?", 1.0, datetime(2025, 9, 1)),
    ]
    for product_id in (1, 2, 3, 4, 5, 99):
        days = [
            parse_date("2023-02-01") + timedelta(rng.randrange(1000))
            for _ in range(120)
        ]
        for quote_date in (
            days + days[:30] + rng.sample(month_ends("2025-09-30", 30), 10)
        ):
            formatted_date = rng.choice(date_formats).format(quote_date)
            price = round(rng.uniform(20, 30), 2)
            bad_price = rng.choice([None, float("nan"), 0.0, -3.0, price * 100])
            value = bad_price if rng.random() < 0.1 else price
            raw_date = rng.choice(BAD_DATES) if rng.random() < 0.05 else formatted_date
            quotes.append(
                (
                    product_id,
                    raw_date,
                    value,
                    _random_timestamp(quote_date, rng, rng.choice([1, 1, 200])),
                )
            )
    return quotes + rng.sample(quotes, 40)


def _generate_expense_records(rng: random.Random) -> list[tuple]:
    dates = [str(end) for end in month_ends("2025-06-30", 34)[::3]]
    dates += ["2024-3-31", "2024-03-15", "2024-03-31 ", "tbc", None]
    ratios = [0.001, 0.0025, 0.004, 0.0075, 0.0, 0.38, None, float("nan")]
    records = [
        (
            product_id,
            rng.choice(ratios),
            rng.choice(dates),
            _random_timestamp(parse_date("2025-06-29"), rng, 4),
        )
        for product_id in (1, 2, 3, 6, 99)
        for _ in range(14)
    ]
    return [*records, *records[:5], (4, 0.002, "2024-01-15", datetime(2024, 1, 16))]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    splits = [
        (1, parse_date("2024-03-31"), 3.0),
        (1, parse_date("2025-02-12"), 0.1),
        (2, parse_date("2025-06-01"), 1.5),
    ]
    fee_changes = [
        (1, parse_date("2024-06-30"), 28, 38),
        (1, parse_date("2024-08-01"), 38, 30),
    ]
    fee_changes.append((7, parse_date("2023-01-09"), 1, 2))
    return {
        "fund_products": PRODUCTS + PRODUCTS[:3],
        "report_cells": _generate_report_cells(rng),
        "nav_quotes": _generate_nav_quotes(rng),
        "expense_records": _generate_expense_records(rng),
        "share_splits": splits + splits[1:],
        "fee_changes": fee_changes + fee_changes[:1],
    }
