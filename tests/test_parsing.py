"""Test parsing of manually entered dates, numbers and sheet names, using synthetic edge cases."""

import itertools
import math
import re
from datetime import date

from pyspark.sql.functions import col, lit, to_date

from fundflow.functions import parsing, reporting
from fundflow.functions.calendars import month_ends_between
from fundflow.operators.spellings import build_date_lookup, with_parsed_date
from tests.tables import parse_date, make_dataframe, month_ends, collect_sorted_rows

QUOTE_DATES = {
    "13/01/2024": date(2024, 1, 13),
    "01/13/2024": date(2024, 1, 13),
    "31-12-2023": date(2023, 12, 31),
    "05/03/2024": date(2024, 5, 3),
    "12/01/2024": date(2024, 12, 1),
    "1/2/2024": date(2024, 1, 2),
    "1/2/2024/": date(2024, 1, 2),
    "01/02/2024/est\n-x": date(2024, 1, 2),
    "01-02-2024-est": date(2024, 1, 2),
    "29/02/2024": date(2024, 2, 29),
    "01/01/1678": date(1678, 1, 1),
    "31/12/2261": date(2261, 12, 31),
    **dict.fromkeys(
        ["2024-01-15", "31/02/2024", "29/02/2023", "01/02/24", "01/2024", "junk", ""]
    ),
    **dict.fromkeys(["13/01/2024/x", "01-02-2024-a/b", "01-04/2024"]),
    **dict.fromkeys([" 01/02/2024", "01/02/2024\n"]),
    **dict.fromkeys(
        ["12/31/1677", "01/01/2262", "00/01/2024", "001/02/2024", "０1/02/2024", None]
    ),
}
MONTH_LABELS = {
    **dict.fromkeys(
        ["2024-01-31", "2024-1-31", "2024-31-01", "2024/31/1"], date(2024, 1, 31)
    ),
    "2024-12-10": date(2024, 12, 10),
    **dict.fromkeys(
        ["2024/01/31", "2024-30-02", "31-01-2024", "2024-01-31 00:00:00", "total"]
    ),
    **dict.fromkeys(
        ["2024-31/01", "2024-01-31-", "2024-13-13", "2262-01-31", "2024-01", None]
    ),
}


def parse_all(spark, parser, texts):
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_sorted_rows(df.select("text", parser(col("text")).alias("parsed")))
    )


def test_parse_quote_date(spark):
    assert parse_all(spark, parsing.parse_quote_date, QUOTE_DATES) == QUOTE_DATES


def test_parse_month_label(spark):
    assert parse_all(spark, parsing.parse_month_label, MONTH_LABELS) == MONTH_LABELS


def test_date_lookup_matches_per_row_parsing(spark):
    df = make_dataframe(spark, [(text,) for text in QUOTE_DATES] * 2, "text string")
    date_lookup = build_date_lookup(df, "text", parsing.parse_quote_date, "date")
    parsed_rows = collect_sorted_rows(
        with_parsed_date(df, date_lookup, parsing.parse_quote_date)
    )
    assert len(parsed_rows) == 2 * len(QUOTE_DATES)
    assert dict(parsed_rows) == QUOTE_DATES


def test_parse_number_matches_grammar_for_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("7.e-+ d\t", repeat=n)
    ]
    texts += ["NaN", "Infinity", "-inf", "0x1p3", "1,200", "１２"]
    texts += ["1e999", "-1e999", "1e-999", "1E+3"]

    def reference_parse(text):
        return (
            float(text)
            if grammar.fullmatch(text) and math.isfinite(float(text))
            else None
        )

    assert parse_all(spark, parsing.parse_number, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_parse_product_id(spark):
    expected = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["9" * 19, "1.0", "-1", " 1", ""]),
    }
    assert parse_all(spark, parsing.parse_product_id, expected) == expected


def test_sheet_report_date(spark):
    expected = {
        **dict.fromkeys(
            ["Client1_2024-06-30", "CLIENT1_2024-6-30_v2"], parse_date("2024-06-30")
        ),
        **dict.fromkeys(
            ["Big client_2024-06-30", "A_2024-06-30_client"], parse_date("2024-06-30")
        ),
        **dict.fromkeys(
            ["Draft1_2024-06-30", "Client1", "Client1_2024-06-31", "Client1_Q2-2024"]
        ),
        **dict.fromkeys(
            ["Client1__2024-06-30", "Client1_2024-06-30 ", "Client1_0000-01-01"]
        ),
    }
    assert parse_all(spark, parsing.sheet_report_date, expected) == expected


def test_report_covers_trailing_twelve_month_ends(spark):
    report_dates = ["2024-02-29", "2024-02-28", "2024-03-01"]
    months_by_report_date = parse_all(
        spark, lambda text: reporting.expected_months(to_date(text)), report_dates
    )
    assert months_by_report_date == {
        "2024-02-29": month_ends("2024-02-29"),
        "2024-02-28": month_ends("2024-01-31"),
        "2024-03-01": month_ends("2024-02-29"),
    }


def test_month_ends_between_arbitrary_dates(spark):
    def month_ends_since_mid_january(text):
        return month_ends_between(lit(parse_date("2024-01-15")), to_date(text))

    assert parse_all(
        spark, month_ends_since_mid_january, ["2024-01-14", "2024-01-30", "2024-04-30"]
    ) == {
        "2024-01-14": None,
        "2024-01-30": [],
        "2024-04-30": month_ends("2024-04-30", 4),
    }
