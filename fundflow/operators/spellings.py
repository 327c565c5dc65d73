"""Parse a date column using a lookup table of its distinct strings.

Even a large table has only a few thousand distinct date strings. Parsing those and joining them
back is several times cheaper than applying the patterns to every row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from fundflow.functions.parsing import prevent_pushdown

Parser = Callable[[Column], Column]

# Maximum length of a date string with no trailing text.
_BARE_DATE_LENGTH = 10


def build_date_lookup(
    df: DataFrame, text_col: str, parser: Parser, date_col: str
) -> DataFrame:
    """Map each distinct short, parseable string in ``text_col`` to its date in ``date_col``.

    Quote dates and month labels cover at most 213,000 days with fewer than a million distinct
    strings, so the result is safe to broadcast regardless of the size of ``df``.
    """
    return (
        df.filter(f"octet_length({text_col}) <= {_BARE_DATE_LENGTH}")
        .select(text_col)
        .distinct()
        .select(text_col, prevent_pushdown(parser(col(text_col))).alias(date_col))
        .filter(f"{date_col} IS NOT NULL")
    )


def with_parsed_date(
    df: DataFrame, date_lookup: DataFrame, parser: Parser
) -> DataFrame:
    """Add the parsed date from ``build_date_lookup``. Only long strings are parsed row by row."""
    text_col, date_col = date_lookup.columns
    is_long = expr(f"octet_length({text_col}) > {_BARE_DATE_LENGTH}")
    joined = df.join(broadcast(date_lookup), text_col, "left")
    return joined.withColumn(
        date_col, coalesce(date_col, when(is_long, parser(col(text_col))))
    )
