"""One-to-one lookup between ticker and product id, built from the manually maintained product list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, upper

from fundflow.operators.skew import join_lookup


def build_product_lookup(product_list: DataFrame) -> DataFrame:
    """Return the (product id, ticker) pairs that map one-to-one.

    An ambiguous ticker would fan out the join to holdings, so all of its pairs are dropped.
    The list is grouped by id and by ticker in one pass; a pair must be the only one in both groups.
    """
    return (
        product_list.filter("ticker IS NOT NULL")
        .groupingSets([["product_id"], ["ticker"]], "product_id", "ticker")
        .agg(
            expr("min(struct(product_id, ticker)) AS pair"),
            expr("max(struct(product_id, ticker)) AS last_pair"),
            expr("max(product_name) AS product_name"),
        )
        .filter("pair = last_pair")
        .groupBy("pair")
        .agg(expr("max(product_name) AS product_name"), expr("count(*) AS n_groups"))
        .filter("n_groups = 2")
        .select("pair.*", "product_name")
    )


def with_known_ticker_flag(cells: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``is_known_ticker``: whether the upper-cased ticker is in the product lookup."""
    lookup = products.selectExpr("ticker AS upper_ticker", "product_id")
    joined = join_lookup(
        cells.withColumn("upper_ticker", upper("ticker")), lookup, "upper_ticker"
    )
    return joined.selectExpr(
        *cells.columns, "product_id IS NOT NULL AS is_known_ticker"
    )


def match_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join the product lookup on ticker, dropping rows with an unknown ticker."""
    return join_lookup(df, products.drop("product_name"), "ticker", "inner")
