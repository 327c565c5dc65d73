"""Fuzzy matching of mistyped tickers to products.

To avoid a cross join, both sides are blocked on signatures. Two strings within the maximum edit
distance are guaranteed to share a signature, so Levenshtein distance is computed only for the
candidate pairs that share one.

* Short strings: every variant obtained by deleting up to ``max_distance`` characters.
* Long strings, which would have too many variants: the product ticker is split into
  ``max_distance + 1`` segments, so at least one is unchanged and near its original offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    expr,
    flatten,
    levenshtein,
    lit,
    nullif,
    overlay,
    sequence,
    transform,
    upper,
    when,
    xxhash64,
)

_MAX_SHORT_TICKER_LENGTH = 16


def _deletion_signatures(text: Column, max_distance: int) -> Column:
    def generate_deletions(variant: Column) -> Column:
        # The position past the end deletes nothing, which retains the original variant.
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    variants = array(text)
    for _ in range(max_distance):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_signatures(text: Column, max_distance: int, tolerance: int) -> Column:
    """Hash the segments of ``text``, varying string length and offset by up to ``tolerance``."""
    n_segments = max_distance + 1
    deltas = sequence(lit(-tolerance), lit(tolerance))

    def hash_segment(length: Column, segment_idx: Column) -> Column:
        start = (length * segment_idx / n_segments).cast("int")
        size = (length * (segment_idx + 1) / n_segments).cast("int") - start
        substrings = transform(
            deltas, lambda shift: text.substr(start + shift + 1, size)
        )
        return transform(
            substrings, lambda substring: xxhash64(length, segment_idx, substring)
        )

    def hash_all_segments(length_delta: Column) -> Column:
        segment_indices = sequence(lit(0), lit(max_distance))
        return flatten(
            transform(
                segment_indices,
                lambda i: hash_segment(F.length(text) + length_delta, i),
            )
        )

    return array_distinct(flatten(transform(deltas, hash_all_segments)))


def _build_product_signatures(products: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per product and signature.

    Tickers near the length threshold can match short or long strings, so they get both types.
    """
    ticker = col("listed")
    length = F.length("listed")
    short_sigs = when(
        length <= _MAX_SHORT_TICKER_LENGTH + max_edits,
        _deletion_signatures(ticker, max_edits),
    )
    long_sigs = when(
        length > _MAX_SHORT_TICKER_LENGTH - max_edits,
        _segment_signatures(ticker, max_edits, 0),
    )
    return products.select("product_id", upper("ticker").alias("listed")).withColumn(
        "signature", explode(flatten(array_compact(array(short_sigs, long_sigs))))
    )


def suggest_ticker_matches(
    cells: DataFrame, products: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unmatched ticker with its closest product by edit distance and the tie count."""
    ticker = col("ticker")
    unmatched_df = (
        cells.filter("ticker IS NOT NULL")
        .groupBy(upper("ticker").alias("ticker"))
        .agg(count("*").alias("n_rows"))
        .join(products, "ticker", "left_anti")
    )
    signatures = when(
        F.length(ticker) <= _MAX_SHORT_TICKER_LENGTH,
        _deletion_signatures(ticker, max_distance),
    ).otherwise(_segment_signatures(ticker, max_distance, max_distance))
    distance = nullif(levenshtein("ticker", "listed", max_distance), lit(-1))
    return (
        unmatched_df.withColumn("signature", explode(signatures))
        .join(_build_product_signatures(products, max_distance), "signature", "left")
        .groupBy("ticker", "n_rows", distance.alias("distance"))
        .agg(
            expr("count(DISTINCT product_id) AS n"),
            expr("min(product_id) AS product_id"),
        )
        .groupBy("ticker", "n_rows")
        .agg(expr("min_by(struct(distance, n, product_id), distance) AS nearest"))
        .selectExpr(
            "ticker",
            "n_rows",
            "nearest.distance",
            "coalesce(nearest.n, 0) AS n_candidates",
            "nearest.product_id",
        )
    )
