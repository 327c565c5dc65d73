"""Exact top-k product search per client, without scoring every client-product pair.

A score is the dot product of a client's unit vector and a product's vector, so the product's norm
is an upper bound on it. Products are bucketed into bands of decreasing norm. Each client searches
the first band, and then only the bands that could still beat its k-th best score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    desc,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    try_divide,
)

from fundflow.execution import register_modules_by_value
from fundflow.operators.regions import compare_in_blocks, dot_products, vector_length
from fundflow.schemas import POSITION_KEY
from fundflow.sources.scratch import materialize

register_modules_by_value(__name__)

SCORE_DECIMALS = 9
_MAX_NORM_BAND = 80


def _norm_band(norm: Column, norm_threshold: float) -> Column:
    """Return the band index: 0 at or above ``norm_threshold``, then two bands per halving.

    Null, zero and negative values map to the last band.
    """
    band = ceil(2 * log2(try_divide(lit(norm_threshold), norm))).cast("int")
    return greatest(least(band, lit(_MAX_NORM_BAND)), lit(0))


def _top_k_in_block(clients: pa.Table, products: pa.Table) -> pa.Table:
    """Return each client's top ``n_wanted`` products in the block, breaking ties by lowest id."""
    products = products.sort_by("id")
    scores = dot_products(clients, products).round(SCORE_DECIMALS)
    top_k_mask = np.arange(products.num_rows) < clients["n_wanted"].to_numpy()[:, None]
    rows = top_k_mask.nonzero()[0]
    columns = np.argsort(-scores, axis=1, kind="stable")[top_k_mask]
    return pa.table(
        {
            "client_id": clients["id"].take(rows),
            "product_id": products["id"].take(columns),
            "score": scores[rows, columns],
        }
    )


def _top_k_per_client(scored: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("client_id").orderBy(desc("score"), "product_id")
    ranked = scored.withColumn("pick_rank", row_number().over(rank_window))
    return ranked.filter(col("pick_rank") <= count)


def _candidates(
    queries: DataFrame, bands: DataFrame, known_pairs: DataFrame
) -> DataFrame:
    schema = "client_id string, product_id bigint, score double"
    scored = compare_in_blocks(queries, bands, _top_k_in_block, schema)
    return scored.join(known_pairs, POSITION_KEY, "left_anti")


def top_k_unseen_products(
    clients: DataFrame,
    products: DataFrame,
    known_pairs: DataFrame,
    count: int,
    first_band: int = 64,
) -> DataFrame:
    """Return each client's top ``count`` products, excluding its holdings in ``known_pairs``.

    ``clients`` and ``products`` have ``id`` and ``vector`` columns. ``first_band`` is the number of
    products scored for every client; it affects performance only, never the result.
    """
    products = materialize(
        products.withColumn("length", vector_length("vector")), "products"
    )
    norm_threshold = (
        products.orderBy(desc("length"))
        .limit(first_band)
        .agg(F.min("length"))
        .first()[0]
    )
    bands = products.select(
        "id", "vector", _norm_band(col("length"), norm_threshold).alias("region")
    )

    # Over-fetch candidates, since the client may already hold a block's top products.
    candidate_limits = known_pairs.groupBy("client_id").agg(
        (F.count("*") + count).alias("n_wanted")
    )
    clients = materialize(
        clients.join(candidate_limits.toDF("id", "n_wanted"), "id"), "clients"
    )
    initial_queries = clients.withColumn("visits", lit([0]))
    initial_top_k = materialize(
        _top_k_per_client(_candidates(initial_queries, bands, known_pairs), count),
        "early_picks",
    )

    kth_scores = initial_top_k.filter(col("pick_rank") == count).selectExpr(
        "client_id AS id", "score"
    )
    last_band = _norm_band(col("score") - 10.0**-SCORE_DECIMALS, norm_threshold)
    remaining_bands = array_remove(sequence(lit(0), last_band), 0).alias("visits")
    remaining_queries = clients.join(kth_scores, "id", "left").select(
        *clients.columns, remaining_bands
    )
    candidates = initial_top_k.drop("pick_rank").unionByName(
        _candidates(remaining_queries, bands, known_pairs)
    )
    return _top_k_per_client(candidates, count).select(
        "client_id", "pick_rank", "product_id"
    )
