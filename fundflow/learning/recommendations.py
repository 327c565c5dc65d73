"""Recommend the products each client is most likely to add, using collaborative filtering.

A product's score is the probability of reaching it in a three-step random walk on the holdings
graph: client -> product -> another holder -> product. Counting those paths would require a
self-join over each client's products. Instead, subspace iteration (Halko, Martinsson and Tropp,
2011) gives a low-rank approximation of the walk. Each step is a join and an aggregation over the
holdings, and a score is the dot product of a client embedding and a product embedding.
"""

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, sqrt

from fundflow.execution import register_modules_by_value
from fundflow.learning.picks import top_k_unseen_products
from fundflow.operators.regions import as_matrix
from fundflow.operators.skew import join_lookup
from fundflow.schemas import POSITION_KEY
from fundflow.sources.scratch import materialize

register_modules_by_value(__name__)

_RANK = 32
_NUM_ITERATIONS = 3
# Added to each product's holder count so that rare products do not dominate the latent factors.
_HOLDER_SMOOTHING = 5
# Keeps the whitening transform invertible along directions with zero client variance.
_MIN_VARIANCE = 1e-6
_FACTOR_COLUMNS = [f"f{index}" for index in range(_RANK)]


def _links(holdings: DataFrame, known_until: datetime.date) -> DataFrame:
    """Build the known client-product edges, with weights normalized by both endpoints' degrees."""
    reported_holdings = holdings.filter("NOT is_holdings_backfilled AND holdings > 0")
    known_pairs = materialize(
        reported_holdings.filter(col("quarter_date") <= known_until)
        .select(POSITION_KEY)
        .distinct(),
        "known_pairs",
    )
    client_norms = known_pairs.groupBy("client_id").agg(
        sqrt(F.count("*")).alias("breadth")
    )
    product_norms = known_pairs.groupBy("product_id").agg(
        sqrt(F.count("*") + _HOLDER_SMOOTHING).alias("appeal")
    )
    with_norms = join_lookup(
        join_lookup(known_pairs, client_norms, "client_id"), product_norms, "product_id"
    )
    weighted_edges = with_norms.selectExpr(
        *POSITION_KEY, "appeal", "1 / (breadth * appeal) AS weight"
    )
    return materialize(weighted_edges, "links")


def _propagate_factors(
    edges: DataFrame, factors: DataFrame, target_key: str
) -> DataFrame:
    """Propagate factors along the weighted edges, from products to clients or vice versa."""
    (source_key,) = set(POSITION_KEY) - {target_key}
    weighted_sums = (
        expr(f"sum(weight * {name}) AS {name}") for name in _FACTOR_COLUMNS
    )
    return (
        join_lookup(edges, factors, source_key).groupBy(target_key).agg(*weighted_sums)
    )


def _assemble_vectors(factors: DataFrame, key: str) -> DataFrame:
    return factors.selectExpr(
        f"{key} AS id", f"array({', '.join(_FACTOR_COLUMNS)}) AS vector"
    )


def _gram_matrix(embeddings: DataFrame) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            yield pa.record_batch(
                {"cell": range(_RANK**2), "value": (vectors.T @ vectors).ravel()}
            )

    sums = (
        embeddings.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.reshape([value for _, value in sorted(sums.collect())], (_RANK, _RANK))


def _transform_vectors(
    embeddings: DataFrame, matrix: np.ndarray, to_unit_length: bool
) -> DataFrame:
    @arrow_udf("array<double>")
    def transform(vectors: pa.Array) -> pa.Array:
        transformed = as_matrix(vectors) @ matrix
        if to_unit_length:
            norms = np.linalg.norm(transformed, axis=1, keepdims=True)
            transformed /= np.where(norms > 0, norms, 1)
        return pa.array(list(transformed))

    return embeddings.withColumn("vector", transform("vector"))


def whiten_embeddings(
    clients: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Whiten the client embeddings and apply the inverse scaling to the product embeddings.

    Each client's product ranking is unchanged. A product's norm now reflects its score for a
    typical client, which lets the top-k search prune most products by norm.
    """
    clients = materialize(clients, "tastes")
    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(clients))
    scales = np.sqrt(eigenvalues / max(eigenvalues.sum(), 1) + _MIN_VARIANCE)
    return (
        _transform_vectors(clients, eigenvectors / scales, to_unit_length=True),
        _transform_vectors(products, eigenvectors * scales, to_unit_length=False),
    )


def compute_embeddings(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute client and product embeddings whose dot product increases with the walk probability.

    Client embeddings are normalized to unit length.
    """
    initial_factors = (
        f"if(xxhash64(product_id, '{name}') < 0, -appeal, appeal) {name}"
        for name in _FACTOR_COLUMNS
    )
    basis = (
        edges.select("product_id", "appeal")
        .distinct()
        .selectExpr("product_id", *initial_factors)
    )
    for _ in range(_NUM_ITERATIONS):
        basis = materialize(
            _propagate_factors(
                edges, _propagate_factors(edges, basis, "client_id"), "product_id"
            ),
            "basis",
        )
    client_factors = materialize(
        _propagate_factors(edges, basis, "client_id"), "client_factors"
    )
    product_factors = _propagate_factors(
        edges.withColumn("weight", expr("weight * appeal")),
        client_factors,
        "product_id",
    )
    # The basis is not orthonormal, so correct with the pseudoinverse of its Gram matrix.
    inverse_gram = np.linalg.pinv(
        _gram_matrix(_assemble_vectors(basis, "product_id")), rcond=1e-8
    )
    client_embeddings = _transform_vectors(
        _assemble_vectors(client_factors, "client_id"),
        inverse_gram,
        to_unit_length=True,
    )
    return client_embeddings, _assemble_vectors(product_factors, "product_id")


def recommend_products(
    holdings: DataFrame, known_until: datetime.date, count: int = 5
) -> DataFrame:
    """Rank new products for each client, training on reports up to ``known_until``."""
    edges = _links(holdings, known_until)
    if edges.isEmpty():
        return edges.selectExpr("client_id", "1 AS pick_rank", "product_id")
    return top_k_unseen_products(
        *whiten_embeddings(*compute_embeddings(edges)), edges, count
    )
