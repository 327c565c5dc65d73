"""Test that optimized searches match brute-force all-pairs comparison."""

import random
import tracemalloc

import numpy as np
import pytest

from fundflow.learning.picks import top_k_unseen_products
from fundflow.operators.components import connected_components
from fundflow.quality.tickers import suggest_ticker_matches
from fundflow.sources.scratch import materialize
from tests.tables import make_dataframe, collect_sorted_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Return unit vectors with loose clusters, exact ties and a long chain; a third coincide."""
    rng = np.random.default_rng(5)
    clusters = rng.normal(size=(9, 6)).repeat(40, axis=0) + rng.normal(0, 0.5, (360, 6))
    collinear = rng.normal(size=6) * rng.uniform(1, 9, (200, 1))
    angles = np.arange(28) * 0.2
    chain = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 4)])
    return rng.permutation(
        l2_normalize(np.vstack([clusters, collinear, chain, np.eye(6), -np.eye(6)]))
    )


def make_vectors_df(spark, vectors):
    rows = [(f"{index:05}", list(vector)) for index, vector in enumerate(vectors)]
    return make_dataframe(spark, rows, "id string, vector array<double>")


def brute_force_knn(vectors, k):
    similarities = (vectors @ vectors.T).round(9)
    np.fill_diagonal(similarities, -2)
    return np.argsort(-similarities, axis=1, kind="stable")[
        :, : min(k, len(vectors) - 1)
    ]


def to_matrix(neighbors_df, column, n_points):
    values = [
        row[2] for row in collect_sorted_rows(neighbors_df, "id", "peer_rank", column)
    ]
    return np.array(values, float).reshape(n_points, -1)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(600, 900)), (999, 999)]
    actual_df = connected_components(
        make_dataframe(spark, edges, "id int, other_id int")
    )
    assert collect_sorted_rows(actual_df) == [(n, 0) for n in range(1, 500)] + [
        (n, 600) for n in range(601, 901)
    ]


def test_top_k_unseen_products_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    clients = np.vstack([l2_normalize(rng.normal(size=(59, 4))), np.zeros(4)])
    products = rng.normal(size=(80, 4)) * rng.lognormal(0, 1, (80, 1))
    products[10], products[20] = products[30], 0
    is_seen = rng.random((60, 80)) < 0.1
    is_seen[:, 0], is_seen[0], is_seen[1, :-2] = True, True, True

    actual_df = top_k_unseen_products(
        make_vectors_df(spark, clients),
        make_dataframe(
            spark, enumerate(products.tolist()), "id bigint, vector array<double>"
        ),
        make_dataframe(
            spark,
            [(f"{client:05}", product) for client, product in np.argwhere(is_seen)],
            "client_id string, product_id bigint",
        ),
        count=5,
        first_band=8,
    )
    rankings = np.argsort(-(clients @ products.T).round(9), axis=1, kind="stable")
    assert collect_sorted_rows(actual_df) == [
        (f"{client:05}", rank, product)
        for client, ranking in enumerate(rankings)
        for rank, product in enumerate(ranking[~is_seen[client, ranking]][:5], start=1)
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_ticker_suggestions_for_short_and_long_tickers(spark):
    # Generate synthetic tickers from a small alphabet so that near matches and ties are common.
    rng, alphabet = random.Random(4), "ABÜ確😀"

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    lengths = [1, 2, 3, 4, 5, 6, 14, 15, 16, 17, 18, 19, 40] * 6
    known_tickers = sorted(
        {"".join(rng.choices(alphabet, k=length)) for length in lengths} | {"zzzz"}
    )
    input_tickers = [add_typos(ticker) for ticker in known_tickers * 4] + [
        "",
        "ZZZZ",
        "A" * 3000,
    ]
    expected = []
    for ticker in sorted({text.upper() for text in input_tickers} - set(known_tickers)):
        distances = [
            edit_distance(ticker, candidate.upper()) for candidate in known_tickers
        ]
        min_distance = min(distances)
        best_match = (
            min_distance,
            distances.count(min_distance),
            distances.index(min_distance),
        )
        expected.append(
            (ticker, *(best_match if min_distance <= 2 else (None, 0, None)))
        )

    actual_df = suggest_ticker_matches(
        make_dataframe(
            spark, [(text,) for text in [*input_tickers, None]], "ticker string"
        ),
        make_dataframe(
            spark, enumerate(known_tickers), "product_id bigint, ticker string"
        ),
    )
    assert collect_sorted_rows(actual_df.drop("n_rows")) == expected
