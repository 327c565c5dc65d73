"""Tests that sketches stay within their error bounds and the return solver recovers known rates."""

import numpy as np
import pytest

from fundflow.operators import holders, returns
from fundflow.plans import products
from tests.tables import make_dataframe, month_ends, collect_sorted_rows


def test_approx_holder_counts_are_accurate_at_high_cardinality(spark):
    holdings = spark.range(300_000).selectExpr(
        "concat('client', id div 2) AS client_id",
        "id % 2 AS product_id",
        "make_date(2023 + int(id % 4 div 2), 1, 31) AS month_date",
        "1D AS holdings",
    )
    counts = collect_sorted_rows(
        holders.approx_product_holders(holdings), "period", "n_holders"
    )
    assert len(counts) == 9
    for period, n_holders in counts:
        assert n_holders == pytest.approx(
            150_000 if period == "all" else 75_000, rel=0.03
        )


def test_quantile_rank_error_is_bounded_with_ties_and_invalid_values(spark):
    values = np.concatenate(
        [np.random.default_rng(0).lognormal(9, 2, 100_000), [500.0] * 50_000]
    )
    (month,) = month_ends("2024-01-31", 1)
    rows = [(month, value) for value in [*values, None, 0.0, -1.0]] + [
        (month.replace(day=15), 1.0)
    ]
    analytics = make_dataframe(
        spark, rows, "month_date date, assets_under_management double"
    )
    quantiles = collect_sorted_rows(holders.approx_position_quantiles(analytics))
    assert [row[:3] for row in quantiles] == [
        (month, p, len(values)) for p in (10, 50, 90, 99)
    ]
    for _, percentile, _, aum in quantiles:
        assert (
            (values < aum).mean() - 0.002
            <= percentile / 100
            <= (values <= aum).mean() + 0.002
        )


def test_money_weighted_return_recovers_known_growth_rate(spark):
    rows = []
    growth_by_client = {
        "up": 1.013,
        "down": 0.9,
        "too_fast": 1.3,
        "once": 1.0,
        "empty": 1.0,
    }
    for client, growth in growth_by_client.items():
        cash_flows = {"once": [5.0], "empty": [0.0] * 3}.get(
            client, [100.0, 0.0, -30.0, 55.0]
        )
        aum = 0
        for month, cash_flow in zip(month_ends("2024-12-31"), cash_flows):
            aum = aum * growth + cash_flow
            rows.append(
                (client, month, 2 * cash_flow, -cash_flow / 2, cash_flow / 2, aum)
            )
    schema = "entered_aum double, net_flow double, left_aum double, closing_aum double"
    bridge = make_dataframe(
        spark, rows[::-1], f"client_id string, month_date date, {schema}"
    )
    actual = returns.money_weighted_return(bridge)
    assert collect_sorted_rows(
        actual, "client_id", "monthly_growth", "annual_growth"
    ) == [
        ("down", pytest.approx(0.9, abs=1e-10), pytest.approx(0.9**12)),
        ("empty", None, None),
        ("once", None, None),
        ("too_fast", None, None),
        ("up", pytest.approx(1.013, abs=1e-10), pytest.approx(1.013**12)),
    ]
