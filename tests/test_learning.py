"""Test that models beat baselines on held-out data, avoid data leakage and are deterministic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when

from fundflow import FundBook
from fundflow.learning.forecast import forecast_net_flows
from fundflow.learning.recommendations import recommend_products, whiten_embeddings
from fundflow.learning.redemption import predict_redemption_risk
from fundflow.learning.repair import impute_holdings
from fundflow.learning.restatement import predict_restatement_risk
from fundflow.operators.bridge import aum_bridge
from fundflow.schemas import POSITION_MONTH_KEY
from fundflow.sources.scratch import materialize
from tests.tables import parse_date, make_dataframe, month_ends, collect_sorted_rows

MID_2025 = parse_date("2025-06-30")
END_2024 = parse_date("2024-12-31")


@pytest.fixture(scope="module")
def book(spark, medium_dir):
    book = FundBook.read(spark, medium_dir)
    return book.with_stored(
        holdings=materialize(book.holdings, "holdings"),
        flows=materialize(book.flows, "flows"),
    )


def area_under_curve(labels, scores):
    n_positive = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * (~labels).sum())


def perturb_future_values(df, column, future_condition):
    """Scale a column's future values by a pseudorandom factor and repartition to reorder rows."""
    factor = when(
        expr(future_condition), 0.5 + pmod(F.hash(*df.columns), lit(100)) / 100
    )
    return df.withColumn(column, col(column) * factor.otherwise(1)).repartition(5)


def test_forecast_net_flows(book):
    bridge_df = materialize(aum_bridge(book.flows), "bridge")
    forecast_df = forecast_net_flows(bridge_df)
    forecast_pdf = forecast_df.toPandas()
    assert sorted(set(forecast_pdf.month_date)) == month_ends("2025-12-31", 6)
    assert (
        len(forecast_pdf)
        == bridge_df.where("kept_aum > 0 AND month_date > '2025-06-30'").count()
    )
    mse = ((forecast_pdf.actual_rate - forecast_pdf.predicted_rate) ** 2).mean()
    assert mse <= 0.99 * (forecast_pdf.actual_rate**2).mean()

    rerun_df = forecast_net_flows(
        perturb_future_values(bridge_df, "net_flow", "month_date >= '2025-09-30'")
    )
    past_condition = "month_date <= '2025-09-30'"
    columns = ["client_id", "month_date", "predicted_rate"]
    assert collect_sorted_rows(
        rerun_df.where(past_condition), *columns
    ) == collect_sorted_rows(forecast_df.where(past_condition), *columns)


def test_predict_redemption_risk(book):
    risk_df = predict_redemption_risk(book.flows)
    units_by_key = {
        row[:3]: row[3]
        for row in collect_sorted_rows(book.flows.dropna(subset="units"))
    }
    next_quarter = {
        MID_2025: parse_date("2025-09-30"),
        parse_date("2025-09-30"): parse_date("2025-12-31"),
    }
    assert collect_sorted_rows(risk_df.drop("risk")) == [
        (
            client,
            product,
            month,
            units_by_key[client, product, next_quarter[month]] < 0.75 * units,
        )
        for (client, product, month), units in units_by_key.items()
        if units > 0 and (client, product, next_quarter.get(month)) in units_by_key
    ]
    risk_pdf = risk_df.toPandas()
    assert area_under_curve(risk_pdf.is_redeemed, risk_pdf.risk) >= 0.57

    rerun_df = predict_redemption_risk(
        perturb_future_values(book.flows, "units", "month_date > '2025-06-30'")
    )
    past_condition = "month_date = '2025-06-30'"
    columns = ["client_id", "product_id", "risk"]
    assert collect_sorted_rows(
        rerun_df.where(past_condition), *columns
    ) == collect_sorted_rows(risk_df.where(past_condition), *columns)


def get_reported_versions(holdings_df):
    versions = {}
    reported_df = holdings_df.where(
        "month_date IS NOT NULL AND NOT is_holdings_backfilled"
    )
    for row in collect_sorted_rows(
        reported_df, *POSITION_MONTH_KEY, "quarter_date", "holdings"
    ):
        versions.setdefault(row[:3], []).append(row[3:])
    return versions


def test_predict_restatement_risk(book):
    risk_df = predict_restatement_risk(book.holdings, MID_2025)
    assert collect_sorted_rows(risk_df.drop("risk")) == [
        (*key, first_version[0], first_version[1] != later_versions[0][1])
        for key, (first_version, *later_versions) in get_reported_versions(
            book.holdings
        ).items()
        if later_versions and first_version[0] >= MID_2025
    ]
    risk_pdf = risk_df.toPandas()
    assert area_under_curve(risk_pdf.is_restated, risk_pdf.risk) >= 0.7

    perturbed_df = perturb_future_values(
        book.holdings, "holdings", "quarter_date > '2025-06-30'"
    )
    rerun_df = predict_restatement_risk(perturbed_df, MID_2025)
    past_condition = "quarter_date = '2025-06-30'"
    assert collect_sorted_rows(
        rerun_df.where(past_condition).drop("is_restated")
    ) == collect_sorted_rows(risk_df.where(past_condition).drop("is_restated"))


def test_impute_holdings(book):
    imputed_df = impute_holdings(book.holdings, book.raw["share_splits"])
    imputed_pdf = imputed_df.toPandas()
    versions = get_reported_versions(book.holdings)
    backfilled_df = book.holdings.where(
        "is_holdings_backfilled AND month_date IS NOT NULL"
    )
    assert len(imputed_pdf) == backfilled_df.count()
    for row in imputed_pdf.fillna({"later_holdings": -1}).itertuples():
        reports = versions.get((row.client_id, row.product_id, row.month_date), [])
        assert row.later_holdings == next(
            (value for report_date, value in reports if report_date > row.quarter_date),
            -1,
        )

    labeled_pdf = imputed_pdf[imputed_pdf.later_holdings > 0]
    relative_errors = (
        labeled_pdf[["estimate", "rule_holdings"]].div(
            labeled_pdf.later_holdings, axis=0
        )
        - 1
    )
    mean_errors = relative_errors.abs().clip(upper=1).fillna(1).mean()
    assert mean_errors.estimate <= 0.7 * mean_errors.rule_holdings

    perturbed_df = perturb_future_values(
        book.holdings, "holdings", "quarter_date > '2024-12-31'"
    )
    rerun_df = impute_holdings(perturbed_df, book.raw["share_splits"])
    past_condition = "quarter_date <= '2024-12-31'"
    assert collect_sorted_rows(
        rerun_df.where(past_condition).drop("later_holdings")
    ) == collect_sorted_rows(imputed_df.where(past_condition).drop("later_holdings"))


def test_recommendations_reflect_client_preferences_over_popularity(spark):
    # Each synthetic client holds five of one theme's ten products; the fifth is added later.
    rng, rows, held_out_pairs = np.random.default_rng(6), [], set()
    for client_index in range(400):
        *initial_products, held_out_product = (
            client_index % 20 * 10 + rng.choice(10, 5, replace=False)
        ).tolist()
        rows += [
            (f"c{client_index}", product, END_2024, 1.0, False)
            for product in [*initial_products, 999]
        ]
        rows.append((f"c{client_index}", held_out_product, MID_2025, 1.0, False))
        rows.append((f"c{client_index}", 777, END_2024, 1.0, True))
        held_out_pairs.add((f"c{client_index}", held_out_product))
    rows += [("holds_most", product, END_2024, 1.0, False) for product in range(198)]
    schema = "client_id string, product_id bigint, quarter_date date, holdings double"
    holdings_df = make_dataframe(
        spark, rows, f"{schema}, is_holdings_backfilled boolean"
    )

    recommendations = collect_sorted_rows(recommend_products(holdings_df, END_2024))
    recommended_pairs = {(client, product) for client, _, product in recommendations}
    assert len(recommended_pairs) == len(recommendations) == 400 * 5 + 3
    assert not recommended_pairs & {row[:2] for row in rows if row[2] == END_2024}
    assert len(recommended_pairs & held_out_pairs) >= 0.6 * len(held_out_pairs)

    history_df = holdings_df.where(col("quarter_date") <= END_2024).repartition(3)
    assert (
        collect_sorted_rows(recommend_products(history_df, END_2024)) == recommendations
    )


def test_whitening_preserves_product_ranking_per_client(spark):
    rng = np.random.default_rng(1)
    clients, products = rng.normal(size=(2, 20, 32)) * rng.lognormal(0, 2, (2, 1, 32))
    schema = "id bigint, vector array<double>"
    whitened_dfs = whiten_embeddings(
        *(
            make_dataframe(spark, enumerate(v.tolist()), schema)
            for v in (clients, products)
        )
    )
    whitened_clients, whitened_products = (
        np.array([vector for _, vector in collect_sorted_rows(df)])
        for df in whitened_dfs
    )
    assert np.allclose(np.linalg.norm(whitened_clients, axis=1), 1)
    assert np.array_equal(
        np.argsort(whitened_clients @ whitened_products.T),
        np.argsort(clients @ products.T),
    )
