"""Test that physical plans scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from fundflow import FundBook
from fundflow.operators import holders
from fundflow.operators.skew import join_lookup, with_running_totals
from tests.compare import assert_same_rows, get_physical_plan

# Disable broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.mark.parametrize("table", ["flows", "adjusted_nav"])
def test_core_plans_avoid_python_udfs_and_cross_joins(spark, small_dir, table):
    plan = get_physical_plan(getattr(FundBook.read(spark, small_dir), table))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)


def test_padding_backfill_and_version_selection_share_one_shuffle(
    spark, small_dir, settings
):
    settings(LARGE_SCALE_SETTINGS)
    plan = get_physical_plan(FundBook.read(spark, small_dir).best_reported_holdings)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(product_id#\w+, client_id", plan))
        == 1
    )
    assert plan.split("Exchange")[0].count("Window") == 3


def test_catalog_prunes_ticker_and_holdings_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(FundBook.read(spark, small_dir).catalog)
    )
    assert read_schemas and not any(
        "holdings" in schema or "ticker" in schema for schema in read_schemas
    )


def test_top_holders_applies_limit_before_shuffle(spark, small_dir, settings):
    settings(LARGE_SCALE_SETTINGS)
    top_holders_df = holders.top_holders(
        FundBook.read(spark, small_dir).best_reported_holdings
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(top_holders_df))


def test_skew_join_splits_hot_key_between_aggregations(spark, settings):
    settings(LARGE_SCALE_SETTINGS)
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 999) AS key"
    )
    joined_df = join_lookup(fact_df, fact_df.groupBy("key").count(), "key").distinct()
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_sum(spark, settings, group):
    settings(LARGE_SCALE_SETTINGS)
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS key",
        "id",
        "if(id % 2 = 0, 5, nullif(id % 97, 3)) AS size",
    )
    order_by = [desc("size"), asc("id")]
    window = Window.partitionBy(*group)
    expected_df = df.withColumns(
        {
            "held": F.sum("size").over(window.orderBy(*order_by)),
            "held_total": F.sum("size").over(window),
        }
    )
    actual_df = with_running_totals(df, group, order_by, held=col("size"))
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_running_total_carries_across_all_null_partitions(spark, settings):
    settings(LARGE_SCALE_SETTINGS)
    df = spark.range(500).selectExpr("id", "if(id = 100, 7, NULL) AS size")
    actual_df = with_running_totals(df, [], [asc("id")], held=col("size"))
    assert [row.held for row in actual_df.orderBy("id").collect()] == [None] * 100 + [
        7
    ] * 400
