"""Test raw table loading, CSV round trips and scratch storage."""

import csv
import itertools
from pathlib import Path
from unittest.mock import Mock

import pytest

from fundflow import FundBook
from fundflow.sources import scratch
from fundflow.sources.csv_files import write_csv
from fundflow.sources.tables import TableFolder
from tests.tables import RECEIVED_AT, parse_date, make_dataframe, collect_sorted_rows


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    # Synthetic strings covering every short combination of CSV special characters.
    char_combinations = (
        itertools.product('a,"\n\r \\#é', repeat=length) for length in range(4)
    )
    texts = [
        None,
        "null",
        "long " * 9000,
        *map("".join, itertools.chain(*char_combinations)),
    ]
    numbers = itertools.cycle([0.1 + 0.2, -1e-300, 1e22, None])
    df = make_dataframe(
        spark, zip(texts, numbers, texts[::-1]), "a string, x double, b string"
    )
    assert collect_sorted_rows(write_csv(df, str(tmp_path))) == collect_sorted_rows(df)


def test_read_conforms_types_and_columns_to_declared_schema(spark, tmp_path):
    schema = "note string, received_at timestamp_ntz, market_date date, Product_ID int"
    quote = ("", RECEIVED_AT, parse_date("2024-03-05"), 1, 2.5)
    source_df = make_dataframe(spark, [quote], f"{schema}, net_asset_value float")
    source_df.write.parquet(str(tmp_path / "nav_quotes.parquet"))
    quoted_nav_df = FundBook.read(spark, str(tmp_path)).nav.filter(
        "NOT is_nav_backfilled"
    )
    assert collect_sorted_rows(quoted_nav_df) == [
        (1, parse_date("2024-03-05"), 2.5, False)
    ]


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="share_splits.parquet"):
        TableFolder(spark, str(tmp_path))["share_splits"]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        scratch.get_checkpoint_dir(spark)
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(mock_spark)


def test_temporary_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.passing_scratch(spark):
        scratch.materialize(spark.range(3), "passing")
        temp_dir = Path(
            scratch.new_scratch_path(spark, "x").removeprefix("file:")
        ).parent
        assert any(temp_dir.glob("passing-*"))
    assert not temp_dir.exists()
    assert outer_df.count() == 3
