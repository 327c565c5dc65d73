"""End-to-end tests for published outputs, quarantined rows and failure handling."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from fundflow import cli
from fundflow.sources.outputs import Outputs
from tests import worked_example
from tests.compare import assert_same_rows
from tests.tables import RECEIVED_AT, make_dataframe, write_tables

EARLIER_TIMESTAMP = datetime(2024, 1, 1)


@pytest.fixture
def by_hand(spark):
    return make_dataframe(
        spark, worked_example.EXPECTED_ANALYTICS, worked_example.ANALYTICS_SCHEMA
    )


def test_malformed_csv_values_do_not_fail_job(spark, tmp_path, by_hand):
    data_dir = write_tables(tmp_path, **worked_example.build_raw_tables())
    (tmp_path / "nav_quotes.parquet").unlink()
    # The malformed values are synthetic test data.
    quotes = [(*quote, RECEIVED_AT) for quote in worked_example.QUOTES]
    quotes += [
        (1, "1/5/2024", "n/a", RECEIVED_AT),
        ("x", "1/5/2024", 1, RECEIVED_AT),
        (1, "", 1, "late"),
    ]
    lines = ["product_id,market_date,net_asset_value,received_at"]
    lines += [",".join(map(str, quote)) for quote in quotes]
    (tmp_path / "nav_quotes.csv").write_text("\n".join(lines))
    assert (
        cli.main(["publish", "--input", data_dir, "--output-dir", f"{data_dir}/out"])
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{data_dir}/out/monthly_analytics"), by_hand)
    assert spark.read.parquet(f"{data_dir}/out/quarantined_input_rows").count() == 2


def test_publish_fails_on_selected_quarantine_reason(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, **worked_example.build_raw_tables())
    command = ["publish", "--input", data_dir, "--output-dir", f"{data_dir}/out"]
    assert (
        cli.main([*command, "--fail-on", "unknown_ticker", "--fail-on", "off_calendar"])
        == 1
    )
    assert "quarantined as ['off_calendar']" in caplog.text
    assert not (tmp_path / "out").exists()


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            Outputs(spark, None, {"nav": str(target)}).write("nav", spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_job_accepts_cli_options(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, **worked_example.build_raw_tables())
    command = [
        "run",
        "holdings_as_of",
        "--input",
        data_dir,
        "--output-dir",
        data_dir,
        "--set",
    ]
    assert cli.main([*command, "as_of=2024-01-15"]) == 0
    assert spark.read.parquet(f"{data_dir}/holdings_as_of/result").count() == 12
    assert cli.main([*command, "date=2024-01-15"]) == 1
    assert "has no option date" in caplog.text
