"""Tests that incomplete inputs are reported and never overwrite tables from a previous run."""

from pathlib import Path

import pytest

from fundflow import cli
from tests import worked_example
from tests.spreadsheets import build_workbook
from tests.tables import collect_sorted_rows

SHEETS = worked_example.sheets()
TOTAL_AUM = sum(row[7] for row in worked_example.EXPECTED_ANALYTICS)


def without(*sheet_names):
    return {name: rows for name, rows in SHEETS.items() if name not in sheet_names}


def snapshot_folder(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_rerun_overwrites_only_workbooks_that_pass_validation(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for name in ("broken", "unpriced"):
        (input_dir / f"{name}.xlsx").write_bytes(build_workbook(SHEETS))
    command = [
        "rebuild-each",
        "--input",
        str(input_dir),
        "--output-dir",
        str(output_dir),
    ]
    assert cli.main(command) == 0

    (input_dir / "broken.xlsx").write_bytes(build_workbook(without("NAV Data")))
    (input_dir / "unpriced.xlsx").write_bytes(
        build_workbook({**SHEETS, "NAV Data": SHEETS["NAV Data"][:1]})
    )
    assert cli.main(command) == 1
    assert "broken.xlsx was not published: missing_sheet nav" in caplog.text
    nav, holdings = (
        spark.read.parquet(str(output_dir / table)) for table in ("nav", "holdings")
    )
    assert collect_sorted_rows(nav.groupBy("path").count()) == [("broken.xlsx", 1462)]
    assert collect_sorted_rows(holdings.groupBy("path").count()) == [
        ("broken.xlsx", 36),
        ("unpriced.xlsx", 36),
    ]
