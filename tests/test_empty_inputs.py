"""Tests that jobs which inspect their data while building the query plan handle empty inputs."""

import pytest

from fundflow.cli import find_jobs
from tests.tables import write_tables

JOBS = find_jobs()
JOB_MODULES = ("loads", "models", "streams")
JOB_NAMES = [
    name
    for name, job in JOBS.items()
    if job.__module__.endswith(JOB_MODULES) or "peer" in name
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
