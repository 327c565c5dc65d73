"""Reference DuckDB SQL defining each job's expected output; the tests compare the jobs with it.

Each file is one query over the raw tables and other query files, which it references as tables.
The SQL favors clarity on a single machine, using the date grids and cross joins the jobs avoid.
"""

import re
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    filenames = (entry.name for entry in files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _collect_query_dependencies(name: str, queries: dict[str, str]) -> None:
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for dependency in sorted(set(_TABLE_NAME.findall(sql)) & set(names())):
        if dependency not in queries:
            _collect_query_dependencies(dependency, queries)
    queries[name] = sql


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    queries: dict[str, str] = {}
    _collect_query_dependencies(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
