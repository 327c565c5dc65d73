"""Evaluate multiple row-level checks in a single pass."""

from pyspark.sql import Column
from pyspark.sql.functions import array, ifnull, inline, lit, struct, when


def explode_failed_checks(**checks: tuple[Column, Column]) -> Column:
    """Explode checks given as ``(has_failed, detail)`` into ``check_name`` and ``detail`` columns.

    A passing check yields a null ``check_name``, which the caller should filter out.
    """
    check_results = [
        when(
            has_failed,
            struct(
                lit(name).alias("check_name"), ifnull(detail, lit("")).alias("detail")
            ),
        )
        for name, (has_failed, detail) in checks.items()
    ]
    return inline(array(*check_results))
