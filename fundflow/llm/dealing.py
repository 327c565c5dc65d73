"""Distribute rows into evenly sized groups, even when some rows are heavily duplicated.

Hash partitioning alone would put all duplicates of a row in one group, and a random salt is not
deterministic across task retries. Instead, identical rows are counted and assigned round-robin.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def deal(row_counts: DataFrame) -> DataFrame:
    """Assign a ``group`` to distinct rows with ``count``, ``lot`` (a hash) and ``n_groups`` columns.

    A row's occurrences are assigned round-robin, starting at group ``lot`` modulo ``n_groups``.
    Each row appears at most once per group, with ``count`` set to that group's share.
    """
    exploded = row_counts.selectExpr(
        "*", "explode(sequence(0, least(count, n_groups) - 1)) AS turn"
    )
    assignment_columns = {
        "group": expr("(pmod(lot, n_groups) + turn) % n_groups"),
        "count": expr("(count - turn - 1) DIV n_groups + 1"),
    }
    return exploded.withColumns(assignment_columns).drop("turn", "n_groups")


def repeat_rows_by_count(group: pa.Table) -> pa.Table:
    """Repeat each row of a group ``count`` times, preserving order. Runs inside a task."""
    return group.take(np.repeat(np.arange(len(group)), group["count"].to_numpy()))
