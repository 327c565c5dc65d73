"""Skew-resistant joins, shares and rankings for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from fundflow.sources.scratch import materialize


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join facts with hot keys to a lookup that has few rows per key but grows with the data.

    No broadcast hint is used: Spark broadcasts the lookup if it is below the session's threshold,
    and otherwise AQE splits the skewed fact partitions across tasks. AQE skips that optimization
    if the operator before or after the join relies on partitioning by the same key, which leaves a
    hot key in a single task for both. A null-safe join is partitioned by its own derived
    expressions, so no other operator can rely on its partitioning.
    """
    key_aliases = {
        key: f"lookup_{key}"
        for key in ([join_keys] if isinstance(join_keys, str) else join_keys)
    }
    key_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    join_expr = expr(f"{key_condition} AND ({condition})")
    return facts.join(lookup.withColumnsRenamed(key_aliases), join_expr, how).drop(
        *key_aliases.values()
    )


def join_period(facts: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """Left join each row to the product's period ``[valid_from, valid_until)`` containing its date.

    A null bound is open-ended. A product's periods must not overlap.
    """
    range_condition = f"""(valid_from IS NULL OR {date_col} >= valid_from)
        AND (valid_until IS NULL OR {date_col} < valid_until)"""
    joined = join_lookup(facts, periods, "product_id", condition=range_condition)
    return joined.drop("valid_from", "valid_until")


def with_monthly_share(df: DataFrame, amount_col: str, share_col: str) -> DataFrame:
    """Add each row's share of its month's total, or null if that total is 0.

    A window would shuffle a whole month into one task. The totals have one row per date, so their
    size is bounded by the calendar and they are broadcast instead.
    """
    df = materialize(df, share_col)
    totals = df.groupBy("month_date").agg(F.sum(amount_col).alias("month_total"))
    return df.join(broadcast(totals), "month_date").select(
        *df.columns, try_divide(amount_col, "month_total").alias(share_col)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    **amounts: Column,
) -> DataFrame:
    """Add running sums within groups of any size, without sorting a whole group in one task.

    Each keyword adds a column of that name with the running sum, and ``<name>_total`` with the
    group total. Summing 1 gives a rank. ``order_cols`` must be unique within a group. If
    ``group_cols`` is empty, all rows form one group.

    Rows are range-partitioned, which spreads a skewed group over many partitions. Each partition
    is summed independently and offset by the subtotals of the preceding ones. Range boundaries
    are sampled, so the partitions are materialized before being read twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    with_partition_id = partitioned.withColumns(
        {"everything": lit(0), "slice": spark_partition_id()}
    )
    materialized = materialize(with_partition_id, "slices")
    group_cols = group_cols or ["everything"]
    partition_keys = [*group_cols, "slice"]

    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized.groupBy(partition_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_keys,
            *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    partition_window = Window.partitionBy(partition_keys).orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_running_total(name: str) -> Column:
        # Either sum is null if it has no non-null inputs.
        offset = col(name)
        local_sum = F.sum(amounts[name]).over(running_window)
        has_total = col(f"{name}_total").isNotNull()
        return when(has_total, coalesce(offset + local_sum, offset, local_sum))

    running_totals = {name: build_running_total(name) for name in amounts}
    with_offsets = materialized.join(offsets, partition_keys, "left")
    return with_offsets.withColumns(running_totals).drop("everything", "slice")
