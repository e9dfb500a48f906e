"""Running totals and row numbers over groups of any size.

A window function sorts each group in a single task, so a plain window is used only for inputs known to be small.
Larger inputs are range-partitioned by the sort order, and each partition is offset by the total of those before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.session import compute_task_count


def add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Add a column for each entry in `values` with its cumulative sum within the group, including the current row.

    Args:
        by: the grouping columns, which must be non-null; empty for a global running total.
        order: the sort order, which must have no ties within a group.
        n_rows: an upper bound on the number of rows.
    """
    n_tasks = compute_task_count(df.sparkSession, n_rows)
    group_cols = [named(column) for column in by]
    if n_tasks == 1:
        return df.withColumns(
            {
                name: _cumulative_sum(value, group_cols, order)
                for name, value in values.items()
            }
        )

    # Range boundaries come from sampling, so materialize the partitioning before anything depends on it.
    partitioned_df = df.repartitionByRange(n_tasks, *group_cols, *order)
    ranged_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    ).rows
    range_keys = [*group_cols, F.col("_range")]
    offset_cols = {name: f"_before_{name}" for name in values}
    subtotals_df = ranged_df.groupBy(*range_keys).agg(
        *[F.sum(values[name]).alias(offset_cols[name]) for name in values]
    )
    offsets = {
        name: _cumulative_sum(F.col(name), group_cols, ["_range"]) - F.col(name)
        for name in offset_cols.values()
    }
    # Only a group that continues from an earlier range needs an offset, so there is at most one per range.
    has_offset = _cumulative_sum(F.lit(1), group_cols, ["_range"]) > 1
    offsets = materialize(
        subtotals_df.withColumns({**offsets, "_goes_on": has_offset})
        .where("_goes_on")
        .drop("_goes_on")
    )
    sums = {
        name: F.zeroifnull(offset_cols[name])
        + _cumulative_sum(value, range_keys, order)
        for name, value in values.items()
    }
    return (
        lookup_join(ranged_df, offsets, [*by, "_range"])
        .withColumns(sums)
        .drop("_range", *offset_cols.values())
    )


def add_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Add the running total of `value` as `output_col`. See `add_running_totals` for the other arguments."""
    return add_running_totals(
        df, {output_col: value}, by=by, order=order, n_rows=n_rows
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Add the zero-based row number within each group as `output_col`. See `add_running_totals` for the arguments."""
    numbered_df = add_running_total(
        df, output_col, F.lit(1), by=by, order=order, n_rows=n_rows
    )
    return numbered_df.withColumn(output_col, F.col(output_col) - 1)


def _cumulative_sum(
    value: Column, partition_cols: Sequence[Column], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)
