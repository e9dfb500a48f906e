"""Exact medians that avoid a full sort and, unlike `median()`, never buffer all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.running import add_running_total

# Each log-scale bucket is about 0.4% wide, so the full range of doubles needs fewer than a million buckets.
_BUCKETS_PER_LOG = 256
# Keeps the shifted logarithm positive even for the smallest double.
_LOG_OFFSET = 750


def exact_medians(df: DataFrame, by: Sequence[str], value_col: str) -> SizedTable:
    """Return one row per group with the `by` columns, n_present, n_missing and median. See `describe_numeric`."""
    return describe_numeric(df, by, value_col, moments=False)


def describe_numeric(
    df: DataFrame, by: Sequence[str], value_col: str, moments: bool = True
) -> SizedTable:
    """Return n_present, n_missing and median per `by` group, plus mean and population variance if `moments` is set.

    Nulls count as missing. The median of an even count is the mean of the two middle values, and is null for a
    group with no values. The `by` columns must be non-null, and `value_col` must be a double column without NaNs.

    The first pass builds a histogram to find the narrow range containing the median. Unless that range is a single
    value, a second pass counts and sorts only the values within it. Both passes aggregate before the shuffle, so
    neither a very large group nor a very frequent value causes skew.
    """
    value = F.col(value_col)
    low = F.col("_low")
    high = F.col("_high")
    summary_cols = [
        *by,
        "n_present",
        "n_missing",
        *(["mean", "variance"] if moments else []),
    ]
    groups = _find_median_ranges(df, by, value).select(
        *summary_cols, low, high, "_below", "_inside"
    )
    groups = materialize(
        groups, n_undecided=F.sum(F.when(low < high, F.col("_inside")))
    )
    if not groups.totals["n_undecided"]:
        return groups.select(*summary_cols, low.alias("median"))

    counts_df = (
        lookup_join(df.select(*by, value_col), groups.where(low < high), by, "inner")
        .where(value.between(low, high))
        .groupBy(*by, "n_present", "_below", value_col)
        .count()
    )
    ranked_df = add_running_total(
        counts_df,
        "_rank",
        F.col("count"),
        by=by,
        order=[value_col],
        n_rows=groups.totals["n_undecided"],
    )
    lower, upper = _median_pair_aggs(
        F.col("_below") + F.col("_rank"), F.col("n_present"), value, value
    )
    medians_df = ranked_df.groupBy(*by).agg(
        F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2).alias("median")
    )
    result_df = lookup_join(groups.rows, groups.bounding(medians_df), by).withColumn(
        "median", F.coalesce("median", low)
    )
    return groups.bounding(result_df.select(*summary_cols, "median"))


def _find_median_ranges(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Return each group's moments, median range (`_low` to `_high`), and value counts `_below` and `_inside` it."""
    magnitude = F.floor((F.log(F.abs(value)) + _LOG_OFFSET) * _BUCKETS_PER_LOG)
    bucket = F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)
    histogram_df = df.groupBy(*by, bucket.alias("bucket")).agg(
        F.count(value).alias("n"),
        F.count("*").alias("n_cells"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.avg(value).alias("centre"),
        F.var_pop(value).alias("spread"),
    )
    n = F.col("n")
    rank = F.col("rank")
    total = F.col("total")
    window = Window.partitionBy(*by)
    ranked_df = histogram_df.withColumns(
        {
            "rank": F.sum(n).over(window.orderBy("bucket")),
            "total": F.sum(n).over(window),
            "overall": F.try_divide(
                F.sum(n * F.col("centre")).over(window), F.sum(n).over(window)
            ),
        }
    )
    variance = F.try_divide(
        F.sum(n * (F.col("spread") + (F.col("centre") - F.col("overall")) ** 2)),
        F.sum(n),
    )
    is_constant = F.min("low") == F.max("high")
    low, high = _median_pair_aggs(rank, total, F.col("low"), F.col("high"))
    n_below, end_rank = _median_pair_aggs(rank, total, rank - n, rank)
    return ranked_df.groupBy(*by).agg(
        F.sum(n).alias("n_present"),
        F.sum(F.col("n_cells") - n).alias("n_missing"),
        F.when(is_constant, F.min("low")).otherwise(F.max("overall")).alias("mean"),
        F.when(is_constant, 0.0).otherwise(variance).alias("variance"),
        low.alias("_low"),
        high.alias("_high"),
        n_below.alias("_below"),
        (end_rank - n_below).alias("_inside"),
    )


def _median_pair_aggs(
    rank: Column, total: Column, lower_expr: Column, upper_expr: Column
) -> tuple[Column, Column]:
    """Return aggregates that evaluate two expressions at the lower and upper median positions.

    `rank` is the cumulative count, and both expressions must be non-decreasing in it.
    """
    return F.min(F.when(2 * rank >= total, lower_expr)), F.min(
        F.when(2 * rank > total, upper_expr)
    )
