"""Single-pass approximate aggregations that shuffle a fixed-size sketch per task instead of the raw values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import is_floating, present, quoted

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 2 ** 14 values, and have a standard error of 0.8% beyond.
_THETA_SKETCH_BITS = 14
# Tracking this many values keeps the error of each count within about 0.02% of the total count.
_MAX_TRACKED_VALUES = 10_000


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-missing count and the approximate distinct count of each column.

    A theta sketch keeps the smallest hashes, so the estimate depends only on the set of values and not on
    their order or duplicates. Values are hashed first because the sketch would skip empty strings.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        value = present(df, name)
        zero_normalized = value + 0.0 if is_floating(df, name) else value
        sketch = F.theta_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(zero_normalized)), _THETA_SKETCH_BITS
        )
        return {
            "n_present": F.count(value),
            "n_distinct": F.theta_sketch_estimate(sketch),
        }

    return _aggregate_per_column(df, columns, build_aggs)


def estimate_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-missing count, the approximate mode and its estimated frequency for each string column.

    If no value is frequent enough for the sketch to report, any value is within the error bound, so the minimum
    is returned with a count of 1.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        value = present(df, name)
        quoted_name = quoted(name)
        top = F.get(
            F.expr(
                f"approx_top_k({quoted_name}, 1, {_MAX_TRACKED_VALUES}) FILTER (WHERE {quoted_name} IS NOT NULL)"
            ),
            0,
        )
        return {
            "n_present": F.count(value),
            "value": F.coalesce(top["item"], F.min(value)),
            "n_estimate": F.coalesce(top["count"], F.least(F.count(value), F.lit(1))),
        }

    return _aggregate_per_column(df, columns, build_aggs)


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact missing count and the approximate median of each numeric column."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = present(df, name).cast("double")
        return {
            "n_missing": F.count_if(value.isNull()),
            "median": F.percentile_approx(value, 0.5, _QUANTILE_ACCURACY),
        }

    return _aggregate_per_column(df, columns, build_aggs)


def estimate_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the non-missing count `n` and the approximate quantile per non-empty group and percentile `pct`."""
    value = present(df, column)
    quantiles = F.percentile_approx(
        value, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantile_by_pct = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "_quantiles"
    )
    return (
        df.where(value.isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), quantiles.alias("_quantiles"))
        .select(*group_cols, "n", F.explode(quantile_by_pct).alias("pct", column))
        .select(*group_cols, "pct", "n", column)
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with the aggregates from `build_aggs`, all computed in a single pass."""
    agg_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[agg.alias(alias) for alias, agg in build_aggs(name).items()],
        )
        for name in columns
    ]
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))
