"""Leakage and distribution checks for resampled and split data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.operators.splitting import TEST, TRAIN
from paysieve.roles import PAYMENT_ROLES, Roles


def trace_test_row_leakage(df: DataFrame, roles: Roles = PAYMENT_ROLES) -> DataFrame:
    """Return each source row's count in the test set (`n_test`) and whether it is also in train (`leaked`).

    Source rows that are not in the test set are omitted.
    """
    split = F.col("split")
    return (
        df.groupBy(roles.key, roles.label)
        .agg(
            F.count_if(split == TEST).alias("n_test"),
            F.bool_or(split == TRAIN).alias("leaked"),
        )
        .where(F.col("n_test") > 0)
    )


def compare_distributions(
    original_df: DataFrame,
    sampled_df: DataFrame,
    column: str,
    label: str = PAYMENT_ROLES.label,
) -> DataFrame:
    """Return the original, expected and sampled row counts for each class and value of `column`."""
    is_sampled = F.col("drawn")
    combined_df = original_df.select(label, column, F.lit(False).alias("drawn")).union(
        sampled_df.select(label, column, F.lit(True))
    )
    counts = materialize(
        combined_df.groupBy(label, column).agg(
            F.count_if(~is_sampled).alias("n_original"),
            F.count_if(is_sampled).alias("n_sampled"),
        )
    )
    class_sizes_df = counts.rows.groupBy(label).agg(
        F.sum("n_original").alias("old_size"), F.sum("n_sampled").alias("new_size")
    )
    expected = (
        F.col("n_original").cast("double") * F.col("new_size") / F.col("old_size")
    )
    return lookup_join(counts.rows, counts.bounding(class_sizes_df), [label]).select(
        label, column, "n_original", expected.alias("n_expected"), "n_sampled"
    )
