"""A mergeable quantile sketch stored as a plain DataFrame (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values per logarithmic bucket, in the columns `bucket` and `n`. Merging sums the counts, so sketches
of partitions, sources or days combine exactly and in any order, and the quantiles are deterministic across reruns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(1 << 31)


def build_sketches(
    df: DataFrame, group_columns: Sequence[str], value: Column
) -> DataFrame:
    """Build one sketch of `value` per group. Values must be non-negative, and nulls are ignored."""
    bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(_GAMMA))).otherwise(
        _ZERO_BUCKET
    )
    return (
        df.where(value.isNotNull())
        .groupBy(*group_columns, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same values in `group_columns`."""
    return sketches_df.groupBy(*group_columns, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, group_columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's count `n` and estimated quantiles. `quantiles` maps output column names to probabilities."""
    group_window = Window.partitionBy(*group_columns)
    cumulative_df = sketches_df.withColumn(
        "share",
        F.sum("n").over(group_window.orderBy("bucket")) / F.sum("n").over(group_window),
    )
    bucket_value = F.pow(F.lit(_GAMMA), "bucket") * 2 / (1 + _GAMMA)
    quantile_exprs = [
        F.min(F.when(F.col("share") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative_df.groupBy(*group_columns).agg(
        F.sum("n").alias("n"), *quantile_exprs
    )
