"""Standard (z-score) scaling and its inverse transform."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import cells, population_variance, present
from paysieve.sources.folders import Folder
from paysieve.sources.tables import create_small_df

_TABLE_NAME = "scaler"
_SCHEMA = "column_name string, n bigint, mean double, variance double, scale double"
_INFINITE_VALUES_ERROR = "A scaler cannot be fitted on infinite values, found in "


class Moments(NamedTuple):
    """Count, mean, population variance and scale of a column. All statistics but `n` are None if it has no values."""

    column_name: str
    n: int
    mean: float | None
    variance: float | None
    scale: float | None

    @classmethod
    def of(
        cls, name: str, n: int, mean: float | None, variance: float | None
    ) -> Moments:
        if n and not (math.isfinite(mean) and math.isfinite(variance)):
            raise ValueError(_INFINITE_VALUES_ERROR + name)
        return cls(name, n, mean, variance, (math.sqrt(variance) or 1.0) if n else None)

    def filled(self, n_missing: int, fill_value: float | None) -> Moments:
        """Return the moments after imputing `n_missing` values with `fill_value`, or unchanged if it is None."""
        if fill_value is None:
            return self
        weight = n_missing / (self.n + n_missing)
        delta = fill_value - self.mean
        variance = (1 - weight) * (self.variance + weight * delta * delta)
        return self.of(
            self.column_name, self.n + n_missing, self.mean + weight * delta, variance
        )


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns by subtracting the mean and dividing by the population standard deviation (1 if it is 0)."""

    moments: tuple[Moments, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute the moments of all columns in one pass, ignoring null and NaN. Infinite values raise `ValueError`."""
        if not columns:
            return cls(())
        stats = df.agg(
            *[
                F.struct(*_moment_aggs(present(df, name).cast("double")))
                for name in columns
            ]
        ).first()
        return cls(
            tuple(
                sorted(
                    Moments.of(name, *moments) for name, moments in zip(columns, stats)
                )
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores. Missing values become null."""
        return df.withColumns(
            {
                name: (value - mean) / scale
                for name, value, mean, scale in self._terms(df)
            }
        )

    def invert(self, df: DataFrame) -> DataFrame:
        """Convert the z-scores in the fitted columns back to their original scale."""
        return df.withColumns(
            {name: value * scale + mean for name, value, mean, scale in self._terms(df)}
        )

    def daily_versions(self, new_df: DataFrame, day_col: str) -> DataFrame:
        """Return cumulative statistics for each day in `new_df`, including the data this scaler was fitted on.

        Each version matches a full refit without rescanning earlier rows. Daily moments are merged using the update
        of Chan, Golub and LeVeque (1979), which only adds non-negative terms and so avoids catastrophic cancellation.
        """
        columns = [stats.column_name for stats in self.moments]
        daily = (
            cells(new_df, columns, "double", [day_col])
            .groupBy("column_name", day_col)
            .agg(*_moment_aggs(F.col("value")))
        )
        baseline = self.table(new_df.sparkSession).drop("scale")
        periods = daily.where(F.col(day_col).isNotNull()).unionByName(
            baseline, allowMissingColumns=True
        )

        # Each window partition holds the baseline row (null day, sorted first), followed by one row per day.
        window = Window.partitionBy("column_name").orderBy(F.asc_nulls_first(day_col))
        n = F.col("n")
        mean = F.col("mean")
        total = F.col("_total")
        is_mean_constant = F.min(mean).over(window) == F.max(mean).over(window)
        weighted_mean = F.try_divide(
            F.sum(n * mean).over(window), F.sum(n).over(window)
        )
        cumulative = periods.withColumns(
            {
                "_total": F.sum(n).over(window),
                "_mean": F.when(is_mean_constant, F.min(mean).over(window)).otherwise(
                    weighted_mean
                ),
            }
        )
        delta = F.coalesce(mean - F.lag("_mean").over(window), F.lit(0.0))
        sum_of_squares = n * (
            F.col("variance") + delta * delta * F.try_divide(total - n, total)
        )
        variance = F.try_divide(F.sum("_squares").over(window), total)
        is_finite = (F.abs("_mean") < math.inf) & (variance < math.inf)
        checked_variance = F.when(
            ~is_finite,
            F.raise_error(F.concat(F.lit(_INFINITE_VALUES_ERROR), "column_name")),
        ).otherwise(variance)
        return (
            cumulative.withColumn("_squares", sum_of_squares)
            .select(
                "column_name",
                day_col,
                total.alias("n"),
                F.col("_mean").alias("mean"),
                checked_variance.alias("variance"),
            )
            .where(F.col(day_col).isNotNull())
            .withColumn(
                "scale",
                F.when(F.col("variance") == 0, 1.0).otherwise(F.sqrt("variance")),
            )
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.moments, _SCHEMA)

    def save(self, folder: Folder) -> DataFrame:
        return folder.write(_TABLE_NAME, self.table(folder.spark))

    @classmethod
    def of(cls, stats_df: DataFrame) -> Scaler:
        """Build a scaler from a DataFrame with one row of statistics per column, such as one day of `daily_versions`."""
        return cls(
            tuple(
                sorted(
                    Moments(*row) for row in stats_df.select(*Moments._fields).collect()
                )
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> Scaler:
        return cls.of(folder.read(_TABLE_NAME, _SCHEMA))

    def _terms(self, df: DataFrame) -> list[tuple[str, Column, Column, Column]]:
        return [
            (
                name,
                present(df, name).cast("double"),
                F.lit(mean).cast("double"),
                F.lit(scale).cast("double"),
            )
            for name, _, mean, _, scale in self.moments
            if name in df.columns
        ]


def _moment_aggs(value: Column) -> list[Column]:
    # For a constant column, use the value itself as the mean, since avg() can introduce floating-point error.
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))
    return [
        F.count(value).alias("n"),
        mean.alias("mean"),
        population_variance(value).alias("variance"),
    ]
