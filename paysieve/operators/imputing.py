"""Impute missing values: the mode for categorical columns and the median for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paysieve.functions.columns import present
from paysieve.operators.census import ColumnStats
from paysieve.sources.folders import Folder
from paysieve.sources.tables import create_small_df

_TABLE_NAME = "fill_values"
_SCHEMA = "column_name string, strategy string, n_missing bigint, text_value string, number_value double"


class FillValue(NamedTuple):
    """The fill value for one column. Both value fields are None if the column had no non-missing values."""

    column_name: str
    strategy: str
    n_missing: int = 0
    text_value: str | None = None
    number_value: float | None = None


@dataclass(frozen=True)
class Imputer:
    """Holds fill values fitted on one DataFrame, which can be applied to it or to new data."""

    fills: tuple[FillValue, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], *, exact: bool = True
    ) -> Imputer:
        """Compute a fill value for each string, boolean or numeric column. Columns of other types are skipped.

        Ties for the mode go to the smallest value. With `exact=False`, medians take one pass instead of two,
        with a rank error of up to 0.05%.
        """
        return cls.of(ColumnStats.take(df, columns, exact=exact))

    @classmethod
    def of(cls, column_stats: ColumnStats) -> Imputer:
        fills = {}
        for name, stats in column_stats.texts.items():
            fills[name] = (
                FillValue(name, "mode", stats.n_missing, text_value=stats.mode)
                if stats
                else FillValue(name, "mode")
            )
        for name, stats in column_stats.numbers.items():
            n_missing, median = (stats.n_missing, stats.median) if stats else (0, None)
            fills[name] = FillValue(name, "median", n_missing, number_value=median)
        return cls(tuple(fills[name] for name in sorted(fills)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Fill null and NaN values. An integer column is cast to double only if its median is fractional."""
        fills = [fill for fill in self.fills if fill.column_name in df.columns]
        return df.withColumns(
            {fill.column_name: _impute_column(df, fill) for fill in fills}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.fills, _SCHEMA)

    def save(self, folder: Folder) -> DataFrame:
        return folder.write(_TABLE_NAME, self.table(folder.spark))

    @classmethod
    def load(cls, folder: Folder) -> Imputer:
        return cls(
            tuple(
                sorted(
                    FillValue(*row)
                    for row in folder.read(_TABLE_NAME, _SCHEMA).collect()
                )
            )
        )


def _impute_column(df: DataFrame, fill: FillValue) -> Column:
    value = present(df, fill.column_name)
    data_type = df.schema[fill.column_name].dataType
    if fill.text_value is not None:
        return F.coalesce(value, F.lit(fill.text_value).cast(data_type))
    if fill.number_value is None:
        return value
    if isinstance(data_type, IntegralType) and fill.number_value.is_integer():
        return F.coalesce(value, F.lit(fill.number_value).cast(data_type))
    return F.coalesce(value.cast("double"), F.lit(fill.number_value))
