"""Column helpers for missing values, percentages and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

# Placeholder used where a missing category must be treated as a regular value.
MISSING_CATEGORY = "nan"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name."""
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    return (
        unique_column_name(df, f"_{name}")
        if name.lower() in map(str.lower, df.columns)
        else name
    )


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`."""
    return [name for name in names if name in df.columns]


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def present(df: DataFrame, name: str) -> Column:
    """Return the column with NaN converted to null, so missing values have a single representation."""
    column = named(name)
    return F.when(~F.isnan(column), column) if is_floating(df, name) else column


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.withColumns(
        {name: present(df, name) for name in df.columns if is_floating(df, name)}
    )


def fill_missing_categories(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given columns to string and fill missing values with the category 'nan'."""
    placeholder = F.lit(MISSING_CATEGORY)
    return df.withColumns(
        {
            name: F.coalesce(present(df, name).cast("string"), placeholder)
            for name in names
        }
    )


def cells(
    df: DataFrame,
    names: Sequence[str],
    value_type: str = "string",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row (`keep`..., column_name, value) per cell, so a single aggregation covers all columns."""
    if not names:
        null = F.lit(None)
        null_columns = [
            null.cast("string").alias("column_name"),
            null.cast(value_type).alias("value"),
        ]
        return df.select(*keep, *null_columns).limit(0)
    cast_df = df.select(
        *keep, *[present(df, name).cast(value_type).alias(name) for name in names]
    )
    return cast_df.unpivot(
        list(keep), [quoted(name) for name in names], "column_name", "value"
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part.cast("double") * 100, total)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, divisor)


def population_variance(value: Column) -> Column:
    """Compute the population variance, returning exactly 0 for constant values despite floating-point error."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))
