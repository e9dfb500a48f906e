"""Initial cleanup of raw data: normalise column names, clean labels and drop constant columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import existing_columns, named, present
from paysieve.roles import PAYMENT_ROLES, ZIP_CODE_COLUMNS


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from each column name, then remove single quotes."""
    return df.toDF(
        *validate_column_names(name.strip().replace("'", "") for name in df.columns)
    )


def validate_column_names(names: Iterable[str]) -> list[str]:
    """Return the names, or raise `ValueError` if any are duplicates under Spark's case-insensitive resolution."""
    names = list(names)
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"Column names must differ in more than case: {names}")
    return names


def cast_label(df: DataFrame, label: str = PAYMENT_ROLES.label) -> DataFrame:
    """Cast the label column, if present, to bigint, truncating toward zero. Missing labels stay null.

    The job fails if a label is non-numeric, is infinite or overflows 64 bits.
    """
    if label not in df.columns or df.schema[label].dataType.simpleString() == "bigint":
        return df
    return df.withColumn(label, truncate_label(present(df, label)))


def truncate_label(value: Column) -> Column:
    """Return the expression `cast_label` uses to truncate a label toward zero."""
    numeric_value = value.try_cast("double")
    error_message = F.concat(
        F.lit("The label is not a number within 64 bits: "), value.cast("string")
    )
    return F.when(
        (numeric_value >= -(2.0**63)) & (numeric_value < 2.0**63),
        numeric_value.cast("bigint"),
    ).when(value.isNotNull(), F.raise_error(error_message))


def drop_unlabelled(df: DataFrame, label: str = PAYMENT_ROLES.label) -> DataFrame:
    """Drop rows with a missing label. Labels are never imputed."""
    if label not in df.columns:
        raise ValueError(f"The table has no label column {label!r}.")
    return df.where(present(df, label).isNotNull())


def clean_labels(df: DataFrame, label: str = PAYMENT_ROLES.label) -> DataFrame:
    """Drop unlabelled rows and cast the label to an integer."""
    return cast_label(drop_unlabelled(df, label), label)


def is_constant(value: Column) -> Column:
    """Return an aggregate that is true if there is at most one distinct value.

    Comparing the min and max avoids shuffling the values, as a distinct count would.
    """
    return F.min(value).eqNullSafe(F.max(value))


def drop_constant_columns(
    df: DataFrame, candidates: Iterable[str] = ZIP_CODE_COLUMNS
) -> DataFrame:
    """Drop each candidate column that has at most one distinct value. Other columns are kept even if constant."""
    candidates = existing_columns(df, candidates)
    if not candidates:
        return df
    constant_flags = df.agg(
        *[is_constant(present(df, name)) for name in candidates]
    ).first()
    constant_cols = {
        name for name, constant in zip(candidates, constant_flags) if constant
    }
    return df.select(*[named(name) for name in df.columns if name not in constant_cols])
