"""Schema inference for delivered CSV files whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.csv_text import (
    BOOLEAN_TOKENS,
    as_integer,
    as_number,
    parse_fields,
    unless_missing,
)
from paysieve.operators.cleaning import validate_column_names
from paysieve.sources.delivery import Delivery

# One bit flag per value type, so the types seen in a column can be aggregated with a bitwise OR.
_INTEGER, _NUMBER, _BOOLEAN, _TEXT = 1, 2, 4, 8


def infer_types(delivery: Delivery) -> DataFrame:
    """Return the narrowest type that fits all values, and the non-null and null counts, per file and column.

    Lines with malformed quoting or more fields than their header are excluded.
    """
    type_stats = _aggregate_type_stats(delivery, "file_id").hint("merge")
    return (
        delivery.header_fields()
        .join(type_stats, ["file_id", "column_no"], "left")
        .select(
            "file_path",
            "column_no",
            "column_name",
            inferred_type(F.col("kinds")).alias("data_type"),
            F.coalesce("n_present", F.lit(0)).alias("n_present"),
            F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        )
    )


def read_with_inferred_schema(delivery: Delivery) -> DataFrame:
    """Read all files into one DataFrame of row_id, file_path and their columns, inferring types from every value.

    The files must share one header. Short lines are padded; malformed quoting or extra fields fail the job.
    A source column named `row_id` or `file_path` replaces the generated one, and unnamed columns are named by position.
    Files and records flagged with a fault are excluded and do not affect the header or the inferred types.
    """
    delivery = delivery.only(F.isnull("file_fault"))
    headers = [
        row["names"]
        for row in delivery.files.rows.dropna(subset="header_no")[["names"]]
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(
            f"The files must share one readable header, but have {headers}."
        )
    names = validate_column_names(
        name or f"column_{column_no}" for column_no, name in enumerate(headers[0], 1)
    )
    types = dict(
        _aggregate_type_stats(delivery)
        .select("column_no", inferred_type(F.col("kinds")))
        .collect()
    )

    fields = parse_fields(F.col("line_text"))
    error_msg = F.format_string(
        "Line %d of %s is badly quoted or has too many fields.", "line_no", "file_path"
    )
    valid_fields = F.when(
        F.array_size("fields") <= len(names), F.col("fields")
    ).otherwise(F.raise_error(error_msg))
    lines = delivery.numbered_data_lines().where(F.isnull("fault"))
    lines = lines.withColumn("fields", fields).withColumn("fields", valid_fields)
    columns = [
        unless_missing(F.get("fields", index))
        .cast(types.get(index + 1, "double"))
        .alias(name)
        for index, name in enumerate(names)
    ]
    return lines.select(
        *[name for name in ("row_id", "file_path") if name not in names], *columns
    )


def _aggregate_type_stats(delivery: Delivery, *group_cols: str) -> DataFrame:
    lines = delivery.data_lines(
        file_id=F.col("file_id"), width=F.array_size("names")
    ).where(F.isnull("fault"))
    lines = lines.withColumn("fields", parse_fields(F.col("line_text")))
    n_missing_fields = F.col("width") - F.array_size("fields")
    padded = F.when(
        n_missing_fields >= 0,
        F.concat("fields", F.array_repeat(F.lit(""), n_missing_fields)),
    )
    values = lines.select(*group_cols, F.posexplode(padded)).select(
        *group_cols,
        (F.col("pos") + 1).cast("bigint").alias("column_no"),
        unless_missing(F.col("col")).alias("value"),
    )
    value = F.col("value")
    return values.groupBy(*group_cols, "column_no").agg(
        F.bit_or(value_type_flag(value)).alias("kinds"),
        F.count(value).alias("n_present"),
        F.count_if(value.isNull()).alias("n_missing"),
    )


def value_type_flag(value: Column) -> Column:
    """Return the bit flag of the narrowest type that fits the value, or 0 if it is null."""
    return (
        F.when(value.isNull(), 0)
        .when(as_integer(value).isNotNull(), _INTEGER)
        .when(as_number(value).isNotNull(), _NUMBER)
        .when(value.isin(*BOOLEAN_TOKENS), _BOOLEAN)
        .otherwise(_TEXT)
    )


def inferred_type(type_flags: Column) -> Column:
    """Return the name of a column's narrowest type, given the bitwise OR of its values' type flags."""
    type_flags = F.coalesce(type_flags, F.lit(0))
    return (
        F.when(type_flags == _INTEGER, "bigint")
        .when(type_flags <= _INTEGER + _NUMBER, "double")
        .when(type_flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )
