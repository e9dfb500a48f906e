"""Parse delivered lines against the payment schema and report a rejection reason for each invalid line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.csv_text import (
    as_integer,
    parse_label,
    as_number,
    parse_fields,
    unless_missing,
)
from paysieve.roles import PAYMENT_COLUMNS, PAYMENT_HEADER
from paysieve.sources.delivery import Delivery

REJECTED_COLUMNS = ("file_path", "line_no", "reason", "bad_column", "line_text")

# Parser for each numeric field. The label may have a fractional part, which is truncated later.
_FIELD_PARSERS = {
    "step": as_integer,
    "zipcodeori": as_integer,
    "zipmerchant": as_integer,
    "amount": as_number,
    "fraud": as_number,
}


def is_payment_file() -> Column:
    """Return a predicate on `Delivery.files` that checks whether the normalized header equals the payment header."""
    return F.col("names").eqNullSafe(F.lit(list(PAYMENT_HEADER)))


def summarize_files(delivery: Delivery) -> DataFrame:
    """Return each file's normalized header, its data line count, and whether it is a payment file."""
    return delivery.files.rows.select(
        "file_path",
        F.array_join("names", ",").alias("header"),
        "n_data_lines",
        is_payment_file().alias("is_payment_file"),
    )


def extract_payment_fields(lines_df: DataFrame) -> DataFrame:
    """Add the ten payment fields as strings (null if missing) and `n_fields` (null if the quoting is malformed)."""
    fields = F.col("_fields")
    raw_columns = {
        name: unless_missing(F.get(fields, index))
        for index, name in enumerate(PAYMENT_COLUMNS)
    }
    split_df = lines_df.withColumn("_fields", parse_fields(F.col("line_text")))
    return split_df.withColumns(
        {**raw_columns, "n_fields": F.array_size(fields).cast("bigint")}
    ).drop("_fields")


def validate_lines(delivery: Delivery) -> DataFrame:
    """Return every data line, either parsed into typed columns or tagged with its first rejection `reason`.

    A valid line has a null `reason`, a `row_id` and the ten payment columns. The possible reasons are the `fault` of
    the file or record, 'header' for a header mismatch, 'quoting', 'too_many_fields', and 'bad_number', for which
    `bad_column` names the field. A line with too few fields is valid, and its trailing fields are null. A label that
    overflows 64 bits is also valid and becomes null.
    """
    lines_df = extract_payment_fields(
        delivery.numbered_data_lines(is_payment_file=is_payment_file())
    )
    parsed_df = lines_df.withColumns(
        {f"_{name}": parse(F.col(name)) for name, parse in _FIELD_PARSERS.items()}
    )
    bad_column = F.coalesce(
        *[
            F.when(F.col(name).isNotNull() & F.isnull(f"_{name}"), name)
            for name in _FIELD_PARSERS
        ]
    )
    reason = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(~F.col("is_payment_file"), "header")
        .when(F.isnull("n_fields"), "quoting")
        .when(F.col("n_fields") > len(PAYMENT_COLUMNS), "too_many_fields")
        .when(bad_column.isNotNull(), "bad_number")
    )
    # Use explode to block predicate pushdown. A filter on a regular column would be pushed below the parsing and
    # repeat it for every field it references, whereas a filter on a generator's output stays in place.
    validated_df = parsed_df.withColumn("reason", F.explode(F.array(reason)))
    typed_df = validated_df.withColumns(
        {
            **{name: F.col(f"_{name}") for name in _FIELD_PARSERS},
            "fraud": F.when(F.isnull("reason"), parse_label(F.col("fraud"))),
            "bad_column": F.when(F.col("reason") == "bad_number", bad_column),
            "line_text": F.when(F.col("reason").isNotNull(), F.col("line_text")),
        }
    )
    return typed_df.select("row_id", *REJECTED_COLUMNS, *PAYMENT_COLUMNS)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid payments from the output of `validate_lines`."""
    return validated_df.where(F.isnull("reason")).select(
        "row_id", "file_path", *PAYMENT_COLUMNS
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that `validate_lines` rejected."""
    return validated_df.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
