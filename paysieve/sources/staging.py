"""Idempotent staging of delivered CSV files as a typed Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.sources.delivery import Delivery, open_delivery
from paysieve.sources.dialect import DEFAULT_DIALECT, Dialect
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.payment_csv import (
    validate_lines,
    get_rejected_lines,
    get_valid_rows,
)
from paysieve.sources.untyped_csv import read_with_inferred_schema


def stage_payments(
    spark: SparkSession,
    source: str,
    staging: str | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Stage the payment files found recursively under `source`, and return the staged payments.

    Invalid lines and files with a mismatched header go to the `rejected` table; see also `Delivery.quarantine`. If
    `staging` already has a published version, it is returned unchanged and `source` is not read. Partial output from
    an interrupted run is ignored, and the rerun assigns the same row ids.
    """

    def stage(version: Folder) -> None:
        with open_delivery(spark, source, dialect) as delivery:
            write_validated_lines(validate_lines(delivery), delivery, version)

    return get_valid_rows(
        Versions.at(spark, staging, "staged").publish_once(stage).read("lines")
    )


def stage_untyped(
    spark: SparkSession,
    source: str,
    staging: str | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Like `stage_payments`, but for files that share an arbitrary header. Column types are inferred from the data."""

    def stage(version: Folder) -> None:
        with open_delivery(spark, source, dialect) as delivery:
            version.write_all(
                rows=read_with_inferred_schema(delivery), **delivery.quarantine()
            )

    return Versions.at(spark, staging, "staged").publish_once(stage).read("rows")


def write_validated_lines(
    validated_df: DataFrame, delivery: Delivery, version: Folder
) -> DataFrame:
    """Write the output of `validate_lines` as `lines`, followed by the rejected and quarantine tables.

    Rejected lines are read back from `lines`, so the text is parsed only once.
    """
    written_df = version.write("lines", validated_df)
    version.write_all(rejected=get_rejected_lines(written_df), **delivery.quarantine())
    return written_df
