"""Ingest CSV files exported by other tools, possibly compressed, into one typed and cleaned table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import is_floating, is_numeric, named
from paysieve.plans.prepare import clean_table
from paysieve.roles import PAYMENT_ROLES, Roles
from paysieve.sources.dialect import EXPORTED, Dialect
from paysieve.sources.folders import Folder
from paysieve.sources.staging import stage_untyped


@dataclass(frozen=True)
class LoadedExport:
    """The result of `load_export`.

    Attributes:
        cleaned: the persisted, cleaned table.
        types: the inferred type of each of its source columns except the key. An integer column is stored as
            double if its missing values were imputed with a fractional value.
    """

    cleaned: DataFrame
    types: Mapping[str, str]
    key: str

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and column: the key, column_name, data_type, and text_value or number_value."""

        def build_cell_struct(name: str) -> Column:
            text, number = (
                (F.lit(None), named(name))
                if is_numeric(self.cleaned, name)
                else (named(name), F.lit(None))
            )
            return F.struct(
                F.lit(name).alias("column_name"),
                F.lit(self.types[name]).alias("data_type"),
                text.cast("string").alias("text_value"),
                number.cast("double").alias("number_value"),
            )

        return self.cleaned.select(
            named(self.key), F.inline(F.array(*map(build_cell_struct, self.types)))
        )


def load_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dialect: Dialect = EXPORTED,
    roles: Roles = PAYMENT_ROLES,
) -> LoadedExport:
    """Load and clean all files under `source`, which must share one header, inferring the schema from all values.

    Files may be compressed, start with a byte-order mark and contain quoted line breaks. A file that cannot be
    decompressed or ends inside a quoted field is skipped entirely and listed in `staged/.../rejected_files`. The
    rest is cleaned and profiled by `clean_table`. A label that overflows 64 bits is treated as missing.
    """
    root = Folder.at(spark, output, "export")
    staged_df = stage_untyped(spark, source, (root / "staged").path, dialect)
    if roles.label in staged_df.columns and is_floating(staged_df, roles.label):
        label = named(roles.label)
        staged_df = staged_df.withColumn(
            roles.label, F.when((label >= -(2.0**63)) & (label < 2.0**63), label)
        )
    if staged_df.isEmpty():
        # With no values to infer its type from, the key would default to double.
        staged_df = staged_df.withColumn(roles.key, F.lit(None).cast("bigint"))

    cleaned_df = clean_table(staged_df, root.path, roles)
    source_columns = [
        name for name in cleaned_df.columns if name not in (roles.key, "file_path")
    ]
    inferred_types = dict(staged_df.dtypes) | {roles.label: "bigint"}
    return LoadedExport(
        cleaned_df, {name: inferred_types[name] for name in source_columns}, roles.key
    )
