"""Encode categorical values as dense integer codes and decode them again."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import cells, existing_columns, named, present
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_partitioned
from paysieve.operators.running import add_row_number
from paysieve.sources.folders import Folder

_TABLE_NAME = "vocabulary"
_SCHEMA = "column_name string, value string, code bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Maps each column's distinct values to zero-based codes, assigned in code-point order of the string values.

    The mapping stays in a DataFrame, so it can be as large as the data: high-cardinality columns such as customer
    are encoded the same way as gender. Null has no code and stays null; apply `fill_missing_categories` first to
    treat it as a category.

    Attributes:
        table: one row (column_name, value, code) per value.
        columns: the (value, code) lookup table for each column, along with its size.
    """

    table: DataFrame
    columns: Mapping[str, SizedTable]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        distinct_values = materialize(_non_null_cells(df, columns).distinct())
        return cls.number(distinct_values.rows, distinct_values.n_rows, columns)

    @classmethod
    def number(
        cls, values_df: DataFrame, n_values: int, columns: Sequence[str]
    ) -> Vocabulary:
        """Build a vocabulary for `columns` by assigning codes to distinct (column_name, value) rows."""
        return cls.of(
            add_row_number(
                values_df, "code", by=["column_name"], order=["value"], n_rows=n_values
            ),
            columns,
        )

    @classmethod
    def of(cls, codes_df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Build a vocabulary for `columns` from existing (column_name, value, code) rows."""
        return cls._in_parts(
            materialize_partitioned(codes_df, "column_name", columns), columns
        )

    @classmethod
    def _in_parts(cls, codes: SizedTable, columns: Iterable[str]) -> Vocabulary:
        return cls(
            codes.rows,
            {
                name: codes.part("column_name", name).select("value", "code")
                for name in columns
            },
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each value with its code in the same column. The job fails on an unseen value."""
        return self._translate_strictly(df, "value", "code")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace each code with its value in the same column. The job fails on an unknown code."""
        return self._translate_strictly(df, "code", "value")

    def encode_leniently(self, df: DataFrame) -> DataFrame:
        """Like `encode`, but unseen values become null and are recorded by column name in the `unseen` map column."""
        joined_df, result_cols = self._join(df, "value", "code")
        unseen_entries = [
            F.when(
                named(name).isNotNull() & F.isnull(code_col),
                F.struct(F.lit(name), named(name).alias("value")),
            )
            for name, code_col in result_cols.items()
        ]
        unseen_array = F.array(*unseen_entries).cast(
            "array<struct<column_name: string, value: string>>"
        )
        flagged_df = joined_df.withColumn(
            "unseen", F.map_from_entries(F.array_compact(unseen_array))
        )
        return flagged_df.withColumns(
            {name: F.col(code_col) for name, code_col in result_cols.items()}
        ).drop(*result_cols.values())

    def extend(self, df: DataFrame) -> tuple[Vocabulary, DataFrame]:
        """Add the values in `df` to the vocabulary without rescanning the original data.

        New values are inserted in sort order, which shifts later codes. Returns the new vocabulary and a
        (column_name, value, old_code, new_code) mapping for re-encoding stored features.
        """
        merged = materialize(
            self.table.unionByName(
                _non_null_cells(df, list(self.columns)), allowMissingColumns=True
            )
            .groupBy("column_name", "value")
            .agg(F.max("code").alias("old_code"))
        )
        numbered_df = add_row_number(
            merged.rows,
            "new_code",
            by=["column_name"],
            order=["value"],
            n_rows=merged.n_rows,
        )
        code_mapping = materialize_partitioned(numbered_df, "column_name", self.columns)
        codes = code_mapping.select(
            "column_name", "value", F.col("new_code").alias("code")
        )
        return self._in_parts(codes, self.columns), code_mapping.rows

    def save(self, folder: Folder) -> DataFrame:
        return folder.write(_TABLE_NAME, self.table)

    @classmethod
    def load(cls, folder: Folder, columns: Sequence[str]) -> Vocabulary:
        """Load the saved vocabulary for `columns`."""
        return cls.of(
            folder.read(_TABLE_NAME, _SCHEMA).where(
                F.col("column_name").isin(list(columns))
            ),
            columns,
        )

    def _translate_strictly(self, df: DataFrame, source: str, target: str) -> DataFrame:
        joined_df, result_cols = self._join(df, source, target)

        def lookup_or_raise(name: str) -> Column:
            error_message = F.concat(
                F.lit(f"The vocabulary of {name} has no {source} "),
                named(name).cast("string"),
            )
            return F.coalesce(
                result_cols[name],
                F.when(named(name).isNotNull(), F.raise_error(error_message)),
            )

        return joined_df.withColumns(
            {name: lookup_or_raise(name) for name in result_cols}
        ).drop(*result_cols.values())

    def _join(
        self, df: DataFrame, source: str, target: str
    ) -> tuple[DataFrame, dict[str, str]]:
        """Join each column to its lookup table on `source`.

        Returns the joined DataFrame and a mapping from each column name to the added column holding its `target`.
        """
        result_cols = {
            name: f"_{target}_{i}"
            for i, name in enumerate(existing_columns(df, self.columns))
        }
        key_type = self.table.schema[source].dataType
        joined_df = keys_df = df.withColumns(
            {name: present(df, name).cast(key_type) for name in result_cols}
        )
        for name, result_col in result_cols.items():
            lookup_table = self.columns[name].renamed(
                **{name: source, result_col: target}
            )
            joined_df = lookup_join(joined_df, lookup_table, [name], keys_from=keys_df)
        return joined_df, result_cols


def _non_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return cells(df, columns).where(F.col("value").isNotNull())
