"""Column statistics shared by imputation, categorical encoding and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from paysieve.functions.columns import cells, is_numeric
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.measured import materialize
from paysieve.operators.medians import describe_numeric
from paysieve.operators.sketches import estimate_medians
from paysieve.session import run_concurrently


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics for string, boolean and numeric columns. Columns of other types are skipped.

    Attributes:
        texts: n_missing and the mode of each string or boolean column, or None if the table is empty.
        numbers: the `describe_numeric` row for each numeric column, or None if the table is empty.
        vocabulary: the requested category codes, provided all their columns are in `texts`.
    """

    texts: Mapping[str, Row | None]
    numbers: Mapping[str, Row | None]
    vocabulary: Vocabulary | None

    @classmethod
    def take(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *,
        codes: Sequence[str] = (),
        moments: bool = False,
        exact: bool = True,
    ) -> ColumnStats:
        """Compute statistics for `columns`.

        `moments` adds means and variances. With `exact=False`, numeric columns get only n_missing and an
        approximate median.
        """
        spark = df.sparkSession
        numeric_cols = [name for name in columns if is_numeric(df, name)]
        categorical_cols = [
            name
            for name in columns
            if isinstance(df.schema[name].dataType, (StringType, BooleanType))
        ]

        def compute_categorical_stats() -> Sequence:
            counts_df = (
                cells(df, categorical_cols).groupBy("column_name", "value").count()
            )
            if not (codes and set(codes) <= set(categorical_cols)):
                return _compute_modes(counts_df) if categorical_cols else [], None
            needs_code = (
                F.col("column_name").isin(list(codes)) & F.col("value").isNotNull()
            )
            materialized = materialize(counts_df, n_codes=F.count_if(needs_code))
            values_df = materialized.rows.where(needs_code).drop("count")
            n_codes = materialized.totals["n_codes"]
            return run_concurrently(
                spark,
                lambda: _compute_modes(materialized.rows),
                lambda: Vocabulary.number(values_df, n_codes, codes),
            )

        def compute_numeric_stats() -> list[Row]:
            if not numeric_cols:
                return []
            if not exact:
                return estimate_medians(df, numeric_cols).collect()
            return describe_numeric(
                cells(df, numeric_cols, "double"), ["column_name"], "value", moments
            ).rows.collect()

        (modes, vocabulary), numeric_stats = run_concurrently(
            spark, compute_categorical_stats, compute_numeric_stats
        )
        return cls(
            _index_by_column(categorical_cols, modes),
            _index_by_column(numeric_cols, numeric_stats),
            vocabulary,
        )


def _compute_modes(counts_df: DataFrame) -> list[Row]:
    """Return each column's mode and null count, using a min aggregate so that no task holds all its values."""
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    n_missing = F.sum(F.when(value.isNull(), count).otherwise(0))
    return (
        counts_df.groupBy("column_name")
        .agg(n_missing.alias("n_missing"), most_frequent["value"].alias("mode"))
        .collect()
    )


def _index_by_column(
    columns: Sequence[str], stats: Sequence[Row]
) -> dict[str, Row | None]:
    return dict.fromkeys(columns) | {row["column_name"]: row for row in stats}
