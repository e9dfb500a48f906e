"""Data profiling reports on shape, missing values, cardinality and category drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import (
    cells,
    existing_columns,
    percent,
    present,
    fill_missing_categories,
)
from paysieve.operators.classes import ClassSizes
from paysieve.operators.measured import materialize
from paysieve.session import run_concurrently
from paysieve.sources.tables import create_small_df


@dataclass(frozen=True)
class TableProfile:
    """Summary statistics of a table, computed in a single pass.

    Attributes:
        n_rows: the number of rows.
        types: the data type of each retained column (those not in `constant`), in schema order.
        n_missing: the number of null or NaN values in each retained column.
        constant: the droppable columns that have at most one distinct value.
    """

    n_rows: int
    types: Mapping[str, str]
    n_missing: Mapping[str, int]
    constant: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, droppable: Iterable[str] = ()) -> TableProfile:
        droppable_cols = existing_columns(df, droppable)
        return cls._add_up(
            df.agg(*_profile_aggs(df, droppable_cols)), df, droppable_cols
        )

    @classmethod
    def with_classes(
        cls, df: DataFrame, label: str, droppable: Iterable[str] = ()
    ) -> tuple[TableProfile, ClassSizes]:
        """Compute the profile and the class sizes of the labelled rows in the same pass."""
        droppable_cols = existing_columns(df, droppable)
        partials_df = materialize(
            df.groupBy(present(df, label).alias("_class")).agg(
                *_profile_aggs(df, droppable_cols)
            )
        ).rows
        profile, class_sizes = run_concurrently(
            df.sparkSession,
            lambda: cls._add_up(partials_df, df, droppable_cols),
            lambda: ClassSizes.of(partials_df.select("_class", "n").dropna()),
        )
        return profile, class_sizes

    @classmethod
    def _add_up(
        cls, partials_df: DataFrame, df: DataFrame, droppable_cols: Sequence[str]
    ) -> TableProfile:
        n_rows, n_present, constant_flags = partials_df.agg(
            F.zeroifnull(F.sum("n")),
            F.array(
                *[F.zeroifnull(F.sum(f"present{i}")) for i in range(len(df.columns))]
            ),
            F.array(
                *[
                    F.min(f"low{i}").eqNullSafe(F.max(f"high{i}"))
                    for i in range(len(droppable_cols))
                ]
            ),
        ).first()
        constant_cols = tuple(
            name
            for name, is_constant in zip(droppable_cols, constant_flags)
            if is_constant
        )
        types = {name: dtype for name, dtype in df.dtypes if name not in constant_cols}
        n_missing = {
            name: n_rows - n for name, n in zip(df.columns, n_present) if name in types
        }
        return cls(n_rows, types, n_missing, constant_cols)

    def shape(self, spark: SparkSession) -> DataFrame:
        """Return the name, position and type of each retained column, with the table's row and column counts."""
        records = [
            (name, position, dtype, self.n_rows, len(self.types))
            for position, (name, dtype) in enumerate(self.types.items(), 1)
        ]
        schema = "column_name string, column_no bigint, data_type string, n_rows bigint, n_columns bigint"
        return create_small_df(spark, records, schema)

    def gaps(self, spark: SparkSession) -> DataFrame:
        """Return the missing value count of each retained column that has any, with the total across columns."""
        total_missing = sum(self.n_missing.values())
        records = [(name, n, total_missing) for name, n in self.n_missing.items() if n]
        return create_small_df(
            spark, records, "column_name string, n_missing bigint, total_missing bigint"
        )


def _profile_aggs(df: DataFrame, droppable_cols: Sequence[str]) -> list[Column]:
    """Return partial aggregates that can be computed per group and merged into a profile of all of `df`."""
    return [
        F.count("*").alias("n"),
        *[
            F.count(present(df, name)).alias(f"present{i}")
            for i, name in enumerate(df.columns)
        ],
        *[
            F.min(present(df, name)).alias(f"low{i}")
            for i, name in enumerate(droppable_cols)
        ],
        *[
            F.max(present(df, name)).alias(f"high{i}")
            for i, name in enumerate(droppable_cols)
        ],
    ]


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-missing values per column.

    Each column is scanned separately, because a single aggregation would expand every row once per column.
    """
    count_dfs = [
        df.agg(
            F.lit(name).alias("column_name"),
            F.count_distinct(present(df, name)).alias("n_distinct"),
        )
        for name in columns
    ]
    return reduce(DataFrame.union, count_dfs)


def category_drift(
    history_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each category's count and percentage in the history and the feed, with status 'new', 'gone' or 'known'."""
    combined_df = history_df.select(*columns, F.lit(False).alias("in_feed")).union(
        feed_df.select(*columns, F.lit(True))
    )
    in_feed = F.col("in_feed")
    n_history = F.col("n_history")
    n_feed = F.col("n_feed")
    counts = materialize(
        cells(fill_missing_categories(combined_df, columns), columns, keep=["in_feed"])
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~in_feed).alias("n_history"), F.count_if(in_feed).alias("n_feed")
        ),
        history_rows=F.sum(n_history) / len(columns),
        feed_rows=F.sum(n_feed) / len(columns),
    )
    return counts.rows.withColumns(
        {
            "history_pct": percent(n_history, F.lit(counts.totals["history_rows"])),
            "feed_pct": percent(n_feed, F.lit(counts.totals["feed_rows"])),
            "status": F.when(n_history == 0, "new")
            .when(n_feed == 0, "gone")
            .otherwise("known"),
        }
    )
