"""Materialized intermediate results that survive executor loss and carry size statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from paysieve.functions.columns import named
from paysieve.session import broadcast_bytes, get_shared_folder
from paysieve.sources.folders import ScratchFolder

_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    NullType,
)
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with upper bounds on its size, measured during materialization.

    These bounds, rather than estimates, determine whether to broadcast a table or sort a group in a single task.

    Attributes:
        variable_bytes: the total size of strings, arrays and other variable-length values.
        totals: additional aggregate metrics requested at materialization.
        files: the scratch folder that holds the materialized data.
    """

    rows: DataFrame
    n_rows: int
    variable_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)
    files: ScratchFolder | None = None

    @property
    def n_bytes(self) -> int:
        fields = self.rows.schema.fields
        all_fixed_width = all(
            isinstance(f.dataType, _FIXED_WIDTH_TYPES) for f in fields
        )
        return self.n_rows * _WORD_BYTES * (len(fields) + 1) + (
            0 if all_fixed_width else self.variable_bytes
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= broadcast_bytes(self.rows.sparkSession)

    def release(self) -> None:
        """Delete the backing files. Call only after all downstream results have been materialized."""
        if self.files:
            self.files.remove()

    def bounding(self, rows: DataFrame) -> SizedTable:
        """Reuse these size bounds for `rows`, which must have no more rows or variable-length data than this table."""
        return replace(self, rows=rows)

    def select(self, *columns: Column | str) -> SizedTable:
        return self.bounding(self.rows.select(*columns))

    def where(self, condition: Column) -> SizedTable:
        return self.bounding(self.rows.where(condition))

    def part(self, column: str, value: str) -> SizedTable:
        """Return the rows where `column` equals `value`, with their own size bounds; see `materialize_partitioned`."""
        n_rows = self.totals[f"rows of {value}"]
        variable_bytes = self.totals[f"bytes of {value}"]
        return SizedTable(
            self.rows.where(F.col(column) == value), n_rows, variable_bytes or 0
        )

    def renamed(self, /, **aliases: str) -> SizedTable:
        """Select and rename columns, given as `new_name="source_column"`."""
        return self.select(
            *[F.col(source).alias(name) for name, source in aliases.items()]
        )


def materialize(rows: DataFrame, /, **metrics: Column) -> SizedTable:
    """Checkpoint `rows` to the shared folder, computing the aggregates in `metrics` in the same pass."""
    get_shared_folder(rows.sparkSession)
    observed_df, observation = _observe_size_metrics(rows, metrics)
    checkpointed_df = observed_df.checkpoint()
    return _build_sized_table(
        checkpointed_df, observation, ScratchFolder.of_checkpoint(checkpointed_df)
    )


def materialize_partitioned(
    rows: DataFrame, column: str, values: Iterable[str], /, **metrics: Column
) -> SizedTable:
    """Like `materialize`, but also record sizes per value, so a small subset of a large table can be broadcast."""
    for value in values:
        metrics[f"rows of {value}"] = F.count_if(F.col(column) == value)
        metrics[f"bytes of {value}"] = F.sum(
            F.when(F.col(column) == value, _variable_bytes(rows))
        )
    return materialize(rows, **metrics)


def materialize_as_parquet(rows: DataFrame, /, **metrics: Column) -> SizedTable:
    """Like `materialize`, but write Parquet instead of a checkpoint.

    Use it when later passes benefit from column pruning, and for iterative self-joins: a checkpoint inherits the
    optimizer's size estimate, whose number of digits would multiply with every iteration.
    """
    observed_df, observation = _observe_size_metrics(rows, metrics)
    folder = ScratchFolder.create(rows.sparkSession)
    return _build_sized_table(folder.write("rows", observed_df), observation, folder)


def materialize_for_scans(rows: DataFrame) -> DataFrame:
    """Like `materialize_as_parquet`, but skip size metrics and column statistics for a large, scan-only table."""
    folder = ScratchFolder.create(rows.sparkSession)
    rows.write.options(**_NO_STATISTICS_OPTIONS).parquet((folder / "rows").path)
    return folder.read("rows", rows.schema)


def _variable_bytes(rows: DataFrame) -> Column:
    """Return the total size in bytes of each row's variable-length values."""
    variable_fields = [
        f for f in rows.schema if not isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    sizes = [
        F.coalesce(_length(named(f.name), f.dataType), F.lit(0))
        for f in variable_fields
    ]
    return sum(sizes, F.lit(0).cast("bigint"))


def _length(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return _WORD_BYTES * (1 + F.array_size(value))
    # Each element of a nested value takes one word in memory and at least two characters when cast to a string.
    return _WORD_BYTES // 2 * F.octet_length(value.cast("string"))


def _observe_size_metrics(
    rows: DataFrame, extra_metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = {
        "_n_rows": F.count("*"),
        "_variable_bytes": F.sum(_variable_bytes(rows)),
        **extra_metrics,
    }
    return (
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def _build_sized_table(
    materialized_df: DataFrame, observation: Observation, folder: ScratchFolder
) -> SizedTable:
    metrics = dict(observation.get)
    return SizedTable(
        materialized_df,
        metrics.pop("_n_rows"),
        metrics.pop("_variable_bytes") or 0,
        metrics,
        folder,
    )
