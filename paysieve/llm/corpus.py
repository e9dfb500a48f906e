"""The normalized representation of an input document table that the operators work on."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.operators.running import add_row_number
from paysieve.sources.folders import ScratchFolder, scratch_scope


@dataclass
class Corpus:
    """The input rows, each with a unique integer key `doc` that increases with its id.

    Operators compute their results in narrow tables keyed by `doc` and join them back to the texts. This class
    gives them all the same handling of edge cases:

    - Every row is a separate document, even if its id is null or duplicated. Null ids sort last, and rows with
      equal ids are ordered by their content.
    - Null text is treated as an empty string.
    - Input columns are passed through, whatever their names. A result column replaces one of the same name.

    Attributes:
        rows: `doc`, plus the input columns under positional names that cannot collide with intermediate columns.
        n_splits: the number of partitions in which Spark reads the input table.
        names: the original names of the input columns.
        renumbered: whether `doc` differs from the id.
        n_buckets: the bucket count, set once `rows` has been replaced by a copy bucketed by `doc`.
        buckets: the folder that holds the bucketed copy.
    """

    rows: DataFrame
    n_rows: int
    n_splits: int
    names: Sequence[str]
    id_column: str
    text_column: str
    renumbered: bool
    n_buckets: int | None = None
    buckets: ScratchFolder | None = None

    @classmethod
    def of(cls, docs: DataFrame, id_column: str, text_column: str) -> Corpus:
        """Build a corpus. Unique integer ids are used as is; any other ids require a sort and a materialized copy."""
        df = docs.toDF(*map(_positional_column_name, range(len(docs.columns))))
        internal_id_column = _positional_column_name(docs.columns.index(id_column))
        ids = df.select(internal_id_column, F.spark_partition_id().alias("split"))
        n_rows, n_ids, max_partition_id = ids.agg(
            F.count("*"), F.count_distinct(internal_id_column), F.max("split")
        ).first()
        renumbered = n_ids < n_rows or not isinstance(
            df.schema[internal_id_column].dataType, IntegralType
        )
        if renumbered:
            df = _assign_doc_numbers(df, internal_id_column, n_rows)
        else:
            df = df.withColumn("doc", F.col(internal_id_column).cast("bigint"))
        return cls(
            df,
            n_rows,
            (max_partition_id or 0) + 1,
            docs.columns,
            id_column,
            text_column,
            renumbered,
        )

    def column(self, name: str) -> Column:
        """Return the column of `rows` whose original name is `name`."""
        return F.col(_positional_column_name(self.names.index(name)))

    @property
    def id(self) -> Column:
        return self.column(self.id_column)

    @property
    def text(self) -> Column:
        return F.coalesce(self.column(self.text_column).cast("string"), F.lit(""))

    @property
    def texts(self) -> DataFrame:
        """A projection of `doc` and `text`."""
        return self.rows.select("doc", self.text.alias("text"))

    def join(
        self, results: SizedTable, how: str = "left", *, again: bool = False
    ) -> DataFrame:
        """Join `rows` to a table with at most one row per `doc`.

        Args:
            again: whether more joins will follow. If so, and this join has to shuffle the texts, they are stored in
                buckets of about one input partition each, so that later joins shuffle only their `results`.
        """
        if again and not self.n_buckets and not results.is_small:
            self._store_in_buckets()
        return lookup_join(
            self.rows, results, ["doc"], how, unique=True, n_buckets=self.n_buckets
        )

    def decided(self, compute_results: Callable[[], DataFrame]) -> DataFrame:
        """Join `rows` to the table returned by `compute_results`, and clean up its intermediate scratch data."""
        with scratch_scope() as retain:
            results = materialize_as_parquet(compute_results())
            for folder in filter(None, [results.files, self.buckets]):
                retain(folder)
        return self.join(results)

    def _store_in_buckets(self) -> None:
        spark = self.rows.sparkSession
        min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self.n_buckets, self.buckets = min(
            max(self.n_splits, min_buckets), max_buckets
        ), ScratchFolder.create(spark)
        self.rows = self.buckets.write_in_buckets(
            "rows", self.rows, "doc", self.n_buckets
        )

    def with_ids(self, df: DataFrame, doc_column: str, output_column: str) -> DataFrame:
        """Add `output_column` with the original id of the document whose `doc` key is in `doc_column`."""
        ids = self.rows.select(
            F.col("doc").alias(doc_column), self.id.alias(output_column)
        )
        if self.renumbered:
            return lookup_join(df, materialize_as_parquet(ids), [doc_column])
        return df.withColumn(
            output_column, F.col(doc_column).cast(ids.schema[output_column].dataType)
        )

    def restore(self, df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
        """Select the input columns of `df` under their original names, with `results` replacing or following them."""
        columns = {name: self.column(name) for name in self.names}
        result_names = {name.lower() for name in results}
        columns = {
            name: column
            for name, column in columns.items()
            if name in results or name.lower() not in result_names
        }
        return df.select(
            *[column.alias(name) for name, column in {**columns, **results}.items()]
        )


def _positional_column_name(position: int) -> str:
    return f"_column{position}"


def _assign_doc_numbers(df: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Add row numbers as `doc`. Duplicate rows need a tie-breaker, which is materialized so retries cannot change it."""
    tie_breakers = {
        "content": F.md5(F.to_json(F.struct(*df.columns))),
        "tie": F.monotonically_increasing_id(),
    }
    materialized = materialize_as_parquet(df.withColumns(tie_breakers))
    order = [F.asc_nulls_last(id_column), *tie_breakers]
    numbered = materialize_as_parquet(
        add_row_number(materialized.rows, "doc", by=[], order=order, n_rows=n_rows)
    )
    materialized.release()
    return numbered.rows.drop(*tie_breakers)
