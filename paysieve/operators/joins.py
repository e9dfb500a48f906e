"""Skew-tolerant joins.

A table whose measured size is within the broadcast threshold is broadcast to avoid a shuffle. Otherwise both sides
are shuffled, and hot keys are salted across a number of tasks proportional to the rows they produce.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named, unique_column_name
from paysieve.operators.measured import SizedTable, materialize
from paysieve.session import broadcast_bytes, compute_task_count, get_max_task_rows

_HASH_SLOTS = 16_384
# Hot keys are broadcast, so cap how many are salted. Any key beyond the cap has less than a millionth of the work.
_MAX_HOT_KEYS = 1_000_000


def lookup_join(
    df: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    unique: bool = False,
    may_broadcast: bool = True,
    n_buckets: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup `table` with at most one row per join key, preserving the column order of `df`.

    Args:
        keys_from: the first input in a chain of lookup joins. Hot keys are detected on it to avoid recomputing the
            earlier joins.
        unique: whether `df` is known to have no frequent keys either, which skips hot key detection.
        may_broadcast: set to False if `table` is about as large as `df`, where a broadcast would save little.
        n_buckets: the bucket count, if `df` is bucketed by a `unique` key; `table` is partitioned to match.
    """
    if may_broadcast and table.is_small:
        joined_df = df.join(F.broadcast(table.rows), list(on), how)
    else:
        salter = (
            _KeySalter()
            if unique
            else _KeySalter.measure(df if keys_from is None else keys_from, on)
        )
        lookup_df = salter.replicate(table.rows).hint(
            _choose_join_strategy(table, n_buckets)
        )
        joined_df = (
            salter.sprinkle(df)
            .join(lookup_df, [*on, *salter.columns], how)
            .drop(*salter.columns)
        )
    output_cols = list(dict.fromkeys([*df.columns, *joined_df.columns]))
    return (
        joined_df
        if output_cols == joined_df.columns
        else joined_df.select(*[named(name) for name in output_cols])
    )


def partition_by_key(
    df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition `df` by key, returning rows with potentially hot keys separately and unshuffled (None if none).

    Aggregations and windows that include the key need no further shuffle of the first DataFrame.
    """
    spark = df.sparkSession
    slot = F.pmod(_key_hash(df, on), F.lit(_HASH_SLOTS))
    slot_counts = dict(df.groupBy(slot).count().collect())
    max_rows = get_max_task_rows(spark)
    n_tasks = compute_task_count(spark, sum(slot_counts.values()))
    hot_slots = [slot_id for slot_id, count in slot_counts.items() if count > max_rows]
    regular_df, hot_df = (
        (df.where(~slot.isin(hot_slots)), df.where(slot.isin(hot_slots)))
        if hot_slots
        else (df, None)
    )
    return regular_df.repartition(n_tasks, *map(named, on)), hot_df


def many_to_many_join(df: DataFrame, other: SizedTable, on: Sequence[str]) -> DataFrame:
    """Inner join two tables that may both have duplicate or hot keys.

    A key with too many output rows for one task is salted on both sides, forming a grid that is spread across tasks.
    """
    spark, key = df.sparkSession, _key_hash(df, on)
    grids = _compute_salt_grids(
        df.groupBy(key.alias("_key")).count(),
        other.rows.groupBy(key.alias("_key")).count(),
    )
    if grids.n_rows == 0:
        return df.join(
            F.broadcast(other.rows) if other.is_small else other.rows.hint("merge"),
            list(on),
        )
    left_salter, right_salter = (
        _KeySalter(f"_{side}_salt", key, grids.renamed(_key="_key", _fan_out=side))
        for side in ("ours", "theirs")
    )
    join_keys = [*on, left_salter.name, right_salter.name]
    n_tasks = max(
        compute_task_count(spark, grids.totals["work"]),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Set the partition count explicitly: AQE coalesces by input size, which is a poor predictor of the output size.
    left_df = right_salter.replicate(left_salter.scatter(df)).repartition(
        n_tasks, *map(named, join_keys)
    )
    right_df = left_salter.replicate(right_salter.scatter(other.rows)).repartition(
        n_tasks, *map(named, join_keys)
    )
    return left_df.join(right_df.hint("merge"), join_keys).drop(
        left_salter.name, right_salter.name
    )


def _compute_salt_grids(
    left_counts_df: DataFrame, right_counts_df: DataFrame
) -> SizedTable:
    """Return the number of left and right salt values for each key with too many output rows for one task."""
    max_rows = get_max_task_rows(left_counts_df.sparkSession)
    counts_df = left_counts_df.toDF("_key", "n_ours").join(
        right_counts_df.toDF("_key", "n_theirs"), "_key"
    )
    n_left = F.col("n_ours").cast("double")
    n_right = F.col("n_theirs").cast("double")

    def compute_fan_out(n_rows: Column, n_matches: Column) -> Column:
        return F.ceil(
            n_rows / F.greatest(F.lit(math.sqrt(max_rows)), max_rows / n_matches)
        ).cast("int")

    grids_df = counts_df.where(n_left * n_right > max_rows).withColumns(
        {
            "ours": compute_fan_out(n_left, n_right),
            "theirs": compute_fan_out(n_right, n_left),
        }
    )
    return _select_hot_keys(grids_df, n_left * n_right)


def _select_hot_keys(keys_df: DataFrame, cost: Column) -> SizedTable:
    """Materialize the top `_MAX_HOT_KEYS` keys by `cost`, recording their total cost as the `work` metric."""
    hot = materialize(keys_df, work=F.sum(cost).cast("bigint"))
    return (
        hot
        if hot.n_rows <= _MAX_HOT_KEYS
        else _select_hot_keys(hot.rows.orderBy(cost.desc()).limit(_MAX_HOT_KEYS), cost)
    )


class CachedLookupJoin:
    """Context manager for repeatedly joining the same rows to different lookup tables; see `lookup_join`.

    The rows are salted, shuffled and sorted once and then cached, so each iteration shuffles only its lookup table.
    Lost cache blocks are recomputed from the materialized source.
    """

    def __init__(self, source: SizedTable, on: Sequence[str]):
        spark = source.rows.sparkSession
        self._on = on
        self._salt = (
            _KeySalter.measure(source.rows, on)
            if source.n_rows > get_max_task_rows(spark)
            else _KeySalter()
        )
        keys = [named(name) for name in (*on, *self._salt.columns)]
        n_tasks = compute_task_count(spark, source.n_rows)
        self._placed = (
            self._salt.sprinkle(source.rows)
            .repartition(n_tasks, *keys)
            .sortWithinPartitions(*keys)
        )
        self.rows = self._placed.drop(*self._salt.columns)

    def __enter__(self) -> CachedLookupJoin:
        self._placed.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._placed.unpersist()

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    def where(self, condition: Column) -> CachedLookupJoin:
        """Return a filtered view that reuses the cached partitions."""
        filtered = copy.copy(self)
        filtered._placed, filtered.rows = self._placed.where(
            condition
        ), self.rows.where(condition)
        return filtered

    def gather(self) -> tuple[DataFrame, DataFrame | None]:
        """Apply `partition_by_key`. Without hot keys, the rows are already partitioned and are returned as is."""
        return (
            partition_by_key(self.rows, self._on)
            if self._salt.hot
            else (self.rows, None)
        )

    def join(self, table: SizedTable, how: str = "inner") -> DataFrame:
        """Join the cached rows to the lookup `table`, keeping only matched rows by default."""
        if table.is_small:
            return lookup_join(self.rows, table, self._on, how)
        lookup_df = self._salt.replicate(table.rows).hint("merge")
        return self._placed.join(lookup_df, [*self._on, *self._salt.columns], how).drop(
            *self._salt.columns
        )


def _choose_join_strategy(table: SizedTable, n_tasks: int | None) -> str:
    """Choose a shuffle hash join if the table's partitions are known to be small, to avoid sorting the other side."""
    spark = table.rows.sparkSession
    bytes_per_task = table.n_bytes / (
        n_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return "shuffle_hash" if bytes_per_task <= broadcast_bytes(spark) else "merge"


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to its types in `df` because hashes match across sides only if the types do."""
    return F.xxhash64(*[named(key).cast(df.schema[key].dataType) for key in on])


@dataclass(frozen=True)
class _KeySalter:
    """Salts the hot keys on one side of a join and replicates only the matching rows on the other side.

    Attributes:
        hot: the hash (`_key`) and number of salt values (`_fan_out`) of each hot key; None if there are no hot
            keys.
    """

    name: str = "_salt"
    key: Column | None = None
    hot: SizedTable | None = None

    @classmethod
    def measure(cls, df: DataFrame, on: Sequence[str]) -> _KeySalter:
        """Detect hot keys: count by fixed hash slots to keep the shuffle small, then by key within hot slots only."""
        max_rows = get_max_task_rows(df.sparkSession)
        key = _key_hash(df, on)
        slot = F.pmod(key, F.lit(_HASH_SLOTS))
        hot_slots = [
            slot_id
            for slot_id, _ in df.groupBy(slot)
            .count()
            .where(F.col("count") > max_rows)
            .collect()
        ]
        if not hot_slots:
            return cls()
        counts_df = (
            df.where(slot.isin(hot_slots))
            .groupBy(key.alias("_key"))
            .count()
            .where(F.col("count") > max_rows)
        )
        fan_out = F.ceil(F.col("count") / max_rows).cast("int").alias("_fan_out")
        hot_keys = _select_hot_keys(counts_df, F.col("count")).select("_key", fan_out)
        return (
            cls(unique_column_name(df, "_salt"), key, hot_keys)
            if hot_keys.n_rows
            else cls()
        )

    @property
    def columns(self) -> list[str]:
        """The salt column name as a list, which is empty if there are no hot keys."""
        return [self.name] if self.hot else []

    def sprinkle(self, df: DataFrame) -> DataFrame:
        """Salt each row by partition ID, which spreads even identical rows and is reproducible on task retry."""
        return self._add(df, F.spark_partition_id() % self._fan_out)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Like `sprinkle`, but also hash the row content to spread rows from the same partition."""
        hashable_cols = [
            named(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        return self._add(
            df, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), self._fan_out)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other join side once per salt value of its key."""
        return self._add(df, F.explode(F.sequence(F.lit(0), self._fan_out - 1)))

    @property
    def _fan_out(self) -> Column:
        return F.coalesce(F.col(self.name)["_fan_out"], F.lit(1))

    def _add(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add the salt column. It temporarily holds the hot key struct, to avoid column name collisions with `df`."""
        if not self.hot:
            return df
        hot_keys_df = self.hot.rows.select(
            F.struct("_key", "_fan_out").alias(self.name)
        )
        return df.join(
            F.broadcast(hot_keys_df), self.key == F.col(self.name)["_key"], "left"
        ).withColumn(self.name, salt)
