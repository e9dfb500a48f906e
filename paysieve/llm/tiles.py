"""Tile selection and pruning for the blocked matrix product in the Jaccard similarity join.

A cluster of m near-duplicates fills m / 512 blocks and (m / 512)^2 tiles, but pairs that are already connected need
not be compared. The diagonal tiles are therefore computed first, each including its cluster's most representative
row, which connects most clusters while shuffling each row only once. After that, a row is sent only to tiles where it
may match a row from another component.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import integer_divide
from paysieve.graph.components import connected_components
from paysieve.llm import incidence
from paysieve.llm.batches import map_groups
from paysieve.operators.joins import lookup_join, many_to_many_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.session import compute_task_count

BLOCK_ROWS = 512
BLOCK_ENTRIES = 1 << 19


class TiledProduct:
    """A tiled similarity self-join of `rows`, which have a `doc`, its `columns`, their count `size`, and `copies`."""

    def __init__(self, rows: DataFrame, threshold: Fraction, block_rows: int):
        self._rows, self._bound = rows, threshold
        self._leading = _prefix_filter_entries(rows, threshold)
        self._blocks = _assign_blocks(_assign_home_columns(self._leading, block_rows))

    def components(self) -> SizedTable:
        """Return each linked `doc` with its `component`, the smallest doc ID reachable from it."""
        initial_components = _resolve_components(
            self._multiply(self._diagonal_visits()).rows
        )
        entries = self._unsettled_entries(initial_components)
        if (
            entries.n_rows
            and (
                links := self._multiply(
                    _find_candidate_blocks(_reblock_by_majority(entries.rows))
                )
            ).n_rows
        ):
            return _resolve_components(
                links.rows["doc", "root"].union(initial_components.rows)
            )
        return initial_components

    def counted_components(self) -> SizedTable:
        """Return `components` plus `n_links`, which requires computing every tile that may contain a link."""
        entries = lookup_join(
            self._leading, self._blocks, ["doc"], "inner", unique=True
        )
        links = self._multiply(
            _find_candidate_blocks(
                entries.withColumns(
                    {"component": F.col("doc"), "in_majority": F.lit(False)}
                )
            )
        )
        counts = links.rows.groupBy("doc").agg(F.sum("n_links").alias("n_links"))
        return materialize_as_parquet(
            lookup_join(counts, _resolve_components(links.rows), ["doc"], unique=True)
        )

    def _diagonal_visits(self) -> DataFrame:
        """Assign rows to their diagonal tiles, replicating each cluster's representative to all of its blocks.

        Near-duplicates may each match the original but not one another, so every block must be compared with it.
        """
        most_typical = F.max(F.struct("typicality", "doc"))["doc"].alias("doc")
        representatives = self._leading.groupBy(F.col("column").alias("home")).agg(
            most_typical, F.count("*").alias("n_rows")
        )
        representatives = materialize_as_parquet(representatives.where("n_rows > 1"))
        replicas = lookup_join(
            self._blocks.rows["home", "block"].distinct(),
            representatives,
            ["home"],
            "inner",
        )
        assignments = (
            self._blocks.rows["doc", "block"].union(replicas["doc", "block"]).distinct()
        )
        return assignments.withColumn("other", F.col("block"))

    def _unsettled_entries(self, components: SizedTable) -> SizedTable:
        """Return the prefix entries of columns whose rows span multiple components and multiple diagonal tiles.

        `in_majority` flags entries from the component with the most rows in that column.
        """
        entries = lookup_join(
            self._leading, self._blocks, ["doc"], "inner", unique=True
        )
        entries = lookup_join(entries, components, ["doc"], unique=True)
        entries = entries.withColumn("component", F.coalesce("component", "doc"))
        component_stats = entries.groupBy("column", "component").agg(
            F.count("*").alias("n_rows"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        column_stats = component_stats.groupBy("column").agg(
            F.max(F.struct("n_rows", "component"))["component"].alias("majority"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_unsettled"),
        )
        entries = lookup_join(
            entries,
            materialize_as_parquet(column_stats.where("is_unsettled")),
            ["column"],
            "inner",
        )
        entries = entries.withColumn(
            "in_majority", F.col("component") == F.col("majority")
        )
        return materialize_as_parquet(
            entries.drop("block", "typicality", "majority", "is_unsettled")
        )

    def _multiply(self, assignments: DataFrame) -> SizedTable:
        """Shuffle each `doc` to its (`block`, `other`) tile and compute links. Each row pair is in exactly one tile."""
        assignments = materialize_as_parquet(assignments)
        tiles = many_to_many_join(self._rows, assignments, ["doc"])
        n_tasks = compute_task_count(
            tiles.sparkSession, tiles.agg(F.sum("size")).first()[0] or 0
        )
        tiles = tiles.withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        multiply = partial(incidence.link_tiles, threshold=self._bound)
        links = map_groups(
            tiles,
            ["low_block", "high_block"],
            multiply,
            incidence.LINK_SCHEMA,
            ["block"],
            n_tasks,
        )
        return materialize_as_parquet(links)


def _prefix_filter_entries(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each row's prefix-filter entries, with the `largest` size that a matching row could have.

    Given the first column that two rows share, their overlap is at most either row's `rest`, its number of entries
    from that column on. A row's `typicality` is the mean document frequency of its columns, counting unshared ones as 0.
    """
    entries = rows.select("doc", "size", F.explode("columns").alias("column"))
    frequencies = materialize_as_parquet(
        entries.groupBy("column").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("doc").orderBy(
        F.desc("count"), F.desc("column")
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = lookup_join(
        entries, frequencies, ["column"], "inner", may_broadcast=False
    ).withColumns(
        {
            "rest": F.row_number().over(frequency_window),
            "typicality": F.sum("count").over(doc_window) / F.col("size"),
        }
    )
    p = threshold.numerator
    q = threshold.denominator
    n_remaining = F.col("rest").cast("bigint")
    max_match_size = integer_divide(n_remaining * (p + q), F.lit(p)) - F.col("size")
    prefix_entries = ranked.where(q * n_remaining >= p * F.col("size")).withColumn(
        "largest", max_match_size
    )
    materialized = materialize_as_parquet(
        prefix_entries.select("doc", "size", "column", "largest", "typicality")
    )
    frequencies.release()
    return materialized.rows


def _assign_home_columns(prefix_entries: DataFrame, block_rows: int) -> DataFrame:
    """Return each row's `home` (its most frequent prefix column) and `weight` (the fraction of a block it fills)."""
    frequencies = materialize_as_parquet(
        prefix_entries.groupBy("column").count().where("count > 1")
    )
    weight = F.least(
        F.greatest(F.max("size") / BLOCK_ENTRIES, F.lit(1 / block_rows)), F.lit(1.0)
    )
    rows = lookup_join(prefix_entries, frequencies, ["column"], "inner").groupBy("doc")
    return rows.agg(
        F.max(F.struct("count", "column"))["column"].alias("home"),
        weight.alias("weight"),
    )


def _assign_blocks(homes: DataFrame) -> SizedTable:
    """Add each row's `block`. Rows with the same `home` are salted across as many blocks as their total weight needs."""
    homes = materialize_as_parquet(homes).rows
    oversized_homes = (
        homes.groupBy("home")
        .agg(F.ceil(F.sum("weight")).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    block = F.xxhash64(
        "home", F.pmod(F.xxhash64("doc"), F.coalesce("n_blocks", F.lit(1)))
    )
    with_block_counts = lookup_join(
        homes, materialize_as_parquet(oversized_homes), ["home"]
    )
    return materialize_as_parquet(
        with_block_counts.withColumn("block", block).drop("n_blocks")
    )


def _reblock_by_majority(entries: DataFrame) -> DataFrame:
    """Reassign blocks, separating the rows in their home column's majority component from the rest.

    Otherwise, a few minority rows in each of a cluster's blocks would replicate the whole cluster to every block.
    """
    in_home_majority = F.bool_or(
        F.col("in_majority") & (F.col("column") == F.col("home"))
    ).alias("is_insider")
    rows = entries.groupBy("doc", "home", "weight").agg(in_home_majority)
    blocks = _assign_blocks(
        rows.select("doc", F.xxhash64("home", "is_insider").alias("home"), "weight")
    )
    return lookup_join(entries, blocks.select("doc", "block"), ["doc"], unique=True)


def _find_candidate_blocks(entries: DataFrame) -> DataFrame:
    """Pair each `doc` and `block` with every `other` block that may contain a match from another `component`.

    Two `in_majority` entries are never joined, which keeps the join linear in the cluster size.
    """
    block_stats = entries.groupBy(
        "column",
        F.col("in_majority").alias("of_majority"),
        F.col("block").alias("other"),
    ).agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        ),
        F.min("size").alias("other_size"),
        F.max("largest").alias("other_largest"),
    )
    probe_flags = F.when(F.col("in_majority"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = entries.withColumn("of_majority", F.explode(probe_flags))
    candidates = many_to_many_join(
        probes, materialize_as_parquet(block_stats), ["column", "of_majority"]
    )
    sizes_compatible = (F.col("other_size") <= F.col("largest")) & (
        F.col("size") <= F.col("other_largest")
    )
    has_other_component = ~F.col("only_component").eqNullSafe(F.col("component"))
    return candidates.where(sizes_compatible & has_other_component)[
        "doc", "block", "other"
    ].distinct()


def _resolve_components(links: DataFrame) -> SizedTable:
    """Return each `doc` with its `component`, given the smallest `root` it reaches in each of its tiles.

    Each tile has already contracted its own links, so connected components only runs on the much smaller, often empty,
    graph of roots that are bridged by a shared document.
    """
    roots = links.groupBy("doc").agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    is_bridge = F.col("lowest") < F.col("highest")
    roots = materialize_as_parquet(roots, n_bridges=F.count_if(is_bridge))
    if not roots.totals["n_bridges"]:
        return roots.renamed(doc="doc", component="lowest")
    bridges = lookup_join(links, roots.where(is_bridge), ["doc"], "inner").where(
        "root > lowest"
    )
    groups = materialize_as_parquet(
        connected_components(bridges.selectExpr("lowest AS a", "root AS b"))
    )
    component_ids = groups.bounding(
        groups.rows.groupBy("group").agg(F.min("node").alias("component"))
    )
    root_mapping = groups.bounding(
        lookup_join(groups.rows, component_ids, ["group"]).selectExpr(
            "node AS lowest", "component"
        )
    )
    component = F.coalesce("component", "lowest").alias("component")
    return materialize_as_parquet(
        lookup_join(roots.rows, root_mapping, ["lowest"]).select("doc", component)
    )
