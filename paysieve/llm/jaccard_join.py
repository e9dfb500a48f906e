"""An exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix and its transpose.

Entry (x, y) of the product is the overlap of two documents. Bounds derived from the set sizes determine which rows
and tiles can contain a similar pair, and only those are computed:

1. Identical sets are deduplicated to one representative row.
2. A row is pruned if so many of its n-grams are unique to it that the rest cannot reach the threshold.
3. Prefix filtering: with columns sorted from rare to frequent, similar rows must share a column in their prefixes.
4. Rows are blocked by their most frequent prefix column, and are sent to a tile only if they overlap its other block.
5. Each tile is multiplied in a task, which returns one row per document instead of the pairs.
6. Tiles whose rows are already connected are skipped; see `tiles`.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import incidence
from paysieve.llm.batches import map_groups, map_text_batches
from paysieve.llm.corpus import Corpus
from paysieve.llm.tiles import BLOCK_ROWS, TiledProduct
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.session import compute_task_count

# A task needs about 60 bytes of memory per entry in the column block it is processing.
COLUMN_BLOCK_ENTRIES = 1 << 20

_SET_KEY = ["size", "set_hash", "set_check"]


def cluster_similar(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    *,
    within_column: str | None = None,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept` to every row.

    A document's shingle set holds its distinct `n`-word sequences, with A-Z lowercased; a shorter document forms a
    single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, compared using integer
    arithmetic. `component_id` is the smallest id in the connected component, and `kept` is true only for that row.

    Texts that are null or have no words get an empty set and no links; other duplicate rows are linked to each other.
    Very long texts are compared in full, and null ids sort last. Empty input returns no rows, and input columns with
    the same names as the added ones are overwritten.

    Args:
        within_column: only compare rows with the same value in this column, such as a language or a crawl. Nulls form
            their own group. All groups are processed in a single pass, and their sizes may be heavily skewed.
        count_links: also add `n_links`. The components are unchanged, but every pair in a cluster of distinct
            near-duplicates must then be compared, so the shuffle grows quadratically with the cluster size.
        block_rows: the expected number of rows per block for short documents; longer documents get smaller blocks.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n must be at least 1, and the threshold above 0 and at most 1."
        )
    corpus = Corpus.of(docs, id_column, text_column)
    shingler = incidence.Shingler(n)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    output_columns = ["n_shingles", *["n_links"] * count_links, "component_id", "kept"]
    shift = (
        F.xxhash64(corpus.column(within_column))
        if within_column
        else F.lit(0).cast("bigint")
    )
    input_columns = [F.col("doc"), corpus.text.alias("text"), shift.alias("shift")]

    def assign_components() -> DataFrame:
        members = _group_equal_sets(corpus.rows.select(input_columns), shingler)
        product = TiledProduct(
            _filter_candidate_rows(
                corpus, input_columns, members, shingler, min_similarity
            ).rows,
            min_similarity,
            block_rows,
        )
        components = (
            product.counted_components() if count_links else product.components()
        )
        labeled = lookup_join(
            members.rows,
            components.bounding(components.rows.withColumnRenamed("doc", "leader")),
            ["leader"],
        )
        labeled = labeled.withColumns(
            {
                "n_shingles": F.col("size"),
                "component": F.coalesce("component", "leader"),
            }
        )
        if count_links:
            labeled = labeled.withColumn(
                "n_links", F.zeroifnull("n_links") + F.col("copies") - 1
            )
        # If `kept` were derived after the join, a filter on it would become a join key and shuffle the texts again.
        labeled = labeled.withColumn("kept", F.col("component") == F.col("doc"))
        return corpus.with_ids(labeled, "component", "component_id").select(
            "doc", *output_columns
        )

    return corpus.restore(
        corpus.decided(assign_components),
        {name: F.col(name) for name in output_columns},
    )


def _group_equal_sets(texts: DataFrame, shingler: incidence.Shingler) -> SizedTable:
    """Return each `doc` with its shingle set's `size`, representative (`leader`) and document count (`copies`)."""
    summaries = materialize_as_parquet(
        map_text_batches(texts, shingler.summaries, incidence.SUMMARY_SCHEMA)
    ).rows
    groups = (
        summaries.where("size > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min("doc").alias("leader"), F.count("*").alias("copies"))
    )
    members = lookup_join(
        summaries, materialize_as_parquet(groups.where("copies > 1")), _SET_KEY
    ).select(
        "doc",
        "size",
        F.coalesce("leader", "doc").alias("leader"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    return materialize_as_parquet(
        members, n_entries=F.sum(F.when(F.col("doc") == F.col("leader"), F.col("size")))
    )


def _filter_candidate_rows(
    corpus: Corpus,
    input_columns: list[Column],
    members: SizedTable,
    shingler: incidence.Shingler,
    min_similarity: Fraction,
) -> SizedTable:
    """Return `columns`, `size` and `copies` for representatives with enough shared n-grams to meet `min_similarity`."""
    duplicates = materialize_as_parquet(
        members.rows.where("doc != leader").select("doc")
    )
    texts = corpus.join(duplicates, "left_anti", again=True).select(input_columns)
    unique_counts = _count_unique_columns(
        texts, shingler, members.totals["n_entries"] or 0
    )
    representatives = members.rows.where("doc = leader AND size > 0").select(
        "doc", "size", "copies"
    )
    representatives = representatives.join(unique_counts.hint("merge"), "doc", "left")
    n_shared = F.col("size") - F.coalesce("n_private", F.lit(0))
    candidates = representatives.where(
        min_similarity.denominator * n_shared
        >= min_similarity.numerator * F.col("size")
    ).drop("n_private")
    candidates = materialize_as_parquet(candidates)
    texts = corpus.join(candidates, "left_semi", again=True).select(input_columns)
    rows = map_text_batches(texts, shingler.rows, incidence.ROW_SCHEMA)
    return materialize_as_parquet(lookup_join(rows, candidates, ["doc"], unique=True))


def _count_unique_columns(
    texts: DataFrame, shingler: incidence.Shingler, n_entries: int
) -> DataFrame:
    """Count the columns unique to each row as `n_private`, shuffling packed blocks by column and then back by row."""
    spark = texts.sparkSession
    n_blocks = max(
        math.ceil(n_entries / COLUMN_BLOCK_ENTRIES),
        spark.sparkContext.defaultParallelism,
    )
    n_tasks = min(n_blocks, compute_task_count(spark, n_entries))
    blocks = map_text_batches(
        texts,
        partial(shingler.column_blocks, n_blocks=n_blocks),
        incidence.COLUMN_BLOCK_SCHEMA,
    )
    count_per_block = partial(incidence.tally_private_columns, n_blocks=n_blocks)
    partial_counts = map_groups(
        blocks,
        ["column_block"],
        count_per_block,
        incidence.COUNTS_SCHEMA,
        n_tasks=n_tasks,
    )
    return map_groups(
        partial_counts,
        ["row_block"],
        incidence.add_up_tallies,
        incidence.UNIQUE_COUNT_SCHEMA,
    )
