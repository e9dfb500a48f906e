"""Exact substring deduplication using a suffix tree partitioned into subtrees that fit in memory."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paysieve.llm import suffix_tree
from paysieve.llm.batches import map_groups, map_text_batches
from paysieve.llm.corpus import Corpus
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize, materialize_as_parquet

SUBTREE_LEAVES = 25_000


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    subtree_leaves: int = SUBTREE_LEAVES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of `window` or more words that occurs more than once, within or across documents.

    All occurrences are removed, and duplicates are detected on the original input. Words must match exactly, but the
    whitespace between them may differ. Adds `n_words` and `n_removed`, both relative to the input text, and
    `removed_spans`: the maximal removed runs as half-open word index ranges [`start`, `end`).

    Null text stays null and has no words, and text shorter than the window is unchanged. Long texts are searched in
    full. Identical rows count as duplicates of each other. Empty input returns no rows, and existing columns with the
    same names as the added ones are overwritten.

    Args:
        subtree_leaves: the maximum number of suffixes per subtree. It bounds memory and does not affect the result.
    """
    if window < 1 or subtree_leaves < 1:
        raise ValueError("window and subtree_leaves must be at least 1.")
    corpus = Corpus.of(docs, id_column, text_column)
    anchor_words = math.ceil(window / 3)
    excess_duplicates = _find_excess_duplicates(corpus)
    leaves = _leaves(corpus, excess_duplicates, window, anchor_words)
    spans = materialize_as_parquet(
        _merge_spans(
            _find_repeated_ranges(leaves, window, anchor_words, subtree_leaves)
        )
    )
    leaves.release()
    duplicate_spans_df = lookup_join(
        excess_duplicates.rows,
        spans.renamed(first="doc", spans="spans"),
        ["first"],
        "inner",
    ).drop("first")
    spans = materialize_as_parquet(spans.rows.unionByName(duplicate_spans_df))

    has_text = corpus.column(text_column).isNotNull()
    joined_df = (
        corpus.join(spans)
        .withColumns({"text": corpus.text, "had_text": has_text})
        .drop(corpus.column(text_column))
    )
    deduplicated_df = map_text_batches(
        joined_df,
        suffix_tree.cut_spans,
        StructType([*joined_df.schema, StructField("n_words", LongType())]),
    )
    removed_spans = _spans_to_structs(F.coalesce("spans", F.array().cast("array<int>")))
    return corpus.restore(
        deduplicated_df,
        {
            text_column: F.when(F.col("had_text"), F.col("text")),
            "n_words": F.col("n_words"),
            "n_removed": F.aggregate(
                removed_spans,
                F.lit(0).cast("bigint"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "removed_spans": removed_spans,
        },
    )


def _find_excess_duplicates(corpus: Corpus) -> SizedTable:
    """Return all but two `doc`s from each group of identical texts, along with the group's `first` doc.

    Two copies are enough to detect every repeat. Texts are compared by SHA-256, which, unlike MD5, is collision
    resistant.
    """
    digests_df = materialize_as_parquet(
        corpus.rows.select("doc", F.unhex(F.sha2(corpus.text, 256)).alias("digest"))
    ).rows
    min_max_exprs = F.min("doc").alias("first"), F.max("doc").alias("last")
    groups_df = digests_df.groupBy("digest").agg(
        *min_max_exprs, F.count("*").alias("n")
    )
    duplicates_df = lookup_join(
        digests_df, materialize(groups_df.where("n > 2")), ["digest"], "inner"
    )
    return materialize(
        duplicates_df.where("doc NOT IN (first, last)").select("doc", "first")
    )


def _leaves(
    corpus: Corpus, excess_duplicates: SizedTable, window: int, anchor_words: int
) -> SizedTable:
    """Return the suffixes at repeated anchors. Any other leaf branches too close to the root to be part of a repeat."""
    text = corpus.text.alias("text")
    anchor_kwargs = {"window": window, "anchor_words": anchor_words}
    texts_df = corpus.join(excess_duplicates, "left_anti", again=True).select(
        "doc", text
    )
    anchors = map_text_batches(
        texts_df,
        partial(suffix_tree.find_anchors, **anchor_kwargs),
        suffix_tree.ANCHOR_SCHEMA,
    )
    anchors = materialize_as_parquet(anchors)
    repeated_anchors = materialize_as_parquet(
        anchors.rows.groupBy("anchor").count().where("count > 1").drop("count")
    )
    candidates = lookup_join(anchors.rows, repeated_anchors, ["anchor"], "left_semi")
    candidates = materialize_as_parquet(
        _merge_spans(
            candidates.selectExpr("doc", "anchor_no AS start", "anchor_no + 1 AS end")
        )
    )
    texts_df = corpus.join(candidates, "inner", again=True).select("doc", text, "spans")
    leaves = map_text_batches(
        texts_df,
        partial(suffix_tree.cut_leaves, **anchor_kwargs),
        suffix_tree.LEAF_SCHEMA,
    )
    leaves = _materialize_prefix_hashes(leaves, anchor_words)
    for table in (anchors, repeated_anchors, candidates):
        table.release()
    return leaves


def _find_repeated_ranges(
    leaves: SizedTable, window: int, max_prefix_words: int, subtree_leaves: int
) -> DataFrame:
    """Find the repeated word range around each leaf. Leaves can only match if their first `max_prefix_words` words do.

    If a group is still oversized at that prefix length, its leaves are replaced by the suffixes at the starts of their
    windows, which can be partitioned by prefixes of up to a full window. A group that is oversized even then is a
    single deep node, so all its windows are repeats.
    """
    partitioned_df, hot_prefixes = _partition_by_prefix(
        leaves.rows, max_prefix_words, subtree_leaves
    )
    within_limit_df = (
        lookup_join(partitioned_df, hot_prefixes, ["prefix"], "left_anti")
        if hot_prefixes.n_rows
        else partitioned_df
    )
    find_repeats = partial(suffix_tree.maximal_repeats, window=window)
    repeats_df = map_groups(
        within_limit_df, ["prefix"], find_repeats, suffix_tree.REPEAT_SCHEMA
    )
    if not hot_prefixes.n_rows:
        return repeats_df

    oversized_df = lookup_join(partitioned_df, hot_prefixes, ["prefix"], "left_semi")
    if max_prefix_words == window:
        return repeats_df.unionAll(
            oversized_df.select("doc", "position", F.col("position") + window)
        )
    window_offset = F.explode(
        F.sequence(F.lit(0), F.col("before") + F.col("after") - window)
    )
    suffixes_df = oversized_df.withColumns(
        {"words": F.split("context", " "), "skip": window_offset}
    ).select(
        "doc",
        (F.col("position") - F.col("before") + F.col("skip")).alias("position"),
        F.lit(0).alias("before"),
        F.lit(window).alias("after"),
        F.concat_ws(" ", F.slice("words", F.col("skip") + 1, window)).alias("context"),
    )
    return repeats_df.unionAll(
        _find_repeated_ranges(
            _materialize_prefix_hashes(suffixes_df, window),
            window,
            window,
            subtree_leaves,
        )
    )


def _partition_by_prefix(
    leaves_df: DataFrame, max_prefix_words: int, subtree_leaves: int
) -> tuple[DataFrame, SizedTable]:
    """Key each leaf by the hash of its shortest `prefix` that at most `subtree_leaves` leaves share.

    Returns the keyed leaves and the hot prefixes that still exceed the limit at the maximum length. Prefixes start at
    one word and double in length for oversized groups. Counting reads only the precomputed hashes, never the words.
    """
    hash_columns = list(_prefix_lengths(max_prefix_words))
    partitioned_df = leaves_df.withColumnRenamed(hash_columns.pop(0), "prefix")
    while True:
        hot_prefixes = materialize(
            partitioned_df.groupBy("prefix")
            .count()
            .where(F.col("count") > subtree_leaves)
        )
        if not hot_prefixes.n_rows or not hash_columns:
            return partitioned_df.drop(*hash_columns), hot_prefixes
        next_hash_column = hash_columns.pop(0)
        prefix = F.when(F.col("count").isNull(), F.col("prefix")).otherwise(
            F.col(next_hash_column)
        )
        partitioned_df = (
            lookup_join(partitioned_df, hot_prefixes, ["prefix"])
            .withColumn("prefix", prefix)
            .drop("count", next_hash_column)
        )


def _materialize_prefix_hashes(
    leaves_df: DataFrame, max_prefix_words: int
) -> SizedTable:
    """Materialize the leaves with a hash of each suffix's leading words for every candidate prefix length."""
    suffix = F.call_function(
        "substring_index", F.col("context"), F.lit(" "), -F.col("after")
    )
    lengths = _prefix_lengths(max_prefix_words)
    hash_exprs = {
        name: F.xxhash64(F.substring_index("suffix", " ", n_words))
        for name, n_words in lengths.items()
    }
    return materialize_as_parquet(
        leaves_df.withColumn("suffix", suffix).withColumns(hash_exprs).drop("suffix")
    )


def _prefix_lengths(max_prefix_words: int) -> dict[str, int]:
    """Return the prefix lengths 1, 2, 4 and so on, capped at `max_prefix_words` and keyed by hash column name."""
    lengths = (
        min(1 << exponent, max_prefix_words)
        for exponent in range(max_prefix_words.bit_length() + 1)
    )
    return {f"prefix{n_words}": n_words for n_words in lengths}


def _merge_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into `spans`, a flat sorted array of starts and ends."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end_df = ranges_df.withColumn("reached", prev_max_end)
    is_after_gap = F.col("reached") < F.col("start")
    gaps = F.flatten(F.collect_list(F.when(is_after_gap, F.array("reached", "start"))))
    return with_prev_end_df.groupBy("doc").agg(
        F.sort_array(F.concat(gaps, F.array(F.min("start"), F.max("end")))).alias(
            "spans"
        )
    )


def _spans_to_structs(spans: Column) -> Column:
    starts, ends = (F.filter(spans, lambda _, i: i % 2 == parity) for parity in (0, 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
