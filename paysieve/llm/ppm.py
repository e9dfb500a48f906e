"""Prediction by partial matching (Cleary and Witten, 1984), with the trie of byte contexts stored in DataFrames.

Each byte is encoded in the longest context seen in training. If it never followed that context, an escape is encoded
and the model backs off to the next shorter one, down to the empty context and finally to a uniform distribution over
the remaining bytes.

- Escape probabilities use method D (Howard, 1993): each distinct byte in a context gives half a count to the escape.
- After an escape, bytes seen in the longer context are excluded, since they would have been encoded there.
- A shorter context is updated only when a byte is new in a longer one (update exclusion). Its count is thus the number
  of longer contexts with that byte, which is independent of document order.

A string of up to seven bytes is packed into one integer, with a sentinel 1 bit before its first byte. A trie edge is a
context plus the next byte. A node has at most 256 edges and 256 children, so building the trie involves no hot keys.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.batches import lengths_to_offsets
from paysieve.llm.words import TokenizedTexts
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.sources.folders import scratch_scope

MAX_ORDER = 6

_N_BYTES = 256
# This byte never occurs in a word. It marks the end of each text and pads the context before the first word.
_BOUNDARY = ord("\n")


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and packed byte n-grams, each holding a byte and the `order` bytes before it.

    Texts are normalized first: A-Z is lowercased, words are joined by single spaces, and an end marker is appended.
    """
    words = TokenizedTexts.of(texts, lower_case=True)
    keep_mask = (words.data != ord(" ")) & (words.data - np.uint8(9) >= 5)
    words.data[words.ends], keep_mask[words.ends] = ord(" "), True
    text_ends = words.separators[1:].copy()
    text_ends[words.counts > 0] = words.ends[words.offsets[1:][words.counts > 0] - 1]
    words.data[text_ends], keep_mask[text_ends] = _BOUNDARY, True
    offsets = lengths_to_offsets(
        np.maximum(
            np.diff(lengths_to_offsets(words.ends - words.starts + 1)[words.offsets]), 1
        )
    )

    padded = np.insert(words.data[keep_mask], np.repeat(offsets[:-1], 7), _BOUNDARY)
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    is_ngram = np.insert(np.ones(offsets[-1], bool), np.repeat(offsets[1:-1], 7), False)
    sentinel_bit = 1 << 8 * (order + 1)
    return (
        offsets,
        byte_windows.astype(np.int64)[is_ngram] & (sentinel_bit - 1) | sentinel_bit,
    )


def compute_log_probabilities(ngrams: DataFrame, order: int) -> SizedTable:
    """Return each n-gram's `key`, `uses` and base-10 `log_prob` under the model built from the `count` column."""
    with scratch_scope() as retain_files:
        edges = _build_trie_edges(ngrams, order)
        nodes = _build_trie_nodes(edges)
        seen_df = ngrams.where("count > 0").withColumn("node", F.shiftright("key", 8))
        seen_df = lookup_join(seen_df, nodes, ["node"], unique=True)
        seen_df = seen_df.select(
            "key",
            "uses",
            F.log10((F.col("count") - 0.5) / F.col("total")).alias("log_prob"),
        )
        result = materialize_as_parquet(
            seen_df.union(
                _score_unseen_ngrams(ngrams.where("count = 0"), edges, nodes, order)
            )
        )
        retain_files(result.files)
    return result


def _last_bytes(key: Column, n_bytes: Column) -> Column:
    sentinel_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * n_bytes)
    return key % sentinel_bit + sentinel_bit


def _build_trie_edges(ngrams: DataFrame, order: int) -> SizedTable:
    """Return each trie `edge` with its context `depth` and its `count`."""
    levels = [
        ngrams.where("count > 0").select(
            F.col("key").alias("edge"), F.lit(order).alias("depth"), "count"
        )
    ]
    for depth in reversed(range(order)):
        suffix = _last_bytes(F.col("edge"), F.lit(depth + 1)).alias("edge")
        levels.append(
            materialize_as_parquet(
                levels[-1].groupBy(suffix, F.lit(depth).alias("depth")).count()
            ).rows
        )
    edges = reduce(DataFrame.union, levels)
    return SizedTable(edges, edges.count(), 0)


def _build_trie_nodes(edges: SizedTable) -> SizedTable:
    """Return each `node` with its distinct byte count (`kinds`), their `total` count and parent count (`excluded`)."""
    with_parents = edges.rows.withColumn(
        "parent", _last_bytes(F.col("edge"), F.col("depth"))
    )
    parents = edges.renamed(parent="edge", parent_count="count")
    with_parents = lookup_join(
        with_parents, parents, ["parent"], unique=True, may_broadcast=False
    )
    return materialize_as_parquet(
        with_parents.groupBy(F.shiftright("edge", 8).alias("node")).agg(
            F.count("*").alias("kinds"),
            F.sum("count").alias("total"),
            F.sum("parent_count").alias("excluded"),
        )
    )


def _score_unseen_ngrams(
    unseen_df: DataFrame, edges: SizedTable, nodes: SizedTable, order: int
) -> DataFrame:
    """Compute `log_prob` for n-grams not seen in training, using one row per context on the backoff path."""
    backoff_df = unseen_df.select(
        "key", "uses", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("depth")
    )
    backoff_df = backoff_df.withColumn(
        "edge", _last_bytes(F.col("key"), F.col("depth") + 1)
    )
    backoff_df = backoff_df.withColumn("node", F.shiftright("edge", 8))
    joined_df = lookup_join(
        lookup_join(backoff_df, nodes, ["node"]),
        edges.select("edge", "count"),
        ["edge"],
        keys_from=backoff_df,
    ).fillna(0)

    def get_from_longer_context(name: str) -> Column:
        return F.lead(name, 1, 0).over(Window.partitionBy("key").orderBy("depth"))

    n_distinct = F.col("kinds") - get_from_longer_context("kinds")
    total = F.col("total") - get_from_longer_context("excluded")
    count = F.col("count")
    escape_prob = F.when(n_distinct > 0, n_distinct / 2 / total).otherwise(1.0)
    n_choices = F.when(F.col("depth") == 0, _N_BYTES - F.col("kinds")).otherwise(1)
    prob = (
        F.when(get_from_longer_context("count") > 0, 1.0)
        .when(count > 0, (count - 0.5) / total)
        .otherwise(escape_prob / n_choices)
    )
    return (
        joined_df.withColumn("chance", prob)
        .groupBy("key", "uses")
        .agg(F.sum(F.log10("chance")).alias("log_prob"))
    )
