"""Remove exact and near-duplicate lines using a deletion-neighborhood join.

Two lines are within edit distance k only if deleting at most k characters from each makes them equal. A character deleted
from only one line is an insertion and costs one edit. Characters deleted from both at the same gap are a substitution
and cost one edit together (Bocek, Hunt and Stiller, 2007). A join key built from a deletion variant and a subset of its
gaps therefore bounds the distance between all lines that share it, so each is compared only with the earliest of them.

Generating variants is expensive, so lossless filters run first. A line needs variants only if it shares a segment with
another line. For a single edit, this filter is applied repeatedly to the rest of the line until only a few characters
can differ from a neighbor. Only deletions in that window are emitted, so templated lines cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import integer_divide
from paysieve.llm.batches import map_text_batches
from paysieve.llm.corpus import Corpus
from paysieve.llm.edit_blocks import build_one_edit_blocks
from paysieve.llm.expressions import WORD_PATTERN, content_hash, has_word, indices, let
from paysieve.llm.words import GOLDEN_GAMMA, mix64
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.session import compute_task_count

_LINE_KEY = ["doc", "line_no"]
_VARIANT_SCHEMA = (
    "doc bigint, line_no int, key bigint, n_deleted tinyint, n_shared tinyint"
)
_VARIANT_BATCH_SIZE = 1 << 17
# Lines are repeatedly split into quarters until the window that may differ has at most this many characters.
_N_PARTS, _VARIED_CHARACTERS = 4, 8


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line within `max_edits` character edits of an earlier line, ordered by ID and then line number.

    Lines are split on `\\n` and compared against the original input, so a line is removed even if its earlier match is
    also removed. Lines with no words are always kept. Adds `n_lines` (the input line count), `n_exact_removed` and
    `n_near_removed`.

    Null text stays null and, like empty text, counts as one blank line. Long texts and lines are compared without
    truncation. Among duplicate rows, only one keeps its lines, and null IDs sort last. Empty input returns no rows.
    Existing columns with the same names as the added columns are overwritten.

    Args:
        max_edits: maximum edit distance. For 2 or more, a candidate line of n characters generates about
            n ** max_edits variants.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    corpus = Corpus.of(docs, id_column, text_column)
    rows = corpus.decided(partial(_find_duplicate_lines, corpus, max_edits))

    def drop_duplicate_lines(lines: Column) -> Column:
        return F.concat_ws(
            "\n",
            F.transform(
                F.array_except(indices(F.size(lines)), "gone"), lambda i: lines[i]
            ),
        )

    deduped_text = let(F.split(corpus.text, "\n"), drop_duplicate_lines)
    return corpus.restore(
        rows,
        {
            text_column: F.when(
                F.col("gone").isNull(), corpus.column(text_column)
            ).otherwise(deduped_text),
            "n_lines": F.size(F.split(corpus.text, "\n")).cast("bigint"),
            "n_exact_removed": F.coalesce("exact", F.lit(0)),
            "n_near_removed": F.coalesce(F.size("gone") - F.col("exact"), F.lit(0)),
        },
    )


def find_original_documents(deduped_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Return the `doc_id` and full `text` of the rows in `original_df` that the rows in `deduped_df` were derived from.

    A matching ID is not sufficient: the first line that contains a word must also appear in the original.
    """
    first_line = F.regexp_extract(
        F.col("text").cast("string"), rf"(?dm)^[^\n]*?{WORD_PATTERN}[^\n]*", 0
    )
    fingerprint = F.min(F.xxhash64(first_line)).alias("trace")
    fingerprints = (
        deduped_df.where(has_word(F.col("text"))).groupBy("doc_id").agg(fingerprint)
    )
    joined_df = lookup_join(
        original_df.select("doc_id", "text"),
        materialize_as_parquet(fingerprints),
        ["doc_id"],
        "inner",
    )
    return joined_df.where(
        F.exists(F.split("text", "\n"), lambda line: F.xxhash64(line) == F.col("trace"))
    ).drop("trace")


def _find_duplicate_lines(corpus: Corpus, max_edits: int) -> DataFrame:
    """Return the line numbers to remove (`gone`) and the exact duplicate count (`exact`) for each affected `doc`."""
    lines = corpus.rows.select(
        "doc", F.posexplode(F.split(corpus.text, "\n")).alias("line_no", "text")
    )
    text = F.col("text")
    hash_columns = {
        "digest": content_hash(text),
        "segments": _segment_keys(text, max_edits),
    }
    lines = materialize_as_parquet(
        lines.where(has_word(text)).withColumns(hash_columns).drop("text")
    )

    exact_duplicates = materialize_as_parquet(_find_exact_duplicates(lines.rows))
    duplicates = exact_duplicates.rows.withColumn("is_exact", F.lit(True))
    if max_edits:
        distinct_lines = lookup_join(
            lines.rows, exact_duplicates, _LINE_KEY, "left_anti", unique=True
        )
        candidates = _fetch_line_texts(_find_candidate_lines(distinct_lines), corpus)
        lines.release()
        duplicates = duplicates.unionAll(
            _find_near_duplicates(candidates, max_edits).withColumn(
                "is_exact", F.lit(False)
            )
        )
    return duplicates.groupBy("doc").agg(
        F.collect_list("line_no").alias("gone"), F.count_if("is_exact").alias("exact")
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the `doc` and `line_no` of each line that is identical to an earlier line."""
    duplicate_digests = materialize_as_parquet(
        lines.groupBy("digest").count().where("count > 1").drop("count")
    )
    duplicate_lines = lookup_join(
        lines.select(*_LINE_KEY, "digest"), duplicate_digests, ["digest"], "left_semi"
    )
    first_seen = materialize_as_parquet(_first_occurrences(duplicate_lines, "digest"))
    return (
        lookup_join(lines, first_seen, ["digest"], "inner")
        .where(_is_after_first_occurrence())
        .select(*_LINE_KEY)
    )


def _first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    first = F.min(
        F.struct(
            F.col("doc").alias("first_doc"), F.col("line_no").alias("first_line_no")
        )
    )
    return df.groupBy(*keys).agg(first.alias("first")).select(*keys, "first.*")


def _is_after_first_occurrence() -> Column:
    same_doc = F.col("doc") == F.col("first_doc")
    return F.when(same_doc, F.col("line_no") > F.col("first_line_no")).otherwise(
        F.col("doc") > F.col("first_doc")
    )


def _segment_keys(text: Column, max_edits: int) -> Column:
    """Return blocking keys. Lines within `max_edits` share at least one, so lines that share none need no variants.

    If the shorter line is split into `max_edits` + 1 segments, at least one appears unchanged in the other line: the
    first as a prefix, the last as a suffix, or a middle segment within `max_edits` characters of its original position.
    """

    def build_keys(length: Column) -> Column:
        keys = []
        for length_diff in range(max_edits + 1):
            shorter_length = length - length_diff
            width = integer_divide(shorter_length, F.lit(max_edits + 1)).cast("int")
            segments = [(0, F.left(text, width)), (max_edits, F.right(text, width))]
            for segment_idx in range(1, max_edits):
                starts = [
                    segment_idx * width + 1 + shift
                    for shift in range(-max_edits, max_edits + 1)
                ]
                segments += [
                    (segment_idx, F.substring(text, start, width)) for start in starts
                ]
            keys += [
                F.xxhash64(shorter_length, F.lit(segment_idx), segment)
                for segment_idx, segment in segments
            ]
        return F.array_distinct(F.array(*keys))

    return let(F.char_length(text), build_keys)


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select(*_LINE_KEY, F.explode("segments").alias("segment"))
    shared_segments = materialize_as_parquet(
        segments.groupBy("segment").count().where("count > 1").drop("count")
    )
    return lookup_join(segments, shared_segments, ["segment"], "left_semi").select(
        *_LINE_KEY
    )


def _fetch_line_texts(line_keys: DataFrame, corpus: Corpus) -> SizedTable:
    line_nos_by_doc = materialize_as_parquet(
        line_keys.groupBy("doc").agg(F.collect_set("line_no").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda i: F.struct(i.alias("line_no"), lines[i].alias("text"))
        )

    rows = corpus.join(line_nos_by_doc, "inner", again=True)
    return materialize_as_parquet(
        rows.select("doc", F.inline(let(F.split(corpus.text, "\n"), select_lines)))
    )


def _find_near_duplicates(lines: SizedTable, max_edits: int) -> DataFrame:
    """Return the `doc` and `line_no` of each line within `max_edits` of an earlier line in `lines`."""
    windows = lines.rows.withColumn("block", F.lit(0).cast("bigint"))
    n_characters = lines.variable_bytes
    if max_edits == 1:
        full_lines = lines.rows.withColumnRenamed("text", "window")
        blocks = build_one_edit_blocks(
            full_lines, F.col("window"), n_parts=_N_PARTS, max_width=_VARIED_CHARACTERS
        )
        windows = blocks.rows.withColumnRenamed("window", "text")
        n_characters = _VARIED_CHARACTERS * blocks.n_rows
    partitioned = windows.repartition(
        compute_task_count(windows.sparkSession, n_characters), *_LINE_KEY
    )
    variants = materialize_as_parquet(
        map_text_batches(
            partitioned,
            partial(_generate_variants, max_edits=max_edits),
            _VARIANT_SCHEMA,
        )
    )
    line_id = F.xxhash64(*_LINE_KEY)
    shared_keys = (
        variants.rows.groupBy("key")
        .agg((F.min(line_id) != F.max(line_id)).alias("shared"))
        .where("shared")
    )
    shared_variants = lookup_join(
        variants.rows,
        materialize_as_parquet(shared_keys.select("key")),
        ["key"],
        "left_semi",
    )
    shared_variants = materialize_as_parquet(shared_variants.distinct()).rows
    variants.release()

    first_seen = _first_occurrences(
        shared_variants, "key", "n_deleted"
    ).withColumnRenamed("n_deleted", "theirs")
    allowed_deletions = F.sequence(
        F.col("n_shared"),
        (max_edits - F.col("n_deleted") + F.col("n_shared")).cast("tinyint"),
    )
    probes = shared_variants.withColumn("theirs", F.explode(allowed_deletions))
    pairs = lookup_join(
        probes, materialize_as_parquet(first_seen), ["key", "theirs"], "inner"
    ).where(_is_after_first_occurrence())
    pairs = materialize_as_parquet(
        pairs.select(*_LINE_KEY, "first_doc", "first_line_no").distinct()
    ).rows

    first_lines = lines.renamed(
        first_doc="doc", first_line_no="line_no", first_text="text"
    )
    text_pairs = lookup_join(
        lookup_join(pairs, first_lines, ["first_doc", "first_line_no"]),
        lines,
        _LINE_KEY,
        keys_from=pairs,
    )
    return map_text_batches(
        text_pairs,
        partial(_verify_pairs, max_edits=max_edits),
        "doc bigint, line_no int",
    ).distinct()


def _verify_pairs(pairs: pa.RecordBatch, max_edits: int) -> Iterator[pa.RecordBatch]:
    text_pairs = zip(pairs["text"].to_pylist(), pairs["first_text"].to_pylist())
    yield pairs.select(_LINE_KEY).filter(
        [is_within_edit_distance(a, b, max_edits) for a, b in text_pairs]
    )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check if the edit distance is at most `max_edits`. Unlike Spark's `levenshtein`, this is linear in string length."""
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    n_prefix = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[n_prefix + i :], b[n_prefix + j :], max_edits - 1)
        for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def _generate_variants(
    lines: pa.RecordBatch, max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each line's variant keys, with the number of deleted characters and the number of gaps in each key.

    `text` is the part of the line to generate variants for, and `block` is a hash of the rest.
    """
    buffer: list[tuple[int, int, int, np.ndarray]] = []
    n_buffered, blocks = 0, lines["block"].to_numpy()

    def build_batch() -> pa.RecordBatch:
        row_indices, n_deleted, n_shared, keys = zip(*buffer)
        counts = [len(key_array) for key_array in keys]
        line_keys = lines.select(_LINE_KEY).take(np.repeat(row_indices, counts))
        count_columns = [
            np.repeat(np.array(column, np.int8), counts)
            for column in (n_deleted, n_shared)
        ]
        join_keys = np.concatenate(keys).view(np.int64) + np.repeat(
            blocks.take(row_indices), counts
        )
        columns = [*line_keys.columns, join_keys, *count_columns]
        return pa.record_batch(columns, [*_LINE_KEY, "key", "n_deleted", "n_shared"])

    for row_idx, text in enumerate(lines["text"].to_pylist()):
        for n_deleted, n_shared, keys in deletion_keys(text, max_edits):
            if n_buffered >= _VARIANT_BATCH_SIZE:
                yield build_batch()
                buffer, n_buffered = [], 0
            buffer.append((row_idx, n_deleted, n_shared, keys))
            n_buffered += len(keys)
    yield build_batch()


def deletion_keys(text: str, max_edits: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (characters deleted, gaps included, keys) for all deletion variants of `text` and all subsets of their gaps.

    A variant's hash is a sum of one term per (character, position) pair, so prefix sums compute it in constant time.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hash_inputs = (
        (code_points << np.uint64(40))
        + np.arange(len(text), dtype=np.uint64)
        + GOLDEN_GAMMA
    )
    prefix_sums = np.zeros((max_edits + 1, len(text) + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(mix64(hash_inputs - np.uint64(shift)), out=prefix_sums[shift, 1:])

    yield 0, 0, prefix_sums[0, -1:]
    for n_deleted in range(1, max_edits + 1):
        flat_positions = chain.from_iterable(combinations(range(len(text)), n_deleted))
        while len(
            batch := np.fromiter(
                islice(flat_positions, _VARIANT_BATCH_SIZE * n_deleted), np.int64
            )
        ):
            deleted_positions = batch.reshape(-1, n_deleted).T
            hashes = np.full(deleted_positions.shape[1], prefix_sums[n_deleted, -1])
            for shift, positions in enumerate(deleted_positions):
                hashes += (
                    prefix_sums[shift, positions]
                    - prefix_sums[shift + 1, positions + 1]
                )
            gap_hashes = [
                mix64(~(positions - shift).astype(np.uint64))
                for shift, positions in enumerate(deleted_positions)
            ]
            for n_shared in range(n_deleted + 1):
                for gap_subset in combinations(gap_hashes, n_shared):
                    yield n_deleted, n_shared, sum(gap_subset, hashes)
