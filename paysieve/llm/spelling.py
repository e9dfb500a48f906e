"""Groups spelling variants: a rare word at edit distance 1 from a much more frequent word is treated as its variant."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.llm.batches import map_groups
from paysieve.llm.edit_blocks import build_one_edit_blocks
from paysieve.llm.sorted_scan import PAIR_SCHEMA, near_pairs
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize_as_parquet
from paysieve.session import compute_task_count
from paysieve.sources.folders import scratch_scope

# Maximum number of words scanned as one sorted block. Only words that differ at a single position can exceed it.
BLOCK_WORDS = 4_096
# Approximate cost of scanning one word, relative to passing one row through.
_SCAN_COST = 10


def extract_letter_runs(text: Column, min_length: int = 1) -> Column:
    """Extract maximal runs of at least `min_length` characters in A-Z, a-z and U+00C0 to U+00FF, lowercasing A-Z."""
    lowercased = F.translate(
        F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(rf"[a-zÀ-ÿ]{{{min_length},}}+"), 0)


def group_spellings(
    occurrences_df: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    block_words: int = BLOCK_WORDS,
    word_column: str = "word",
) -> DataFrame:
    """Group spelling variants, returning one row per word with at least `min_length` code points and `min_count` rows.

    Two words are neighbours if they differ by exactly one code point insertion, deletion or substitution. The output
    columns are:

    - `word`, its count `n`, and `n_near`, its number of neighbours.
    - `form` and its count `form_n`: the most frequent neighbour (the lexicographically smallest on ties), provided
      that it is at least `min_ratio` times as frequent as the word. Otherwise both are null.
    - `root`: the end of the chain of `form` links, which may be the word itself. Words that share a root form a group.

    Null and empty words are dropped, long words are not truncated, and other columns are ignored. Empty input returns
    no rows. `block_words` only controls how the work is partitioned and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form."
        )
    word = named(word_column).cast("string")
    counts_df = occurrences_df.groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    # A single predicate on both columns is not pushed below the aggregation, so it is evaluated once per distinct word.
    is_eligible = F.when(F.col("n") >= min_count, F.char_length("word")) >= max(
        min_length, 1
    )
    with scratch_scope() as retain:
        vocabulary_df = materialize_as_parquet(counts_df.where(is_eligible)).rows
        neighbour_stats = materialize_as_parquet(
            _aggregate_neighbours(
                _find_near_pairs(vocabulary_df, block_words), min_ratio
            )
        )
        words_df = lookup_join(
            vocabulary_df, neighbour_stats, ["word"], unique=True, may_broadcast=False
        )
        words_df = lookup_join(
            words_df, _resolve_roots(neighbour_stats.rows), ["word"], unique=True
        )
        words_df = words_df.withColumns(
            {"root": F.coalesce("root", "word"), "n_near": F.zeroifnull("n_near")}
        )
        result = materialize_as_parquet(
            words_df.select("word", "form", "root", "n", "n_near", "form_n")
        )
        retain(result.files)
    return result.rows


def _find_near_pairs(vocabulary_df: DataFrame, block_words: int) -> DataFrame:
    """Find word pairs at edit distance 1.

    Pairs are deduplicated because an insertion into a run of identical characters has several possible positions and
    is found in the block for each.
    """
    blocks = build_one_edit_blocks(
        vocabulary_df, F.col("word"), n_parts=2, max_rows=block_words
    )
    n_tasks = compute_task_count(vocabulary_df.sparkSession, _SCAN_COST * blocks.n_rows)
    return map_groups(
        blocks.rows.drop("window"),
        ["block"],
        near_pairs,
        PAIR_SCHEMA,
        ["word"],
        n_tasks,
    ).distinct()


def _aggregate_neighbours(pairs_df: DataFrame, min_ratio: float) -> DataFrame:
    """Compute `n_near`, `form` and `form_n` for each `word` that has at least one neighbour."""
    swapped_columns = [
        F.col(source).alias(name)
        for name, source in zip(pairs_df.columns, ["other", "other_n", "word", "n"])
    ]
    edges_df = pairs_df.select(
        F.inline(F.array(F.struct(*pairs_df.columns), F.struct(*swapped_columns)))
    )
    most_frequent = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias(
        "commonest"
    )
    words_df = edges_df.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    form = F.when(
        -F.col("commonest.rarity") >= min_ratio * F.col("n"), F.col("commonest")
    )
    return words_df.select(
        "word", "n_near", form["other"].alias("form"), (-form["rarity"]).alias("form_n")
    )


def _resolve_roots(neighbour_stats_df: DataFrame) -> SizedTable:
    """Resolve the `root` of each `word` that has a form by pointer jumping, doubling the links followed per pass."""
    roots = materialize_as_parquet(
        neighbour_stats_df.selectExpr("word", "form AS root").dropna(),
        n_moved=F.count("*"),
    )
    while roots.totals["n_moved"]:
        next_roots_df = lookup_join(
            roots.rows.drop("further"),
            roots.renamed(root="word", further="root"),
            ["root"],
        )
        next_roots_df = next_roots_df.withColumn("root", F.coalesce("further", "root"))
        roots = materialize_as_parquet(next_roots_df, n_moved=F.count("further"))
    return roots.select("word", "root")
