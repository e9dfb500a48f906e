"""Mix sources to target weights by repeating whole documents and using balanced sampling for the remainder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named, unique_column_name
from paysieve.llm.corpus import Corpus
from paysieve.llm.cube import BLOCK_ROWS, balanced_sample
from paysieve.llm.expressions import words
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize, materialize_as_parquet
from paysieve.operators.running import add_row_number
from paysieve.roles import SEED


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A total of `budget` times the corpus word count is allocated to sources by weight. Each source is capped at
    `max_epochs` times its size, and any excess is redistributed to the others. A source allocated 1.3 epochs contributes
    every document once, plus an extra copy with probability 0.3. Extra copies are sampled with the cube method, so each
    source deviates from its target by less than one document and from its expected document count by less than two.

    Null or empty texts have size 0, and long texts are never split. A null source is treated like any other, and a
    source with no weight or no words contributes nothing. Duplicate rows are sampled individually. The result depends
    only on the rows and the seed. Empty input returns no rows. Existing columns with the same names as the added
    columns are overwritten.

    Args:
        weights: a DataFrame with two columns, source and weight. Weights for duplicate sources are summed.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive."
        )
    corpus = Corpus.of(docs, id_column, text_column)
    size = F.size(words(corpus.text)).cast("bigint")
    doc_sizes = corpus.rows.select(
        "doc", _stratum(corpus.column(source_column)), size.alias("size")
    )
    doc_sizes = materialize_as_parquet(doc_sizes, n_words=F.sum("size"))

    sources = doc_sizes.rows.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("stratum_rows")
    )
    source, weight = map(named, weights.columns)
    source_weights = (
        weights.groupBy(_stratum(source))
        .agg(F.sum(weight).cast("double").alias("weight"))
        .where("weight > 0")
    )
    sources = materialize(
        sources.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
    )
    word_budget = budget * (doc_sizes.totals["n_words"] or 0)
    target = _water_fill(
        sources.rows, word_budget, cap=F.col("source_size") * float(max_epochs)
    )

    rows = lookup_join(
        doc_sizes.rows,
        sources.bounding(sources.rows.withColumn("target", target)),
        ["stratum"],
    )
    epochs = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_epochs)),
    )
    extra_copies = balanced_sample(
        rows.withColumn("chance", epochs - F.floor(epochs)), seed, block_rows
    )
    joined_df = rows.join(
        extra_copies.withColumn("extra", F.lit(1)), "doc", "left"
    ).fillna({"extra": 0})
    new_columns = ["size", "source_size", "target", "copies"]
    mix_plan = materialize_as_parquet(
        joined_df.withColumn("copies", F.floor(epochs) + F.col("extra")).select(
            "doc", *new_columns
        )
    )
    doc_sizes.release()
    return corpus.restore(
        corpus.join(mix_plan), {name: F.col(name) for name in new_columns}
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, replacing that column with a 1-based copy number."""
    return mixed_df.where(F.col("copies") > 0).withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    )


def add_copy_number(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add `copy_no`, a 0-based row number among rows with the same ID and text. Only duplicate rows are sorted."""
    dedup_key, tiebreaker = (unique_column_name(docs, name) for name in ("twin", "tie"))
    rows = docs.drop("copy_no").withColumn(
        dedup_key, F.xxhash64(named(id_column), named(text_column))
    )
    # Task sizing assumes rows of about 100 bytes, so convert text size to an equivalent row count.
    weighted_count = F.sum(
        1 + F.zeroifnull(F.octet_length(named(text_column))) / 100
    ).alias("load")
    duplicate_keys = (
        rows.groupBy(dedup_key)
        .agg(F.count("*").alias("n"), weighted_count)
        .where("n > 1")
    )
    duplicate_keys = materialize_as_parquet(duplicate_keys, load=F.ceil(F.sum("load")))
    unique_df, duplicate_df = (
        lookup_join(rows, duplicate_keys.select(dedup_key), [dedup_key], how)
        for how in ("left_anti", "left_semi")
    )
    duplicate_df = duplicate_df.withColumn(tiebreaker, F.monotonically_increasing_id())
    duplicate_df = add_row_number(
        duplicate_df,
        "copy_no",
        by=[dedup_key],
        order=[tiebreaker],
        n_rows=duplicate_keys.totals["load"] or 0,
    )
    return (
        duplicate_df.drop(tiebreaker)
        .unionByName(unique_df.withColumn("copy_no", F.lit(0)))
        .drop(dedup_key)
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, sorted in code point order with nulls last."""
    sources = materialize(
        docs.select(named(source_column).cast("string").alias("source")).distinct()
    )
    ranked = add_row_number(
        sources.rows,
        "place",
        by=[],
        order=[F.asc_nulls_last("source")],
        n_rows=sources.n_rows,
    )
    return ranked.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def _stratum(source: Column) -> Column:
    """Hash the source to a null-safe numeric stratum key."""
    return F.xxhash64(source.cast("string"), source.isNull()).alias("stratum")


def _water_fill(sources: DataFrame, total: float, cap: Column) -> Column:
    """Compute each source's target by water-filling: allocate `total` words in proportion to weight, up to `cap`.

    Each iteration fixes the sources that have reached their cap and raises the level (words per unit of weight) for the
    rest, until no additional sources are capped.
    """
    weight = F.col("weight")
    level = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= level * weight
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_total, uncapped_weight = (
            sources.where(weight > 0).agg(*aggregates).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(cap, level * weight)
        level = max(level, (total - (capped_total or 0)) / uncapped_weight)
        prev_n_capped = n_capped
