"""Class balancing by random oversampling or undersampling.

All functions expect labelled rows with a unique key. Sampling is deterministic given the key and seed, regardless
of row order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.functions.randomness import chance, seeded_hash
from paysieve.operators.classes import (
    OVERSAMPLE,
    UNDERSAMPLE,
    ClassSizes,
    StratifiedSampler,
    validate_strategy,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.running import add_row_number
from paysieve.roles import PAYMENT_ROLES, SEED, Roles
from paysieve.session import compute_task_count

# Each step allocates draws to at most this many sub-ranges of a span. Batches are much larger, so partial
# aggregation by sub-range shrinks each batch about 30x before the shuffle.
_SPLITS_PER_SPAN = 1 << 13
_BATCH_SIZE = 1 << 18


def balance(
    rows: DataFrame,
    strategy: str = OVERSAMPLE,
    roles: Roles = PAYMENT_ROLES,
    seed: int = SEED,
) -> DataFrame:
    """Apply the 'oversample', 'undersample' or 'none' strategy. Adds `copy_no`, as described in `oversample`."""
    validate_strategy(strategy)
    if strategy == OVERSAMPLE:
        return oversample(rows, roles, seed)
    return _mark_as_originals(
        undersample(rows, roles, seed) if strategy == UNDERSAMPLE else rows
    )


def undersample(
    rows: DataFrame, roles: Roles = PAYMENT_ROLES, seed: int = SEED
) -> DataFrame:
    """Keep the smallest class and sample every other class down to exactly its size, without replacement."""
    sampler = StratifiedSampler(rows, roles.label, [roles.key], seed, "undersample")
    sampler.sizes.require_two_classes()
    quotas = sampler.sizes.balanced(UNDERSAMPLE).table.renamed(
        _class="_class", quota="n"
    )
    return sampler.draw(quotas, "_kept").where("_kept").drop("_kept")


def thin(rows: DataFrame, roles: Roles = PAYMENT_ROLES, seed: int = SEED) -> DataFrame:
    """Undersample to roughly the smallest class size by Bernoulli sampling, which needs only the class counts."""
    class_sizes = ClassSizes.count(rows, roles.label)
    class_sizes.require_two_classes()
    rates = class_sizes.table.select(
        F.col("_class").alias(roles.label),
        (class_sizes.smallest / F.col("n")).alias("_rate"),
    )
    is_sampled = chance(seed, "thin", named(roles.key)) < F.col("_rate")
    return (
        lookup_join(rows, rates, [roles.label], "inner").where(is_sampled).drop("_rate")
    )


def oversample(
    rows: DataFrame, roles: Roles = PAYMENT_ROLES, seed: int = SEED
) -> DataFrame:
    """Keep every row and add uniform samples with replacement until each class matches the largest in size.

    The added `copy_no` column is 0 for original rows and numbers each row's copies from 1, so the key and `copy_no`
    together are unique. Only minority class rows are shuffled: draws are computed as counts per row, and the copies
    are generated lazily in the consuming stage.
    """
    class_sizes = ClassSizes.count(rows, roles.label)
    class_sizes.require_two_classes()
    n_draws = class_sizes.balanced(OVERSAMPLE).n_rows - class_sizes.n_rows
    if n_draws == 0:
        return _mark_as_originals(rows)

    minority_classes = materialize(
        class_sizes.table.rows.withColumn(
            "_n_draws", class_sizes.largest - F.col("n")
        ).where(F.col("_n_draws") > 0),
        n_rows=F.sum("n"),
        largest=F.max("n"),
    )
    minority_df = lookup_join(
        rows.withColumn("_class", named(roles.label)),
        minority_classes,
        ["_class"],
        "left_semi",
    )
    indexed_df = add_row_number(
        minority_df,
        "_start",
        by=["_class"],
        order=[named(roles.key)],
        n_rows=minority_classes.totals["n_rows"],
    )
    # Force a sort-merge join: the draws are exploded from a tiny table, so the optimizer would wrongly broadcast them.
    draws_df = _allocate_draws(minority_classes, n_draws, seed).hint("merge")
    sampled = materialize(
        indexed_df.join(draws_df, ["_class", "_start"]).drop("_class", "_start")
    )
    copies_df = _replicate_rows(sampled.rows, "copy_no", n_draws).drop("_n_draws")
    return _mark_as_originals(rows).unionByName(copies_df)


def is_copy() -> Column:
    """Return a boolean column flagging the rows added by oversampling in the output of `balance` or `oversample`."""
    return (F.col("copy_no") > 0).alias("is_copy")


def _mark_as_originals(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copy_no", F.lit(0).cast("bigint"))


def _allocate_draws(minority_classes: SizedTable, n_draws: int, seed: int) -> DataFrame:
    """Return the number of draws (`_n_draws`) for each sampled row position (`_start`) in each minority class.

    The draws for a span of rows are randomly allocated to its sub-ranges in proportion to their lengths, recursively
    down to single rows. This gives the same distribution as sampling rows directly.
    """
    widths = [1]
    while widths[-1] * _SPLITS_PER_SPAN < minority_classes.totals["largest"]:
        widths.append(widths[-1] * _SPLITS_PER_SPAN)

    start, length = F.col("_start"), F.col("_length")
    spans_df = minority_classes.rows.selectExpr(
        "_class", "0L AS _start", "n AS _length", "_n_draws"
    )
    for width in reversed(widths):
        position = F.pmod(
            seeded_hash(
                seed, f"oversample by {width}", F.col("_class"), start, F.col("_draw")
            ),
            length,
        )
        offset = position - position % width
        range_cols = [
            (start + offset).alias("_start"),
            F.least(length - offset, F.lit(width)).alias("_length"),
        ]
        spans_df = (
            _replicate_rows(spans_df, "_draw", n_draws)
            .groupBy("_class", *range_cols)
            .agg(F.count("*").alias("_n_draws"))
        )
    return spans_df.drop("_length")


def _replicate_rows(rows: DataFrame, index_col: str, n_output_rows: int) -> DataFrame:
    """Repeat each row `_n_draws` times, numbered from 1 in `index_col`. Large counts are batched across tasks."""
    batch_start = F.col("_first")
    n_copies = F.col("_n_draws")
    return (
        rows.withColumn(
            "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(_BATCH_SIZE)))
        )
        .repartition(compute_task_count(rows.sparkSession, n_output_rows))
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + (_BATCH_SIZE - 1), n_copies)
                )
            ),
        )
        .drop("_first")
    )
