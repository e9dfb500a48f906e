"""Train/test splitting and cross-validation fold assignment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import existing_columns, named
from paysieve.functions.randomness import chance, seeded_hash
from paysieve.operators.classes import ClassSizes, StratifiedSampler
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.operators.running import add_running_total
from paysieve.roles import PAYMENT_ROLES, SEED, TEST_SIZE, Roles
from paysieve.session import compute_task_count

TRAIN, TEST = "train", "test"

_BUCKETS_PER_TASK = 64


def stratified_split(
    rows: DataFrame,
    test_size: float | int = TEST_SIZE,
    roles: Roles = PAYMENT_ROLES,
    seed: int = SEED,
    *,
    strict: bool = True,
) -> DataFrame:
    """Add a random `split` column ('train' or 'test') with exact set sizes that preserve the class proportions.

    Args:
        rows: labelled rows, unique by key, or by key and `copy_no` if they were oversampled.
        test_size: a fraction of the rows (rounded up) or an absolute row count.
        strict: raise `ValueError` if a class has one row, or a set would have fewer rows than there are classes.
    """
    sampler = StratifiedSampler(
        rows,
        roles.label,
        [roles.key, *existing_columns(rows, ["copy_no"])],
        seed,
        "split",
    )
    class_sizes = sampler.sizes
    n_test = count_test_rows(class_sizes.n_rows, test_size)
    n_train = class_sizes.n_rows - n_test
    if strict and class_sizes.smallest < 2:
        raise ValueError("A stratified split needs at least two rows of every class.")
    if strict and min(n_train, n_test) < class_sizes.n_classes:
        raise ValueError(
            f"Sets of {n_train} and {n_test} rows are too small for {class_sizes.n_classes} classes."
        )
    flagged_df = sampler.draw(class_sizes.apportion(n_train), "split")
    return flagged_df.withColumn("split", F.when(F.col("split"), TRAIN).otherwise(TEST))


def assign_stratified_folds(
    rows: DataFrame, n_folds: int, roles: Roles = PAYMENT_ROLES, seed: int = SEED
) -> DataFrame:
    """Add a random, 1-based `fold` column. Fold sizes differ by at most one, both per class and overall.

    Rows are ordered by class and seeded hash, then assigned to folds round-robin. Bucketing by the hash's leading bits
    and counting gives each bucket's global offset, so rows are shuffled once and sorted only within their bucket.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    n_bits = (
        _BUCKETS_PER_TASK * compute_task_count(rows.sparkSession, rows.count())
    ).bit_length()
    bucket = F.struct(
        named(roles.label).alias("label"),
        F.shiftright("_ticket", 64 - n_bits).alias("bits"),
    )
    bucketed_df = rows.withColumn(
        "_ticket", seeded_hash(seed, "fold", named(roles.key))
    ).withColumn("_bucket", bucket)
    bucket_sizes = materialize(bucketed_df.groupBy("_bucket").count())
    end_offsets = add_running_total(
        bucket_sizes.rows,
        "_end",
        F.col("count"),
        by=[],
        order=["_bucket"],
        n_rows=bucket_sizes.n_rows,
    )
    start_offsets = bucket_sizes.bounding(
        end_offsets.select("_bucket", (F.col("_end") - F.col("count")).alias("_start"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("_start").orderBy("_ticket", named(roles.key))
        )
        - 1
    )
    with_offsets = lookup_join(
        bucketed_df, start_offsets, ["_bucket"], unique=True
    ).drop("_bucket")
    return with_offsets.withColumn(
        "fold", (F.col("_start") + index_in_bucket) % n_folds + 1
    ).drop("_ticket", "_start")


def stable_split(
    rows: DataFrame,
    test_size: float = TEST_SIZE,
    roles: Roles = PAYMENT_ROLES,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` by hashing each row's key. Sizes are approximate, but assignments stay stable as data grows."""
    _validate_test_fraction(test_size)
    is_test = chance(seed, "stable split", named(roles.key)) < test_size
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def get_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame with a `split` column."""
    return rows.where(F.col("split") == TRAIN).drop("split"), rows.where(
        F.col("split") == TEST
    ).drop("split")


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets into one DataFrame with a `split` column."""
    return train.withColumn("split", F.lit(TRAIN)).unionByName(
        test.withColumn("split", F.lit(TEST))
    )


def drop_singleton_classes(rows: DataFrame, label_col: str) -> DataFrame:
    """Drop classes with a single row, since they cannot appear in both the train and test sets."""
    class_sizes = ClassSizes.count(rows, label_col)
    if class_sizes.smallest > 1:
        return rows
    return lookup_join(
        rows,
        class_sizes.table.where(F.col("n") == 1).renamed(**{label_col: "_class"}),
        [label_col],
        "left_anti",
    )


def count_test_rows(n_rows: int, test_size: float | int) -> int:
    """Return the number of test rows for a dataset of `n_rows` rows."""
    if isinstance(test_size, int):
        if not 0 < test_size < n_rows:
            raise ValueError(
                f"A test size of {test_size} rows is out of range for {n_rows} rows."
            )
        return test_size
    _validate_test_fraction(test_size)
    return math.ceil(test_size * n_rows)


def _validate_test_fraction(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(
            f"A test size of {test_size} is out of range: a fraction lies between 0 and 1."
        )
