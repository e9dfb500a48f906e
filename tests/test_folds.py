"""Tests for assigning rows to stratified cross-validation folds."""

from pyspark.sql import functions as F

from paysieve.functions.randomness import seeded_hash
from paysieve.operators.splitting import assign_stratified_folds
from paysieve.roles import SEED
from paysieve.session import TASK_ROWS_KEY, default_settings
from tests.support import (
    assert_same_rows,
    count_shuffled_and_written_rows,
    generate_payments,
    records,
)


def test_folds_are_assigned_round_robin_with_a_single_shuffle(spark):
    df = generate_payments(spark, 30_000).selectExpr(
        "row_id", "if(step > 0, fraud, NULL) AS fraud"
    )
    actual = []
    with default_settings(spark, {TASK_ROWS_KEY: "10000"}):
        row_counts = count_shuffled_and_written_rows(
            spark, lambda: actual.extend(records(assign_stratified_folds(df, 5)))
        )
    ordered_rows = df.orderBy(
        "fraud", seeded_hash(SEED, "fold", F.col("row_id"))
    ).collect()
    assert_same_rows(
        actual, [(*row, index % 5 + 1) for index, row in enumerate(ordered_rows)]
    )
    assert row_counts.shuffled < 1.2 * len(ordered_rows)
