"""Measure data leakage between the train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.audits import trace_test_row_leakage
from paysieve.operators.measured import materialize
from paysieve.operators.resampling import oversample
from paysieve.operators.splitting import (
    union_train_test,
    stratified_split,
    get_train_test,
)
from paysieve.roles import PAYMENT_ROLES, SEED, TEST_SIZE, Roles
from paysieve.session import run_concurrently
from paysieve.sources.folders import Versions


def audit_leakage(
    labelled_df: DataFrame,
    output: str | None = None,
    test_size: float | int = TEST_SIZE,
    roles: Roles = PAYMENT_ROLES,
    seed: int = SEED,
) -> DataFrame:
    """Count the payments that appear in both train and test when oversampling before versus after the split.

    Returns n_test and n_leaked per `run_order` and class, and publishes the leaked keys as `leaked_rows`.
    """
    df = labelled_df.select(roles.key, roles.label)

    def audit_balance_first() -> DataFrame:
        return trace_leakage(
            "balance_first",
            stratified_split(oversample(df, roles, seed), test_size, roles, seed),
        )

    def audit_split_first() -> DataFrame:
        train, test = get_train_test(stratified_split(df, test_size, roles, seed))
        return trace_leakage(
            "split_first",
            union_train_test(oversample(train, roles, seed).drop("copy_no"), test),
        )

    def trace_leakage(run_order: str, split_df: DataFrame) -> DataFrame:
        return materialize(trace_test_row_leakage(split_df, roles)).rows.withColumn(
            "run_order", F.lit(run_order)
        )

    leakage_df = DataFrame.union(
        *run_concurrently(df.sparkSession, audit_balance_first, audit_split_first)
    )
    with Versions.at(df.sparkSession, output, "leakage").publish() as version:
        version.write(
            "leaked_rows",
            leakage_df.where("leaked").select("run_order", roles.key, roles.label),
        )
    n_leaked = F.sum(F.when(F.col("leaked"), F.col("n_test")).otherwise(0))
    return leakage_df.groupBy("run_order", roles.label).agg(
        F.sum("n_test").alias("n_test"), n_leaked.alias("n_leaked")
    )
