"""Class balancing and train/test splits. Sampling is reproducible, and counts are exact except in `approx_*`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import nan_as_null, fill_missing_categories
from paysieve.operators import audits, resampling, splitting
from paysieve.operators.classes import OVERSAMPLE, UNDERSAMPLE
from paysieve.operators.cleaning import drop_unlabelled
from paysieve.operators.imbalance import DATASET_NAMES
from paysieve.operators.merging import find_unmatched_rows
from paysieve.operators.resampling import is_copy
from paysieve.plans.leakage import audit_leakage
from paysieve.plans.prepare import prepare
from paysieve.roles import FEATURES, SEED, TEST_SIZE, Roles
from paysieve.session import run_concurrently
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table, table_path

_CATEGORY_LABEL_ROLES = Roles(label="category")


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_as_null(
        drop_unlabelled(read_table(spark, data_dir, "payments")).select(
            "row_id", *FEATURES, "fraud"
        )
    )


def oversample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Balance the labelled payments by randomly duplicating minority-class rows until all classes are equal in size."""
    balanced_df = resampling.oversample(
        _load_labelled_features(spark, data_dir), seed=seed
    )
    return balanced_df.select("row_id", is_copy(), *FEATURES, "fraud")


def undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Keep the minority class and randomly downsample every other class to the same size."""
    return resampling.undersample(_load_labelled_features(spark, data_dir), seed=seed)


def approx_undersample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Keep the minority class and downsample the others to roughly its size. Cheaper than exact sampling."""
    return resampling.thin(_load_labelled_features(spark, data_dir), seed=seed)


def oversample_by_category(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Oversample the wide payments table until every purchase category matches the largest in size."""
    wide_df = nan_as_null(
        read_table(spark, data_dir, "wide_payments").select(
            "row_id", "category", "amount"
        )
    )
    balanced_df = resampling.oversample(
        drop_unlabelled(wide_df, "category"), _CATEGORY_LABEL_ROLES, seed
    )
    return balanced_df.select("row_id", is_copy(), "category", "amount")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_size: float | int = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Publish `train` and `test` tables of the labelled payments, stratified by class, and return their union."""
    split_df = splitting.stratified_split(
        _load_labelled_features(spark, data_dir), test_size, seed=seed
    )
    train_df, test_df = splitting.get_train_test(split_df)
    with Versions.at(spark, output, "split").publish() as version:
        splits = version.write_all(train=train_df, test=test_df)
    return splitting.union_train_test(**splits).select(
        "row_id", "split", *FEATURES, "fraud"
    )


def split_by_category(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split the payments stratified by purchase category, excluding missing and single-row categories."""
    payments = drop_unlabelled(
        read_table(spark, data_dir, "payments").select("row_id", "category"), "category"
    )
    eligible_df = splitting.drop_singleton_classes(payments, "category")
    return splitting.stratified_split(
        eligible_df, roles=_CATEGORY_LABEL_ROLES, seed=seed, strict=False
    )


def approx_stable_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign every historical and feed payment to train or test. Assignments never change as new data arrives."""
    history_ids = read_table(spark, data_dir, "payments").select("row_id")
    new_ids = find_unmatched_rows(
        read_table(spark, data_dir, "payment_feed").select("row_id"), history_ids
    ).distinct()
    payments = history_ids.withColumn("in_history", F.lit(True)).union(
        new_ids.withColumn("in_history", F.lit(False))
    )
    return splitting.stable_split(payments, seed=seed)


def resample_fidelity(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare each class's actual and expected purchase category distribution after over- and undersampling."""
    payments = fill_missing_categories(
        _load_labelled_features(spark, data_dir), ["category"]
    ).select("row_id", "category", "fraud")

    def audit_strategy(strategy: str) -> DataFrame:
        comparison_df = audits.compare_distributions(
            payments, resampling.balance(payments, strategy, seed=seed), "category"
        )
        return comparison_df.select(
            F.lit(DATASET_NAMES[strategy]).alias("dataset"), "*"
        )

    oversampled, undersampled = run_concurrently(
        spark, partial(audit_strategy, OVERSAMPLE), partial(audit_strategy, UNDERSAMPLE)
    )
    return oversampled.union(undersampled)


def split_leakage_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the test rows that also occur in the training set when oversampling before versus after the split."""
    return audit_leakage(_load_labelled_features(spark, data_dir), output)


def prepare_undersampled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the staged payments with undersampling, and return the train and test rows."""
    prepared = prepare(
        spark,
        table_path(data_dir, "payments"),
        output,
        UNDERSAMPLE,
        source_format="parquet",
    )
    return prepared.both_sets.select("row_id", "split", *FEATURES, "fraud")


def prepare_split_first(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline without data leakage: split first, then fit on and oversample only the training set."""
    prepared = prepare(
        spark,
        table_path(data_dir, "payments"),
        output,
        source_format="parquet",
        split_first=True,
    )
    return prepared.both_sets.select("row_id", "split", is_copy(), *FEATURES, "fraud")
