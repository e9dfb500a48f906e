"""Preprocess raw payments into balanced train and test sets, with reports and fitted state."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import imbalance
from paysieve.operators.classes import (
    NONE,
    OVERSAMPLE,
    UNDERSAMPLE,
    ClassSizes,
    validate_strategy,
)
from paysieve.operators.cleaning import cast_label, clean_headers, drop_unlabelled
from paysieve.operators.imputing import Imputer
from paysieve.operators.measured import materialize, materialize_as_parquet
from paysieve.operators.preprocessor import Preprocessor, select_features
from paysieve.operators.profiling import TableProfile
from paysieve.operators.resampling import balance
from paysieve.operators.splitting import (
    count_test_rows,
    union_train_test,
    stratified_split,
    get_train_test,
)
from paysieve.roles import METADATA_COLUMNS, PAYMENT_ROLES, SEED, TEST_SIZE, Roles
from paysieve.session import run_concurrently
from paysieve.sources.dialect import EXPORTED, DEFAULT_DIALECT, Dialect
from paysieve.sources.folders import Folder, Versions, escape_glob
from paysieve.sources.staging import stage_payments, stage_untyped

SOURCE_FORMATS = ("payment-csv", "csv", "exported-csv", "parquet")


@dataclass(frozen=True)
class Prepared:
    """The outputs of one run, all stored in `folder`.

    Attributes:
        cleaned: the labelled rows with missing values imputed and constant droppable columns removed.
        encoded: the same rows with categorical features encoded and numeric features standardized.
        features: key, features and label of `encoded`; not balanced.
        train: the training set; `copy_no` is above 0 for rows added by oversampling.
        test: the test set, with the same columns.
        fitted: fill values, vocabularies, scaler and ordered feature names.
        reports: 'profile', 'missing_cells', 'class_counts', 'imbalance_ratio', 'balance_comparison', 'split_sizes'.
    """

    folder: Folder
    cleaned: DataFrame
    encoded: DataFrame
    features: DataFrame
    train: DataFrame
    test: DataFrame
    fitted: Preprocessor
    reports: Mapping[str, DataFrame]

    @property
    def both_sets(self) -> DataFrame:
        """The union of the train and test sets, with a `split` column."""
        return union_train_test(self.train, self.test)


def prepare(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strategy: str = OVERSAMPLE,
    *,
    source_format: str = "payment-csv",
    dialect: Dialect | None = None,
    **options,
) -> Prepared:
    """Run the full pipeline on the file or folder `source`. See `prepare_table` for `options`.

    `source_format` is 'payment-csv' for files with the payment schema, 'csv' for files whose schema is inferred,
    'exported-csv' for such files that may also be compressed or have byte-order marks and quoted line breaks, or
    'parquet' for a staged table. Pass a `dialect` to enable these features individually for any CSV format.
    CSV files are staged in `<output>/staged`, unless an earlier run has already staged them.
    """
    validate_strategy(strategy)
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"The source format must be one of {SOURCE_FORMATS}, not {source_format!r}."
        )
    root = Folder.at(spark, output, "prepared")
    if source_format == "parquet":
        rows = spark.read.parquet(escape_glob(source))
    else:
        stage_fn = stage_payments if source_format == "payment-csv" else stage_untyped
        default_dialect = (
            EXPORTED if source_format == "exported-csv" else DEFAULT_DIALECT
        )
        rows = stage_fn(
            spark, source, (root / "staged").path, dialect or default_dialect
        )
    return prepare_table(rows, root.path, strategy, **options)


def prepare_table(
    rows: DataFrame,
    output: str | None = None,
    strategy: str = OVERSAMPLE,
    *,
    split_first: bool = False,
    test_size: float | int = TEST_SIZE,
    roles: Roles = PAYMENT_ROLES,
    seed: int = SEED,
) -> Prepared:
    """Clean, encode, balance and split `rows`, and publish everything as one new version of `output`.

    By default, all rows are used for fitting and are balanced before the split. Copies of a payment then leak into
    both sets, which inflates test metrics. With `split_first`, fill values and scaler are fitted on the training
    rows only, and only those rows are balanced; use it whenever the test set is meant for model evaluation.

    If the key column is missing, a surrogate key is generated, but sampling then depends on the read order.
    """
    validate_strategy(strategy)
    spark = rows.sparkSession
    rows = _normalize_input(rows, roles)
    profile, class_sizes = TableProfile.with_classes(
        rows.drop(roles.key, *METADATA_COLUMNS), roles.label, roles.droppable
    )
    class_sizes.require_two_classes()

    fit_df = labelled_df = drop_unlabelled(rows, roles.label).drop(*profile.constant)
    if split_first:
        labelled_df = stratified_split(labelled_df, test_size, roles, seed)
        fit_df, _ = get_train_test(labelled_df)

    def encode_and_split(
        preprocessor: Preprocessor, version: Folder
    ) -> tuple[DataFrame, DataFrame]:
        encoded_df = version.write("encoded", preprocessor.apply(labelled_df))
        if split_first:
            train, test = (
                select_features(subset, roles) for subset in get_train_test(encoded_df)
            )
            split_df = union_train_test(
                balance(train, strategy, roles, seed), balance(test, NONE)
            )
        else:
            balanced_df = balance(
                select_features(encoded_df, roles), strategy, roles, seed
            )
            # Materialize undersampled data: it is far smaller than its source, and the split scans it three times.
            balanced_df = (
                materialize(balanced_df).rows
                if strategy == UNDERSAMPLE
                else balanced_df
            )
            split_df = stratified_split(balanced_df, test_size, roles, seed)
        return encoded_df, version.write("sets", split_df, partition_by="split")

    def fit_and_write(
        version: Folder,
    ) -> tuple[Preprocessor, DataFrame, DataFrame, DataFrame]:
        impute_cols = _get_columns_to_impute(profile, roles)
        preprocessor = Preprocessor.fit(
            fit_df,
            roles,
            fill=impute_cols,
            categories_from=labelled_df if split_first else None,
        )
        cleaned_df, (encoded_df, split_df), _ = run_concurrently(
            spark,
            lambda: version.write("cleaned", preprocessor.imputer.apply(labelled_df)),
            lambda: encode_and_split(preprocessor, version),
            lambda: preprocessor.save(version / "fitted"),
        )
        return preprocessor, cleaned_df, encoded_df, split_df

    def write_reports(folder: Folder) -> dict[str, DataFrame]:
        split_sizes = _compute_split_sizes(
            class_sizes, strategy, split_first, test_size
        ).withColumnRenamed("_class", roles.label)
        reports = {
            **_build_profile_reports(spark, profile),
            **_build_class_reports(class_sizes, roles),
            "split_sizes": split_sizes,
        }
        return folder.write_all(**reports)

    with Versions.at(spark, output, "prepared").publish() as version:
        (preprocessor, cleaned_df, encoded_df, split_df), reports = run_concurrently(
            spark,
            lambda: fit_and_write(version),
            lambda: write_reports(version / "reports"),
        )
    return Prepared(
        version,
        cleaned_df,
        encoded_df,
        select_features(encoded_df, roles),
        *get_train_test(split_df),
        preprocessor,
        reports,
    )


def clean_table(
    rows: DataFrame, output: str | None = None, roles: Roles = PAYMENT_ROLES
) -> DataFrame:
    """Cast the label, drop constant droppable columns and unlabelled rows, and impute all missing values.

    Publishes and returns the `cleaned` table. Also publishes the fill values and reports on the input's shape
    and missing values, computed before any rows are dropped.
    """
    spark = rows.sparkSession
    rows = _normalize_input(rows, roles)
    profile = TableProfile.of(rows.drop(roles.key, *METADATA_COLUMNS), roles.droppable)
    labelled_df = drop_unlabelled(rows, roles.label).drop(*profile.constant)
    imputer = Imputer.fit(labelled_df, _get_columns_to_impute(profile, roles))
    with Versions.at(spark, output, "cleaned").publish() as version:
        cleaned_df, *_ = run_concurrently(
            spark,
            lambda: version.write("cleaned", imputer.apply(labelled_df)),
            lambda: imputer.save(version / "fitted"),
            lambda: (version / "reports").write_all(
                **_build_profile_reports(spark, profile)
            ),
        )
    return cleaned_df


def publish_features(
    labelled_df: DataFrame, output: str | None = None, roles: Roles = PAYMENT_ROLES
) -> DataFrame:
    """Fit a preprocessor on labelled rows and return their feature table, without class balancing.

    The `features` table, its fitted state and its class counts are published as one version, so readers never
    see features and state from different runs.
    """
    spark = labelled_df.sparkSession
    rows = select_features(labelled_df, roles)
    preprocessor, class_sizes = run_concurrently(
        spark,
        lambda: Preprocessor.fit(rows, roles),
        lambda: ClassSizes.count(rows, roles.label),
    )
    with Versions.at(spark, output, "features").publish() as version:
        features_df, *_ = run_concurrently(
            spark,
            lambda: version.write("features", preprocessor.apply(rows)),
            lambda: preprocessor.save(version / "fitted"),
            lambda: (version / "reports").write(
                "class_counts", imbalance.class_distribution(class_sizes, roles.label)
            ),
        )
    return features_df


def _normalize_input(rows: DataFrame, roles: Roles) -> DataFrame:
    """Clean the column names, cast the label to an integer and add a surrogate key if the key is missing."""
    rows = cast_label(clean_headers(rows), roles.label)
    if roles.label not in rows.columns:
        raise ValueError(f"The table has no label column {roles.label!r}.")
    if roles.key in rows.columns:
        return rows
    return materialize_as_parquet(
        rows.select(F.monotonically_increasing_id().alias(roles.key), "*")
    ).rows


def _get_columns_to_impute(profile: TableProfile, roles: Roles) -> list[str]:
    """Return non-label columns with missing values, plus all features, which may have missing values in future data."""
    features = roles.features(profile.types)
    return [
        name
        for name, n_missing in profile.n_missing.items()
        if name != roles.label and (n_missing or name in features)
    ]


def _compute_split_sizes(
    class_sizes: ClassSizes, strategy: str, split_first: bool, test_size: float | int
) -> DataFrame:
    """Return row counts per split and class, derived from the class sizes to avoid rescanning the data."""
    input_sizes = class_sizes if split_first else class_sizes.balanced(strategy)
    quotas = input_sizes.apportion(
        input_sizes.n_rows - count_test_rows(input_sizes.n_rows, test_size)
    ).rows
    train = quotas.selectExpr("_class", "quota AS n")
    test = quotas.selectExpr("_class", "n - quota AS n")
    if split_first:
        train = ClassSizes.of(train.where("n > 0")).balanced(strategy).table.rows
    return (
        union_train_test(train, test)
        .where("n > 0")
        .selectExpr("split", "_class", "n AS n_rows")
    )


def _build_profile_reports(
    spark: SparkSession, profile: TableProfile
) -> dict[str, DataFrame]:
    return {"profile": profile.shape(spark), "missing_cells": profile.gaps(spark)}


def _build_class_reports(class_sizes: ClassSizes, roles: Roles) -> dict[str, DataFrame]:
    return {
        "class_counts": imbalance.class_distribution(class_sizes, roles.label),
        "imbalance_ratio": imbalance.imbalance_ratio(class_sizes),
        "balance_comparison": imbalance.balance_comparison(class_sizes),
    }
