"""Preprocessing pipeline that is fitted on the payment history and transforms payments into model features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import existing_columns, named, fill_missing_categories
from paysieve.operators.census import ColumnStats
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.imputing import Imputer
from paysieve.operators.scaling import Moments, Scaler
from paysieve.roles import PAYMENT_ROLES, Roles
from paysieve.session import run_concurrently
from paysieve.sources.folders import Folder
from paysieve.sources.tables import create_small_df

OK, UNSEEN = "ok", "unseen"

_TABLE_NAME = "feature_names"
_SCHEMA = "feature_no bigint, feature_name string, is_encoded boolean"


@dataclass(frozen=True)
class Preprocessor:
    """A fitted imputer, category vocabulary and scaler, with the ordered feature names."""

    imputer: Imputer
    vocabulary: Vocabulary
    scaler: Scaler
    feature_names: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: Roles = PAYMENT_ROLES,
        *,
        fill: Sequence[str] | None = None,
        categories_from: DataFrame | None = None,
    ) -> Preprocessor:
        """Fit the imputer on `df`, and the vocabulary and scaler on the imputed data.

        Where possible, all three are derived from the same column statistics to avoid scanning the imputed data.

        Args:
            fill: the columns to impute; defaults to the feature columns.
            categories_from: a larger DataFrame to fit the vocabulary on, such as the union of train and test.
        """
        feature_names = roles.features(df.columns)
        categorical_cols = existing_columns(df, roles.categorical)
        numeric_cols = existing_columns(df, roles.numeric)
        vocabulary_cols = categorical_cols if categories_from is None else ()
        column_stats = ColumnStats.take(
            df,
            feature_names if fill is None else fill,
            codes=vocabulary_cols,
            moments=True,
        )
        imputer = Imputer.of(column_stats)

        def fit_vocabulary() -> Vocabulary:
            if column_stats.vocabulary:
                return column_stats.vocabulary
            return Vocabulary.fit(
                imputer.apply(df if categories_from is None else categories_from),
                categorical_cols,
            )

        def fit_scaler() -> Scaler:
            numeric_stats = {
                name: stats
                for name in numeric_cols
                if (stats := column_stats.numbers.get(name))
            }
            imputed_moments = [
                Moments.of(name, stats.n_present, stats.mean, stats.variance).filled(
                    stats.n_missing, stats.median
                )
                for name, stats in numeric_stats.items()
            ]
            fallback_scaler = Scaler.fit(
                imputer.apply(df),
                [name for name in numeric_cols if name not in numeric_stats],
            )
            return Scaler(tuple(sorted([*imputed_moments, *fallback_scaler.moments])))

        return cls(
            imputer,
            *run_concurrently(df.sparkSession, fit_vocabulary, fit_scaler),
            tuple(feature_names),
        )

    def with_numbers(self, df: DataFrame, columns: Sequence[str]) -> Preprocessor:
        """Return a copy with extra numeric features, which are scaled using statistics from `df` and never imputed."""
        scaler = Scaler(
            tuple(sorted([*self.scaler.moments, *Scaler.fit(df, columns).moments]))
        )
        return replace(
            self, scaler=scaler, feature_names=(*self.feature_names, *columns)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute, encode and scale the columns, keeping their names. The job fails on an unseen category."""
        return self.scaler.apply(self.vocabulary.encode(self.imputer.apply(df)))

    def apply_leniently(self, df: DataFrame) -> DataFrame:
        """Like `apply`, but for new data: unseen categories become null and are recorded in the `unseen` map column."""
        return self.scaler.apply(self.encode_leniently(df))

    def encode_leniently(self, df: DataFrame) -> DataFrame:
        """Like `apply_leniently`, but skip scaling, which can be applied later."""
        return self.vocabulary.encode_leniently(self.imputer.apply(df))

    def screen(self, df: DataFrame) -> DataFrame:
        """Run `apply_leniently`, then set all features to null in rows with an unseen category."""
        return mask_unseen_rows(
            self.apply_leniently(df), existing_columns(df, self.feature_names)
        )

    def invert(self, df: DataFrame) -> DataFrame:
        """Convert category codes and z-scores back to their original values. Imputation is not reversed."""
        return self.scaler.invert(self.vocabulary.decode(df))

    def save(self, folder: Folder) -> None:
        records = [
            (index, name, name in self.vocabulary.columns)
            for index, name in enumerate(self.feature_names, 1)
        ]
        records += [
            (None, name, True)
            for name in self.vocabulary.columns
            if name not in self.feature_names
        ]
        run_concurrently(
            folder.spark,
            lambda: self.imputer.save(folder),
            lambda: self.vocabulary.save(folder),
            lambda: self.scaler.save(folder),
            lambda: folder.write(
                _TABLE_NAME, create_small_df(folder.spark, records, _SCHEMA)
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> Preprocessor:
        records = folder.read(_TABLE_NAME, _SCHEMA).collect()
        imputer, vocabulary, scaler = run_concurrently(
            folder.spark,
            lambda: Imputer.load(folder),
            lambda: Vocabulary.load(
                folder, [name for _, name, is_encoded in records if is_encoded]
            ),
            lambda: Scaler.load(folder),
        )
        features = sorted(
            (index, name) for index, name, _ in records if index is not None
        )
        return cls(imputer, vocabulary, scaler, tuple(name for _, name in features))


def mask_unseen_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `status` ('ok' or 'unseen') to leniently preprocessed rows, setting `columns` to null in 'unseen' rows."""
    is_known = F.size("unseen") == 0
    masked_cols = {name: F.when(is_known, named(name)) for name in columns}
    return df.withColumns(
        {**masked_cols, "status": F.when(is_known, OK).otherwise(UNSEEN)}
    )


def encode_and_scale(
    df: DataFrame, roles: Roles = PAYMENT_ROLES
) -> tuple[DataFrame, Preprocessor]:
    """Fit and apply category encoding and scaling, keeping every column and row.

    Nothing is imputed: missing categories are encoded as the string 'nan', and missing numeric values stay null.
    """
    filled_df = fill_missing_categories(df, existing_columns(df, roles.categorical))
    preprocessor = Preprocessor.fit(filled_df, roles, fill=())
    return preprocessor.apply(filled_df), preprocessor


def select_features(df: DataFrame, roles: Roles = PAYMENT_ROLES) -> DataFrame:
    """Select the key, the feature columns in schema order, and the label."""
    return df.select(
        *[named(name) for name in (roles.key, *roles.features(df.columns), roles.label)]
    )
