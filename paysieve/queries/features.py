"""Queries for label encoding, standard scaling and building the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import fill_missing_categories
from paysieve.operators import preprocessor
from paysieve.operators.cleaning import clean_labels
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.preprocessor import Preprocessor
from paysieve.operators.scaling import Scaler
from paysieve.plans.prepare import publish_features
from paysieve.queries.cleaning import (
    LABELLED_PAYMENTS_SQL,
    impute_median_sql,
    impute_mode_sql,
)
from paysieve.roles import CATEGORICAL_FEATURES, FEATURES
from paysieve.session import run_concurrently
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table

_WIDE_MEASURE_COLUMNS = ("amount", "instalments", "fee", "balance", "distance_km")

NAN_FILLED_PAYMENTS_SQL = """
SELECT * REPLACE (coalesce(age, 'nan') AS age, coalesce(gender, 'nan') AS gender,
                  coalesce(category, 'nan') AS category, if(isnan(amount), NULL, amount) AS amount)
FROM payments
"""


def label_encode_sql(*columns: str) -> str:
    """Build a SELECT list that label-encodes string columns as zero-based integers."""
    return ", ".join(
        f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name}) - 1) AS {name}"
        for name in columns
    )


def z_scores_sql(*columns: str) -> str:
    """Build a SELECT list that standardizes numeric columns."""
    template = "if(min({0}) OVER () = max({0}) OVER (), 0 * {0}, ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ())"
    return ", ".join(
        template.format(f"if(isnan({name}), NULL, {name}::DOUBLE)") + f" AS {name}"
        for name in columns
    )


def features_sql(labelled_sql: str) -> str:
    """Build the feature table query for the payments returned by `labelled_sql`."""
    return f"""
    WITH labelled AS ({labelled_sql}), filled AS (
        SELECT row_id, {impute_mode_sql('labelled', *CATEGORICAL_FEATURES)}, {impute_median_sql('labelled', 'amount')}, fraud
        FROM labelled
    )
    SELECT row_id, {label_encode_sql(*CATEGORICAL_FEATURES)}, {z_scores_sql('amount')}, fraud FROM filled
    """


def label_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the vocabulary for age, gender and category, and publish it for reuse."""
    payments = fill_missing_categories(
        read_table(spark, data_dir, "payments"), CATEGORICAL_FEATURES
    )
    with Versions.at(spark, output, "vocabulary").publish() as version:
        return Vocabulary.fit(payments, CATEGORICAL_FEATURES).save(version)


VOCABULARY_SQL = f"""
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
FROM ({NAN_FILLED_PAYMENTS_SQL}) UNPIVOT (value FOR column_name IN (age, gender, category)) GROUP BY 1, 2
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each payment's age, gender and category, treating missing values as the string 'nan'."""
    payments = fill_missing_categories(
        read_table(spark, data_dir, "payments").select("row_id", *CATEGORICAL_FEATURES),
        CATEGORICAL_FEATURES,
    )
    return Vocabulary.fit(payments, CATEGORICAL_FEATURES).encode(payments)


CATEGORY_CODES_SQL = f"SELECT row_id, {label_encode_sql(*CATEGORICAL_FEATURES)} FROM ({NAN_FILLED_PAYMENTS_SQL})"


def encode_identifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each payment's customer and merchant as dense integer ids, and publish both vocabularies."""
    columns = ("customer", "merchant")
    payments = fill_missing_categories(
        read_table(spark, data_dir, "payments").select("row_id", *columns), columns
    )
    vocabulary = Vocabulary.fit(payments, columns)
    with Versions.at(spark, output, "identifiers").publish() as version:
        vocabulary.save(version)
    return vocabulary.encode(payments).withColumnsRenamed(
        {name: f"{name}_code" for name in columns}
    )


IDENTIFIER_CODES_SQL = """
SELECT row_id, dense_rank() OVER (ORDER BY coalesce(customer, 'nan')) - 1 AS customer_code,
       dense_rank() OVER (ORDER BY coalesce(merchant, 'nan')) - 1 AS merchant_code
FROM payments
"""


def scaler_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean, variance and scale of the `wide_payments` measure columns, and publish them for reuse."""
    with Versions.at(spark, output, "scaler").publish() as version:
        return Scaler.fit(
            read_table(spark, data_dir, "wide_payments"), _WIDE_MEASURE_COLUMNS
        ).save(version)


SCALER_STATS_SQL = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, if(min(x) = max(x), 0, var_pop(x)) AS variance,
       if(variance = 0, 1, sqrt(variance)) AS scale
FROM (SELECT column_name, if(isnan(cell), NULL, cell) AS x
      FROM wide_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({', '.join(_WIDE_MEASURE_COLUMNS)})))
GROUP BY column_name
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the `wide_payments` measure columns. Missing values stay null, and constant columns become 0."""
    wide_df = read_table(spark, data_dir, "wide_payments").select(
        "row_id", *_WIDE_MEASURE_COLUMNS
    )
    return Scaler.fit(wide_df, _WIDE_MEASURE_COLUMNS).apply(wide_df)


Z_SCORES_SQL = (
    f"SELECT row_id, {z_scores_sql(*_WIDE_MEASURE_COLUMNS)} FROM wide_payments"
)


def encode_and_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode and scale the feature columns of the uncleaned payments, and publish the vocabularies and scaler."""
    encoded_df, fitted = preprocessor.encode_and_scale(
        read_table(spark, data_dir, "payments")
    )
    with Versions.at(spark, output, "encoders").publish() as version:
        fitted.save(version / "fitted")
    return encoded_df


ENCODED_PAYMENTS_SQL = f"""
SELECT row_id, step, customer, {label_encode_sql('age', 'gender')}, zipcodeori, merchant, zipmerchant,
       {label_encode_sql('category')}, {z_scores_sql('amount')}, fraud
FROM ({NAN_FILLED_PAYMENTS_SQL})
"""


def inverse_transform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the encoded features and fitted state, then recover the original values from those files alone."""
    encoded_df, fitted = preprocessor.encode_and_scale(
        read_table(spark, data_dir, "payments").select("row_id", *FEATURES)
    )
    with Versions.at(spark, output, "encoded").publish() as version:
        run_concurrently(
            spark,
            lambda: version.write("encoded", encoded_df),
            lambda: fitted.save(version / "fitted"),
        )
    decoded_df = Preprocessor.load(version / "fitted").invert(version.read("encoded"))
    return decoded_df.withColumn("amount", F.round("amount", 4))


DECODED_FEATURES_SQL = f"SELECT row_id, age, gender, category, round(amount, 4) AS amount FROM ({NAN_FILLED_PAYMENTS_SQL})"


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the imputed, encoded and scaled features with their label and fitted state, without class balancing."""
    return publish_features(
        clean_labels(read_table(spark, data_dir, "payments")), output
    )


FEATURE_MATRIX_SQL = features_sql(LABELLED_PAYMENTS_SQL)


def prepare_wide_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from `wide_payments`, which has no gender column. Its extra columns are only imputed."""
    wide_df = read_table(spark, data_dir, "wide_payments")
    return publish_features(
        clean_labels(
            wide_df.withColumn("instalments", F.col("instalments").cast("double"))
        ),
        output,
    )


WIDE_FEATURES_SQL = f"""
WITH labelled AS (SELECT * FROM wide_payments WHERE NOT isnan(fraud)), filled AS (
    SELECT row_id, fraud, {impute_mode_sql('labelled', 'age', 'category', 'channel', 'currency', 'memo')},
           {impute_median_sql('labelled', *_WIDE_MEASURE_COLUMNS)}
    FROM labelled
)
SELECT row_id, {label_encode_sql('age', 'category')}, {z_scores_sql('amount')},
       channel, currency, instalments, fee, balance, distance_km, memo, trunc(fraud)::BIGINT AS fraud
FROM filled
"""
