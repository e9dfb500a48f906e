"""Queries for label cleaning, constant column removal and missing value imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import nan_as_null, present
from paysieve.operators import cleaning
from paysieve.operators.imputing import Imputer
from paysieve.queries.profiling import PAYMENTS_SQL
from paysieve.roles import TEXT_COLUMNS
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table, create_small_df

_WIDE_NUMERIC_COLUMNS = (
    "step",
    "zipcodeori",
    "zipmerchant",
    "amount",
    "instalments",
    "fee",
    "balance",
    "distance_km",
)


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each `wide_payments` row, both as the original float and cast to an integer."""
    wide_df = read_table(spark, data_dir, "wide_payments")
    return cleaning.cast_label(
        wide_df.select(
            "row_id", present(wide_df, "fraud").alias("given_fraud"), "fraud"
        )
    )


CAST_LABEL_SQL = """
SELECT row_id, if(isnan(fraud), NULL, fraud) AS given_fraud, trunc(given_fraud)::BIGINT AS fraud FROM wide_payments
"""


def drop_null_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that have a label and can therefore be used for training."""
    return nan_as_null(
        cleaning.drop_unlabelled(read_table(spark, data_dir, "payments"))
    )


LABELLED_PAYMENTS_SQL = f"{PAYMENTS_SQL} WHERE fraud IS NOT NULL"


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows of `wide_payments`, with the label truncated to an integer."""
    wide_df = read_table(spark, data_dir, "wide_payments")
    return cleaning.clean_labels(
        wide_df.select("row_id", "step", "customer", "merchant", "fraud")
    )


CLEAN_LABELS_SQL = """
SELECT row_id, step, customer, merchant, trunc(fraud)::BIGINT AS fraud FROM wide_payments WHERE NOT isnan(fraud)
"""


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both payment tables without constant zip columns, and report each column's status and new position."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("payments", "wide_payments")
    }
    with Versions.at(spark, output, "narrowed").publish() as version:
        pruned_tables = version.write_all(
            **{name: cleaning.drop_constant_columns(df) for name, df in tables.items()}
        )
    records = []
    for table_name, df in tables.items():
        positions = {
            name: position
            for position, name in enumerate(pruned_tables[table_name].columns, 1)
        }
        records += [
            (table_name, name, name not in positions, positions.get(name))
            for name in df.columns
        ]
    return create_small_df(
        spark,
        records,
        "table_name string, column_name string, dropped boolean, column_no bigint",
    )


CONSTANT_COLUMNS_SQL = """
WITH variety AS (
    UNPIVOT (SELECT 'payments' AS table_name, count(DISTINCT COLUMNS('^zip')) FROM payments
             UNION ALL SELECT 'wide_payments', count(DISTINCT COLUMNS('^zip')) FROM wide_payments)
    ON COLUMNS('^zip') INTO NAME column_name VALUE n_distinct
)
SELECT table_name, column_name, coalesce(n_distinct <= 1, false) AS dropped,
       if(dropped, NULL, row_number() OVER (PARTITION BY table_name, dropped ORDER BY ordinal_position)) AS column_no
FROM information_schema.columns LEFT JOIN variety USING (table_name, column_name)
WHERE table_name IN ('payments', 'wide_payments')
"""


def fill_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each column's imputation value on the labelled payments, and publish the values for reuse."""
    payments = cleaning.drop_unlabelled(read_table(spark, data_dir, "payments")).drop(
        "row_id", "fraud"
    )
    with Versions.at(spark, output, "fill-values").publish() as version:
        return Imputer.fit(payments, payments.columns).save(version)


FILL_VALUES_SQL = f"""
WITH labelled AS ({LABELLED_PAYMENTS_SQL}), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM labelled UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer, age, gender, merchant, category))
    GROUP BY ALL
)
SELECT column_name, 'mode' AS strategy, coalesce(max(n) FILTER (value IS NULL), 0) AS n_missing,
       first(value ORDER BY value IS NULL, n DESC, value) AS text_value, NULL::DOUBLE AS number_value
FROM counts GROUP BY column_name
UNION ALL
SELECT column_name, 'median', count(*) - count(value), NULL, median(value)
FROM labelled UNPIVOT INCLUDE NULLS (value FOR column_name IN (step, zipcodeori, zipmerchant, amount))
GROUP BY column_name
"""


def impute_mode_sql(table: str, *columns: str) -> str:
    """Build a SELECT list that imputes string columns of `table` with their mode."""
    mode_sql = "SELECT {0} FROM {1} WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1"
    return ", ".join(
        f"coalesce({name}, ({mode_sql.format(name, table)})) AS {name}"
        for name in columns
    )


def impute_median_sql(table: str, *columns: str) -> str:
    """Build a SELECT list that imputes numeric columns of `table` with their median."""
    exprs = {name: f"if(isnan({name}), NULL, {name}::DOUBLE)" for name in columns}
    return ", ".join(
        f"coalesce({expr}, (SELECT median({expr}) FROM {table})) AS {name}"
        for name, expr in exprs.items()
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the payments' string columns, including identifiers, with each column's mode."""
    payments = read_table(spark, data_dir, "payments").select("row_id", *TEXT_COLUMNS)
    return Imputer.fit(payments, TEXT_COLUMNS).apply(payments)


MODE_IMPUTATION_SQL = (
    f"SELECT row_id, {impute_mode_sql('payments', *TEXT_COLUMNS)} FROM payments"
)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of `wide_payments` to double and impute each with its exact median."""
    wide_df = read_table(spark, data_dir, "wide_payments")
    numeric_df = wide_df.select(
        "row_id", *[F.col(name).cast("double") for name in _WIDE_NUMERIC_COLUMNS]
    )
    return Imputer.fit(numeric_df, _WIDE_NUMERIC_COLUMNS).apply(numeric_df)


MEDIAN_IMPUTATION_SQL = f"SELECT row_id, {impute_median_sql('wide_payments', *_WIDE_NUMERIC_COLUMNS)} FROM wide_payments"


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute three numeric columns with a single-pass approximate median, and count each row's missing values."""
    columns = ("amount", "balance", "distance_km")
    wide_df = read_table(spark, data_dir, "wide_payments").select("row_id", *columns)
    n_missing = sum(present(wide_df, name).isNull().cast("bigint") for name in columns)
    return Imputer.fit(wide_df, columns, exact=False).apply(
        wide_df.withColumn("n_missing", n_missing)
    )
