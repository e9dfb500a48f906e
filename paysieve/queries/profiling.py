"""Data profiling queries for the raw payment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import fill_missing_categories
from paysieve.operators import profiling, sketches
from paysieve.operators.cleaning import drop_unlabelled
from paysieve.operators.merging import latest_messages
from paysieve.operators.profiling import TableProfile
from paysieve.roles import (
    CATEGORICAL_FEATURES,
    PAYMENT_COLUMNS,
    TEXT_COLUMNS,
    ZIP_CODE_COLUMNS,
)
from paysieve.sources.tables import read_table

PAYMENTS_SQL = (
    "SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM payments"
)

PAYMENT_CELLS_SQL = f"""
SELECT column_name, value FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM ({PAYMENTS_SQL}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

LATEST_MESSAGES_SQL = """
SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM payment_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and schema of the payments table after dropping constant zip code columns."""
    return TableProfile.of(
        read_table(spark, data_dir, "payments").drop("row_id"), ZIP_CODE_COLUMNS
    ).shape(spark)


TABLE_PROFILE_SQL = f"""
SELECT column_name, row_number() OVER (ORDER BY ordinal_position) AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM payments) AS n_rows, count(*) OVER () AS n_columns
FROM information_schema.columns
WHERE table_name = 'payments' AND column_name <> 'row_id' AND (column_name NOT LIKE 'zip%' OR column_name IN (
    SELECT column_name FROM ({PAYMENT_CELLS_SQL}) GROUP BY ALL HAVING count(DISTINCT value) > 1))
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each payment column that has any, to identify columns that need imputation."""
    return TableProfile.of(read_table(spark, data_dir, "payments").drop("row_id")).gaps(
        spark
    )


NULL_COUNTS_SQL = f"""
SELECT column_name, count(*) AS n_missing, (sum(count(*)) OVER ())::BIGINT AS total_missing
FROM ({PAYMENT_CELLS_SQL}) WHERE value IS NULL GROUP BY column_name
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each payment column, including identifiers."""
    return profiling.distinct_counts(
        read_table(spark, data_dir, "payments"), PAYMENT_COLUMNS
    )


DISTINCT_COUNTS_SQL = f"""
UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (row_id))) FROM ({PAYMENTS_SQL}))
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, as a cheap way to size vocabularies before fitting them."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "payments"), PAYMENT_COLUMNS
    )


def approx_mode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mode of each string column, as a cheap option for high-cardinality identifiers."""
    return sketches.estimate_modes(
        read_table(spark, data_dir, "payments"), TEXT_COLUMNS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of the amount, per purchase category and class."""
    payments = fill_missing_categories(
        drop_unlabelled(read_table(spark, data_dir, "payments")), ["category"]
    )
    return sketches.estimate_quantiles(
        payments, ["category", "fraud"], "amount", [1, 25, 50, 75, 99]
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies in the latest feed messages with historical data to detect when to refit."""
    feed = latest_messages(
        read_table(spark, data_dir, "payment_feed"), CATEGORICAL_FEATURES
    )
    return profiling.category_drift(
        read_table(spark, data_dir, "payments"), feed, CATEGORICAL_FEATURES
    )


FEED_DRIFT_SQL = f"""
WITH sides AS (
    SELECT false AS in_feed, age, gender, category FROM payments
    UNION ALL SELECT true, age, gender, category FROM ({LATEST_MESSAGES_SQL})
), counts AS (
    SELECT column_name, coalesce(cell, 'nan') AS value,
           count(*) FILTER (NOT in_feed) AS n_history, count(*) FILTER (in_feed) AS n_feed
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN (age, gender, category)) GROUP BY ALL
)
SELECT *, 100 * n_history / nullif(sum(n_history) OVER own, 0) AS history_pct,
       100 * n_feed / nullif(sum(n_feed) OVER own, 0) AS feed_pct,
       CASE WHEN n_history = 0 THEN 'new' WHEN n_feed = 0 THEN 'gone' ELSE 'known' END AS status
FROM counts WINDOW own AS (PARTITION BY column_name)
"""
