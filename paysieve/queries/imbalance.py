"""Class imbalance reports: overall, by segment, by day and after resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import fill_missing_categories
from paysieve.operators import imbalance
from paysieve.operators.classes import ClassSizes
from paysieve.operators.cleaning import drop_unlabelled
from paysieve.roles import CATEGORICAL_FEATURES
from paysieve.sources.tables import read_table

BALANCED_SIZES_SQL = """
UNPIVOT (SELECT fraud, count(*) AS "none", max(count(*)) OVER () AS oversample, min(count(*)) OVER () AS undersample
         FROM payments WHERE fraud IS NOT NULL GROUP BY fraud)
ON "none", oversample, undersample INTO NAME strategy VALUE n
"""


def _load_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_unlabelled(read_table(spark, data_dir, "payments"))


def _count_class_sizes(spark: SparkSession, data_dir: str) -> ClassSizes:
    return ClassSizes.count(_load_labelled_payments(spark, data_dir), "fraud")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of payments in each class."""
    return imbalance.class_distribution(_count_class_sizes(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT fraud, if(fraud = 1, 'Fraud', 'Legitimate') AS class_name, count(*) AS n,
       100 * n / sum(n) OVER () AS pct, row_number() OVER (ORDER BY n DESC, fraud) AS size_rank
FROM payments WHERE fraud IS NOT NULL GROUP BY fraud
"""


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of fraudulent to legitimate payments as 1:N."""
    return imbalance.imbalance_ratio(_count_class_sizes(spark, data_dir))


IMBALANCE_RATIO_SQL = """
SELECT count(*) FILTER (fraud = 0) AS n_legit, count(*) FILTER (fraud = 1) AS n_fraud,
       n_legit // greatest(n_fraud, 1) AS ratio, '1:' || ratio AS ratio_text
FROM payments
"""


def balance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class counts of the original, oversampled and undersampled payments."""
    return imbalance.balance_comparison(_count_class_sizes(spark, data_dir))


BALANCE_COMPARISON_SQL = f"""
SELECT dataset, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (fraud = 0), 0)::BIGINT AS n_legit, 100 * n_legit / nullif(n_rows, 0) AS legit_pct,
       coalesce(sum(n) FILTER (fraud = 1), 0)::BIGINT AS n_fraud, 100 * n_fraud / nullif(n_rows, 0) AS fraud_pct
FROM (VALUES ('none', 'Original'), ('oversample', 'Oversampled'), ('undersample', 'Undersampled')) t(strategy, dataset)
LEFT JOIN ({BALANCED_SIZES_SQL}) USING (strategy) GROUP BY dataset
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test sizes per class for each resampling strategy."""
    return imbalance.split_sizes(_count_class_sizes(spark, data_dir))


SPLIT_SIZES_SQL = f"""
WITH sized AS (
    SELECT *, sum(n) OVER (PARTITION BY strategy) AS total, total - (total + 4) // 5 AS n_train
    FROM ({BALANCED_SIZES_SQL})
), shared AS (
    SELECT *, n * n_train // total + (
        row_number() OVER (PARTITION BY strategy ORDER BY n * n_train % total DESC, fraud)
        <= n_train - sum(n * n_train // total) OVER (PARTITION BY strategy))::INT AS places
    FROM sized
)
SELECT strategy, 'train' AS split, fraud, places::BIGINT AS n_rows, n_train::BIGINT AS n_split FROM shared
UNION ALL SELECT strategy, 'test', fraud, (n - places)::BIGINT, (total - n_train)::BIGINT FROM shared
"""


def imbalance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class imbalance within each age band, gender and purchase category."""
    return imbalance.imbalance_by_segment(
        _load_labelled_payments(spark, data_dir), CATEGORICAL_FEATURES
    )


IMBALANCE_BY_SEGMENT_SQL = """
SELECT column_name, coalesce(cell, 'nan') AS value, count(*) AS n_rows,
       count(*) FILTER (fraud = 0) AS n_legit, count(*) FILTER (fraud = 1) AS n_fraud,
       100 * n_fraud / n_rows AS fraud_pct, n_legit // greatest(n_fraud, 1) AS ratio
FROM payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (age, gender, category))
WHERE fraud IS NOT NULL GROUP BY 1, 2
"""


def imbalance_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative class counts, to help choose how much history to train on."""
    return imbalance.imbalance_by_day(read_table(spark, data_dir, "payments"))


IMBALANCE_BY_STEP_SQL = """
WITH daily AS (
    SELECT step, count(*) FILTER (fraud = 0) AS n_legit, count(*) FILTER (fraud = 1) AS n_fraud,
           count(*) FILTER (fraud IS NULL) AS n_unlabelled, n_legit // greatest(n_fraud, 1) AS ratio
    FROM payments WHERE step IS NOT NULL GROUP BY step
)
SELECT *, (sum(n_legit) OVER (ORDER BY step))::BIGINT AS total_legit,
       (sum(n_fraud) OVER (ORDER BY step))::BIGINT AS total_fraud,
       total_legit // greatest(total_fraud, 1) AS total_ratio
FROM daily
"""


def amount_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile amounts by purchase category and class: missing count, exact median, mean and standard deviation."""
    return imbalance.amount_profile(
        fill_missing_categories(_load_labelled_payments(spark, data_dir), ["category"]),
        ["category", "fraud"],
    )


AMOUNT_PROFILE_SQL = """
SELECT category, fraud, count(amount) AS n_present, count(*) - count(amount) AS n_missing,
       median(amount) AS median_amount, avg(amount) AS mean_amount, stddev_pop(amount) AS std_amount
FROM (SELECT coalesce(category, 'nan') AS category, fraud, if(isnan(amount), NULL, amount) AS amount FROM payments)
WHERE fraud IS NOT NULL GROUP BY ALL
"""
