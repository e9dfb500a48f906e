"""Class imbalance reports. Each aggregates first, so window functions process only one row per class or day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import (
    cells,
    named,
    nan_as_null,
    percent,
    fill_missing_categories,
    integer_divide,
)
from paysieve.operators.classes import (
    NONE,
    OVERSAMPLE,
    STRATEGIES,
    UNDERSAMPLE,
    ClassSizes,
)
from paysieve.operators.medians import describe_numeric
from paysieve.operators.running import add_row_number
from paysieve.operators.splitting import TEST, TRAIN, count_test_rows
from paysieve.roles import PAYMENT_ROLES, TEST_SIZE
from paysieve.session import run_concurrently

DATASET_NAMES = {
    NONE: "Original",
    OVERSAMPLE: "Oversampled",
    UNDERSAMPLE: "Undersampled",
}


def legit_to_fraud_ratio(
    legit_col: str = "n_legit", fraud_col: str = "n_fraud"
) -> Column:
    """Return the ratio of legitimate to fraudulent payments, rounded down, or the legitimate count if there is no fraud."""
    return integer_divide(F.col(legit_col), F.greatest(F.col(fraud_col), F.lit(1)))


def label_count_aggs(label: Column, weight: Column | int = 1) -> list[Column]:
    """Return the aggregates `n_legit`, `n_fraud` and `n_unlabelled`: weighted counts of labels 0, 1 and null."""
    conditions = {
        "n_legit": label == 0,
        "n_fraud": label == 1,
        "n_unlabelled": label.isNull(),
    }
    return [
        F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def class_distribution(
    sizes: ClassSizes, label: str = PAYMENT_ROLES.label
) -> DataFrame:
    """Return each class's name, count, percentage and rank by size."""
    ranked_df = add_row_number(
        sizes.table.rows,
        "place",
        by=[],
        order=[F.desc("n"), "_class"],
        n_rows=sizes.n_classes,
    )
    return ranked_df.select(
        F.col("_class").alias(label),
        F.when(F.col("_class") == 1, "Fraud")
        .otherwise("Legitimate")
        .alias("class_name"),
        "n",
        percent(F.col("n"), F.lit(sizes.n_rows)).alias("pct"),
        (F.col("place") + 1).alias("size_rank"),
    )


def imbalance_ratio(sizes: ClassSizes) -> DataFrame:
    """Return a single row with the class counts and the fraud-to-legitimate ratio as 1:N."""
    return (
        sizes.table.rows.agg(*label_count_aggs(F.col("_class"), F.col("n")))
        .select("n_legit", "n_fraud", legit_to_fraud_ratio().alias("ratio"))
        .withColumn("ratio_text", F.concat(F.lit("1:"), F.col("ratio").cast("string")))
    )


def balance_comparison(sizes: ClassSizes) -> DataFrame:
    """Return class counts and percentages for the original, oversampled and undersampled datasets."""

    def count_classes(strategy: str) -> DataFrame:
        return sizes.balanced(strategy).table.rows.agg(
            F.lit(DATASET_NAMES[strategy]).alias("dataset"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            *label_count_aggs(F.col("_class"), F.col("n")),
        )

    return reduce(DataFrame.union, map(count_classes, STRATEGIES)).select(
        "dataset",
        "n_rows",
        "n_legit",
        percent(F.col("n_legit"), F.col("n_rows")).alias("legit_pct"),
        "n_fraud",
        percent(F.col("n_fraud"), F.col("n_rows")).alias("fraud_pct"),
    )


def split_sizes(
    sizes: ClassSizes,
    test_size: float | int = TEST_SIZE,
    label: str = PAYMENT_ROLES.label,
) -> DataFrame:
    """Return train and test row counts per class for each balancing strategy, applied before the split."""

    def compute_split_counts(strategy: str) -> DataFrame:
        balanced = sizes.balanced(strategy)
        n_test = count_test_rows(balanced.n_rows, test_size)
        n_train = balanced.n_rows - n_test
        splits = [
            (TRAIN, F.col("quota"), n_train),
            (TEST, F.col("n") - F.col("quota"), n_test),
        ]
        records = [
            F.struct(
                F.lit(strategy).alias("strategy"),
                F.lit(split).alias("split"),
                F.col("_class").alias(label),
                n_rows.alias("n_rows"),
                F.lit(n_split).cast("bigint").alias("n_split"),
            )
            for split, n_rows, n_split in splits
        ]
        return balanced.apportion(n_train).rows.select(F.inline(F.array(*records)))

    spark = sizes.table.rows.sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(compute_split_counts, strategy) for strategy in STRATEGIES]
        ),
    )


def imbalance_by_segment(
    df: DataFrame, columns: Sequence[str], label: str = PAYMENT_ROLES.label
) -> DataFrame:
    """Return class counts and the imbalance ratio of labelled rows for each value of each column."""
    return (
        cells(fill_missing_categories(df, columns), columns, keep=[label])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"), *label_count_aggs(named(label)))
        .drop("n_unlabelled")
        .withColumns(
            {
                "fraud_pct": percent(F.col("n_fraud"), F.col("n_rows")),
                "ratio": legit_to_fraud_ratio(),
            }
        )
    )


def imbalance_by_day(
    df: DataFrame, day_col: str = "step", label: str = PAYMENT_ROLES.label
) -> DataFrame:
    """Return daily and cumulative class counts and imbalance ratios."""
    cumulative_window = Window.orderBy(day_col)
    return (
        df.where(F.col(day_col).isNotNull())
        .groupBy(day_col)
        .agg(*label_count_aggs(named(label)))
        .withColumn("ratio", legit_to_fraud_ratio())
        .withColumns(
            {
                "total_legit": F.sum("n_legit").over(cumulative_window),
                "total_fraud": F.sum("n_fraud").over(cumulative_window),
            }
        )
        .withColumn("total_ratio", legit_to_fraud_ratio("total_legit", "total_fraud"))
    )


def amount_profile(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarise `amount` per group: present and missing counts, exact median, mean and population standard deviation."""
    return describe_numeric(
        nan_as_null(df.select(*group_cols, "amount")), group_cols, "amount"
    ).rows.select(
        *group_cols,
        "n_present",
        "n_missing",
        F.col("median").alias("median_amount"),
        F.col("mean").alias("mean_amount"),
        F.sqrt("variance").alias("std_amount"),
    )
