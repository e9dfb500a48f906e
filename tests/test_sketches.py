"""Check sketch-based estimates against exact results."""

import numpy as np
from pyspark.sql import functions as F

from paysieve.operators.sketches import estimate_distinct_counts, estimate_modes
from paysieve.queries.cleaning import approx_median_impute
from paysieve.queries.profiling import (
    DISTINCT_COUNTS_SQL,
    approx_amount_quantiles,
    approx_distinct_counts,
    approx_mode_values,
)
from tests.support import assert_matches_sql, records, run_sql


def test_low_cardinality_distinct_counts_are_exact(spark, odd_dir):
    assert_matches_sql(
        approx_distinct_counts(spark, odd_dir).drop("n_present"),
        odd_dir,
        DISTINCT_COUNTS_SQL,
    )


def test_high_cardinality_distinct_estimates_ignore_order_and_duplicates(spark):
    def estimate(df):
        return records(
            estimate_distinct_counts(
                df.withColumn("none", F.lit(None).cast("string")), ["id", "none"]
            )
        )

    ids_df = spark.range(200_000, numPartitions=1)
    (_, _, n_distinct), null_column_counts = estimate(ids_df)
    assert abs(n_distinct - 200_000) < 10_000
    assert null_column_counts == ("none", 0, 0)
    assert estimate(ids_df.union(ids_df).repartition(7))[0] == (
        "id",
        400_000,
        n_distinct,
    )


def test_low_cardinality_modes_are_exact(spark, odd_dir):
    payments = run_sql(odd_dir, "FROM payments").df()
    for name, n_present, value, n_estimate in records(
        approx_mode_values(spark, odd_dir)
    ):
        counts = payments[name].value_counts()
        assert (n_present, n_estimate, counts[value]) == (
            counts.sum(),
            counts.max(),
            counts.max(),
        )


def test_high_cardinality_modes_are_within_error_bounds(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 200 = 0, '', hex(id)) AS buried",
        "hex(id) AS all_rare",
        "string(NULL) AS none",
    )
    all_unique_mode, heavy_hitter_mode, all_null_mode = records(
        estimate_modes(df, df.columns)
    )
    assert heavy_hitter_mode[2] == "" and abs(heavy_hitter_mode[3] - 1500) <= 300
    assert int(all_unique_mode[2], 16) < 300_000 and 1 <= all_unique_mode[3] <= 301
    assert all_null_mode == ("none", 0, None, 0)


def test_quantiles_are_within_rank_error_bound(spark, any_dir):
    sql = "SELECT coalesce(category, 'nan'), fraud, list(amount) FROM payments"
    grouped_rows = run_sql(
        any_dir, f"{sql} WHERE fraud IS NOT NULL AND NOT isnan(amount) GROUP BY ALL"
    ).fetchall()
    amounts_by_group = {
        (category, fraud): np.array(amounts)
        for category, fraud, amounts in grouped_rows
    }
    quantiles = records(approx_amount_quantiles(spark, any_dir))
    assert len(quantiles) == 5 * len(amounts_by_group)
    for category, fraud, pct, n, amount in quantiles:
        amounts = amounts_by_group[category, fraud]
        assert n == len(amounts) and amount in amounts
        assert (
            (amounts < amount).mean() - 0.001
            <= pct / 100
            <= (amounts <= amount).mean() + 0.001
        )


def test_approx_median_imputes_only_missing_values(spark, any_dir):
    original = run_sql(
        any_dir,
        "SELECT amount, balance, distance_km FROM wide_payments ORDER BY row_id",
    ).df()
    imputed = approx_median_impute(spark, any_dir).orderBy("row_id").toPandas()
    assert (imputed["n_missing"] == original.isna().sum(axis=1)).all()
    for name, column in original.items():
        values = column.dropna()
        fill_values = imputed[name][column.isna()].dropna().unique()
        assert (imputed[name][values.index] == values).all()
        assert (imputed[name].isna() == values.empty).all() and len(fill_values) <= 1
        assert all(
            max((values < fill).mean(), (values > fill).mean()) <= 0.501
            for fill in fill_values
        )
