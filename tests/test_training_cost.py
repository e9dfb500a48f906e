"""Training must read its input only once, regardless of the number of iterations."""

import pytest
from pyspark.sql import functions as F

from paysieve.graph.network import CUSTOMER
from paysieve.models.newton import (
    DesignSpec,
    ModelVariant,
    fit_logistic,
    fit_logistic_variants,
)
from paysieve.operators.joins import CachedLookupJoin
from paysieve.operators.measured import materialize
from tests.support import assert_same_rows, generate_payments


def test_training_rows_are_computed_once_across_iterations(spark):
    n_reads = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_reads.add(batch.num_rows)
            yield batch

    df = generate_payments(spark, 1_000)
    design = DesignSpec(
        F.col("fraud") == 1,
        F.lit(0.001),
        [F.col("amount") / 1_000],
        [F.col("category")],
        7,
    )
    fit_logistic(df.mapInArrow(count_rows, df.schema), design, 1e-3)
    assert n_reads.value == 1_000


def test_variants_with_knots_and_unused_features_match_explicit_designs(spark):
    df = generate_payments(spark, 1_000)
    amount = F.round("amount", -1)
    step = F.col("step") / 100

    def build_design(*numeric_features):
        return DesignSpec(
            F.col("fraud") == 1, F.lit(0.001), numeric_features, [F.col("category")], 7
        )

    def ramp(low, high, floor=0, ceiling=1):
        return F.least(
            F.greatest((amount - low) / (high - low), F.lit(floor)), F.lit(ceiling)
        )

    variants = [
        ModelVariant(1e-3, {1: (100, 300, 600, 900)}),
        ModelVariant(1e-3, {1: (200, 500, 800)}, unused=[0]),
    ]
    explicit_designs = [
        build_design(
            step,
            ramp(100, 300, floor=None),
            ramp(300, 600),
            ramp(600, 900, ceiling=None),
        ),
        build_design(ramp(200, 500, floor=None), ramp(500, 800, ceiling=None)),
        build_design(step, amount),
    ]
    solutions = fit_logistic_variants(
        df, build_design(step, amount), [*variants, ModelVariant(1e-3, {})]
    )
    for solution, design in zip(solutions, explicit_designs, strict=True):
        assert solution == pytest.approx(fit_logistic(df, design, 1e-3), abs=1e-8)


def test_filtered_cached_left_join_keeps_unmatched_rows(spark, either_scale):
    skewed_key = F.expr("CASE row_id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN customer END")
    df = generate_payments(spark, 240).withColumn(CUSTOMER, skewed_key)
    is_past = F.col("step") < 60
    lookup = materialize(df.where("step < 30").groupBy(CUSTOMER).count())
    expected = df.where(is_past).join(lookup.rows, CUSTOMER, "left")
    with CachedLookupJoin(materialize(df), [CUSTOMER]) as cached_join:
        assert_same_rows(
            cached_join.where(is_past).join(lookup, "left").select(expected.columns),
            expected,
        )
