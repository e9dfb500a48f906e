"""Exact ROC and precision-recall curves, with a point for every distinct score."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.graph.network import NODE_TYPES
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize, materialize_as_parquet
from paysieve.operators.running import add_running_totals
from paysieve.session import run_concurrently


def compute_score_curves(
    scores: DataFrame,
    by: str,
    *,
    score: str = "score",
    label: str = "fraud",
    weight: str | None = None,
) -> DataFrame:
    """Compute classification metrics for each value of `by`, using every distinct score as a threshold.

    Rows scoring at or above the threshold are flagged. The output columns are `by`, `point_no` (1 at the highest
    threshold), `threshold`, `tp` (flagged frauds), `fp` (flagged legitimate rows), `precision_score`, `recall_score`
    and `false_positive_rate`, plus the curve-level `roc_auc` (ties count half) and `average_precision`. Metrics that
    are undefined because a class is missing are null.

    Only rows with a non-null `by`, a finite score and a label of 0 or 1 are included. A curve may have as many points
    as there are input rows, so it is range-partitioned rather than sorted in a single task.

    Args:
        weight: a frequency weight column giving the number of identical rows that each row represents.
    """
    # Adding zero normalizes -0.0 to 0.0.
    threshold = named(score).cast("double") + 0.0
    count = named(weight) if weight else F.lit(1)
    is_valid = (
        named(by).isNotNull()
        & (F.abs(threshold) < float("inf"))
        & named(label).isin(0, 1)
        & (count > 0)
    )
    score_counts = (
        scores.where(is_valid)
        .groupBy(named(by).alias("curve"), threshold.alias("threshold"))
        .agg(
            F.sum(F.when(named(label) == 1, count).otherwise(0)).alias("frauds"),
            F.sum(F.when(named(label) == 0, count).otherwise(0)).alias("legits"),
        )
    )
    score_counts = materialize(score_counts)
    frauds, legits, tp, fp = map(F.col, ["frauds", "legits", "tp", "fp"])
    running_totals = {"point_no": F.lit(1), "tp": frauds, "fp": legits}
    points = add_running_totals(
        score_counts.rows,
        running_totals,
        by=["curve"],
        order=[F.desc("threshold")],
        n_rows=score_counts.n_rows,
    )
    points = materialize_as_parquet(points).rows
    score_counts.release()

    n_fraud = F.sum(frauds)
    n_legit = F.sum(legits)
    precision = tp / (tp + fp)
    curve_metrics = points.groupBy("curve").agg(
        n_fraud.alias("n_fraud"),
        n_legit.alias("n_legit"),
        F.try_divide(
            F.sum(legits * (tp - frauds / 2)), n_fraud.cast("double") * n_legit
        ).alias("roc_auc"),
        F.try_divide(F.sum(frauds * precision), n_fraud).alias("average_precision"),
    )
    return lookup_join(points, materialize(curve_metrics), ["curve"]).select(
        F.col("curve").alias(by),
        "point_no",
        "threshold",
        tp,
        fp,
        precision.alias("precision_score"),
        F.try_divide(tp, "n_fraud").alias("recall_score"),
        F.try_divide(fp, "n_legit").alias("false_positive_rate"),
        "roc_auc",
        "average_precision",
    )


def compute_baseline_scores(payments: DataFrame) -> DataFrame:
    """Return three model-free baseline scores as (signal, score, fraud, n) rows, each for n labelled payments.

    The signals are 'amount', 'customer_fraud_share' and 'merchant_fraud_share'. The fraud shares use only the days
    before the payment.
    """
    labelled = payments.where(F.col("fraud").isin(0, 1))
    amounts = labelled.selectExpr(
        "'amount' AS signal", "amount AS score", "fraud", "1L AS n"
    )
    fraud_shares = run_concurrently(
        payments.sparkSession,
        *[partial(_historical_fraud_share, labelled, side) for side in NODE_TYPES],
    )
    return reduce(DataFrame.unionByName, fraud_shares, amounts)


def _historical_fraud_share(labelled: DataFrame, side: str) -> DataFrame:
    """Compute each node's fraud share over the preceding days.

    All payments for a given node and day have the same share, so they are aggregated once and never joined back.
    """
    daily = labelled.dropna(subset=[side, "step"]).groupBy(side, "step")
    daily = materialize(
        daily.agg(F.sum("fraud").alias("frauds"), F.count("*").alias("payments"))
    )
    frauds = F.col("frauds")
    payments = F.col("payments")
    running_totals = {"frauds_so_far": frauds, "payments_so_far": payments}
    fraud_share = F.try_divide(
        F.col("frauds_so_far") - frauds, F.col("payments_so_far") - payments
    )

    def label_count_struct(label: int, count: Column) -> Column:
        return F.struct(F.lit(label).alias("fraud"), count.alias("n"))

    return add_running_totals(
        daily.rows, running_totals, by=[side], order=["step"], n_rows=daily.n_rows
    ).select(
        F.lit(f"{side}_fraud_share").alias("signal"),
        fraud_share.alias("score"),
        F.inline(
            F.array(
                label_count_struct(1, frauds), label_count_struct(0, payments - frauds)
            )
        ),
    )
