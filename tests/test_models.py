"""Evaluate models on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from paysieve.models.newton import DesignSpec, fit_logistic
from paysieve.queries.streams import stream_fraud_scoring
from paysieve.roles import CATEGORICAL_FEATURES
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table, create_small_df
from tests.planted_tables import tabular_odds
from tests.support import assert_same_rows, roc_auc, run_sql

TABULAR_SCHEMA = "row_id bigint, category string, amount double, fraud bigint"


def labelled_payments(data_dir: str):
    return (
        run_sql(data_dir, "FROM payments WHERE fraud IN (0, 1)")
        .df()
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def payments(planted_dir):
    return labelled_payments(planted_dir)


@pytest.fixture(params=["standard", "planted"])
def tables_and_bar(request, data_dir, planted_dir, payments):
    """A data directory and the AUC threshold a tabular model must exceed, set just below the optimal AUC if known."""
    if request.param == "standard":
        return data_dir, 0.75
    true_odds = list(map(tabular_odds, payments["category"], payments["amount"]))
    return planted_dir, roc_auc(payments["fraud"], true_odds) - 0.05


def compute_reference_metrics(labels, scores) -> tuple:
    outcomes = [(score >= 0.5, label == 1) for label, score in zip(labels, scores)]
    tp, fp, fn, tn = map(
        outcomes.count, [(True, True), (True, False), (False, True), (False, False)]
    )
    precision_recall_f1 = (
        tp / max(tp + fp, 1),
        tp / max(tp + fn, 1),
        2 * tp / max(2 * tp + fp + fn, 1),
    )
    return len(outcomes), tp, fp, fn, tn, *precision_recall_f1, roc_auc(labels, scores)


def assert_matches_written_scores(report_df, output_dir, group_col: str) -> None:
    scores = (
        Versions.at(report_df.sparkSession, str(output_dir))
        .current()
        .read("scores")
        .toPandas()
        .groupby(group_col)
    )
    assert len({frozenset(group["row_id"]) for _, group in scores}) == 1
    assert_same_rows(
        report_df,
        [
            (name, *compute_reference_metrics(group["fraud"], group["score"]))
            for name, group in scores
        ],
    )


def test_stream_scoring_outperforms_amount_baseline(spark, planted_dir, payments):
    feed = run_sql(planted_dir, "SELECT DISTINCT * FROM payment_feed").df()
    scored = feed.merge(
        stream_fraud_scoring(spark, planted_dir).toPandas(), how="outer", validate="1:1"
    )
    in_vocabulary = sum(
        scored[name].isna() | scored[name].isin(payments[name])
        for name in CATEGORICAL_FEATURES
    ) == len(CATEGORICAL_FEATURES)
    assert (scored["status"] == in_vocabulary.map({True: "ok", False: "unseen"})).all()
    assert (scored["score"].notna() == in_vocabulary).all()
    holdout = scored[
        in_vocabulary & scored["fraud"].notna() & ~scored["row_id"].isin(payments.index)
    ].astype({"fraud": int})
    assert roc_auc(holdout["fraud"], holdout["score"]) > roc_auc(
        holdout["fraud"], holdout["amount"].fillna(holdout["amount"].median())
    )


@pytest.mark.parametrize("n_levels", [5, 1_500])
def test_logistic_regression_converges_for_small_and_large_models(spark, n_levels):
    rng = np.random.default_rng(4)
    n = 3_000
    penalty = 1e-3
    x = rng.normal(size=n)
    first = rng.integers(3, size=n)
    second = rng.integers(3, n_levels, size=n)
    labels = rng.logistic(size=n) < x + first - 2 * (second % 2)
    weights = rng.dirichlet(np.ones(n))
    rows = list(
        zip(*[column.tolist() for column in (labels, weights, x, first, second)])
    )
    df = create_small_df(
        spark, rows, "label boolean, weight double, x double, first int, second int"
    )
    design = DesignSpec(
        F.col("label"),
        F.col("weight"),
        [F.col("x")],
        [F.col("first"), F.col("second")],
        n_levels,
    )
    # Start far enough from the optimum that a full Newton step overshoots and must be halved.
    coefs = fit_logistic(df.repartition(3), design, penalty, intercept=5.0)

    # The loss is strictly convex, so the gradient is zero only at the optimum.
    features = np.column_stack(
        [np.ones(n), x, np.eye(n_levels)[first] + np.eye(n_levels)[second]]
    )
    gradient = features.T @ (
        weights * (1 / (1 + np.exp(-features @ coefs)) - labels)
    ) + penalty * np.append(0, coefs[1:])
    assert np.abs(gradient).max() < 1e-3 * penalty
