"""Hyperparameter tuning with stratified cross-validation."""

from __future__ import annotations

import logging
import statistics
from collections.abc import Mapping
from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.graph.network import NODE_TYPES
from paysieve.models.classifier import FraudModel, Settings
from paysieve.models.metrics import evaluate
from paysieve.operators.measured import materialize_as_parquet
from paysieve.operators.preprocessor import Preprocessor
from paysieve.operators.splitting import assign_stratified_folds, get_train_test
from paysieve.plans.experiments import HoldOut
from paysieve.session import run_concurrently
from paysieve.sources.folders import Versions
from paysieve.sources.tables import create_small_df

log = logging.getLogger(__name__)

CANDIDATES = {
    "straight": Settings(prior_strength=10.0, amount_segments=1),
    "cautious": Settings(prior_strength=30.0, amount_segments=6),
    "flexible": Settings(prior_strength=3.0, amount_segments=16),
}
TEST_FOLD = 0

_REPORT_SCHEMA = "candidate string, prior_strength double, amount_segments int, fold bigint, roc_auc double"


def tune(
    payments: DataFrame,
    output: str | None = None,
    candidates: Mapping[str, Settings] = CANDIDATES,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the tabular classifier's `candidates`, refit the best on all folds and test it once.

    To avoid leakage, each fold is scored by a model whose imputation values, encodings, scaling and class weights
    are fitted on the other folds only. The best candidate has the highest mean AUC, with ties going to the name
    that sorts first, and is the only one evaluated on the test set (fold 0). All `scores`, the best `model` and a
    `report` of every AUC are published together, and `scores` is returned.
    """
    spark = payments.sparkSession
    folds = range(1, n_folds + 1)
    train_df, test_df = get_train_test(HoldOut.of(payments.drop(*NODE_TYPES)).rows)
    train_df = materialize_as_parquet(assign_stratified_folds(train_df, n_folds)).rows

    def evaluate_fold(fold: int) -> tuple[DataFrame, dict[str, float | None]]:
        fold_train_df = train_df.where(F.col("fold") != fold).drop("fold")
        preprocessor = Preprocessor.fit(fold_train_df)
        models = dict(
            zip(
                candidates,
                FraudModel.train_each(fold_train_df, preprocessor, candidates.values()),
            )
        )
        return _score_models(
            train_df.where(F.col("fold") == fold), preprocessor, models
        )

    results = dict(
        zip(
            folds,
            run_concurrently(spark, *[partial(evaluate_fold, fold) for fold in folds]),
        )
    )

    def mean_auc(name: str) -> float:
        return statistics.fmean(
            [aucs[name] for _, aucs in results.values() if aucs.get(name) is not None]
            or [0.5]
        )

    best_name = max(sorted(candidates), key=mean_auc)
    best_model = FraudModel.train(
        train_df,
        Preprocessor.fit(train_df.drop("fold")),
        settings=candidates[best_name],
    )
    results[TEST_FOLD] = _score_models(
        test_df.withColumn("fold", F.lit(TEST_FOLD)),
        best_model.fitted,
        {best_name: best_model},
    )
    log.info(
        "The best candidate is %s, with a test AUC of %s",
        best_name,
        results[TEST_FOLD][1].get(best_name),
    )

    scores = reduce(
        DataFrame.union, [fold_scores for fold_scores, _ in results.values()]
    )
    report = [
        (name, *astuple(candidates[name]), fold, aucs[name])
        for fold, (_, aucs) in results.items()
        for name in aucs
    ]
    with Versions.at(spark, output, "tuning").publish() as version:
        best_model.save(version / "model")
        version.write("report", create_small_df(spark, report, _REPORT_SCHEMA))
        return version.write(
            "scores", scores.withColumn("is_best", F.col("candidate") == best_name)
        )


def _score_models(
    df: DataFrame, preprocessor: Preprocessor, models: Mapping[str, FraudModel]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Score `df` with all `models` in a single pass, and return the scores and each model's AUC."""
    columns = {name: f"score{i}" for i, name in enumerate(models)}
    score_exprs = [
        models[name].probability().alias(column) for name, column in columns.items()
    ]
    wide_df = materialize_as_parquet(
        preprocessor.apply_leniently(df).select("row_id", "fraud", "fold", *score_exprs)
    ).rows
    structs = [
        F.struct(F.lit(name).alias("candidate"), F.col(column).alias("score"))
        for name, column in columns.items()
    ]
    scores = wide_df.select("*", F.inline(F.array(*structs))).select(
        "row_id", "candidate", "fraud", "fold", "score"
    )
    return scores, dict(
        evaluate(scores, "candidate").select("candidate", "roc_auc").collect()
    )
