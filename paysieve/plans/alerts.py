"""Fraud detection job: train a classifier and tune its threshold on historical data, then flag new payments."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.graph.network import NODE_TYPES
from paysieve.models.classifier import FraudModel
from paysieve.models.metrics import best_threshold, evaluate
from paysieve.models.surroundings import Surroundings
from paysieve.operators.measured import materialize_as_parquet
from paysieve.operators.merging import latest_messages, find_unmatched_rows
from paysieve.operators.splitting import TEST
from paysieve.plans.experiments import HoldOut
from paysieve.roles import FEATURES
from paysieve.session import run_concurrently
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.tables import create_small_df

log = logging.getLogger(__name__)

VALIDATION, NEW = "validation", "new"

_THRESHOLD_SCHEMA = "threshold double"


@dataclass(frozen=True)
class FraudDetector:
    """The model, graph features and decision threshold needed to flag a payment."""

    model: FraudModel
    surroundings: Surroundings
    threshold: float

    @classmethod
    def load(cls, folder: Folder) -> FraudDetector:
        """Load a detector from the `model` folder published by `generate_alerts`."""
        return cls(
            FraudModel.load(folder),
            Surroundings.load(folder),
            folder.read("threshold", _THRESHOLD_SCHEMA).first()[0],
        )

    def flag(self, payments: DataFrame) -> DataFrame:
        """Add `score` and `is_alert` to payments not used in training. Unseen values are treated as neutral."""
        scored_df = self.model.score(self.surroundings.attach(payments))
        return scored_df.withColumn("is_alert", F.col("score") >= self.threshold)


def generate_alerts(
    history: DataFrame, feed: DataFrame, output: str | None = None
) -> DataFrame:
    """Score the labelled history and the feed's new payments, and flag those at or above the threshold.

    The model is trained on 80% of the history, and the threshold is chosen to maximize F1 on the remaining 20%.
    Publishes the `model`, all `scores`, the `alerts` for new payments and a `report` of metrics at that threshold
    on the validation set and on labelled new payments, all as one version. Returns `scores`.
    """
    spark = history.sparkSession

    def find_new_payments() -> DataFrame:
        return materialize_as_parquet(
            latest_messages(
                find_unmatched_rows(feed, history), [*NODE_TYPES, *FEATURES, "fraud"]
            )
        ).rows

    trained, new_payments = run_concurrently(
        spark, lambda: HoldOut.of(history).train_with_graph(), find_new_payments
    )
    history_scores = trained.scores().drop("model").replace(TEST, VALIDATION, "split")
    threshold = best_threshold(history_scores.where(F.col("split") == VALIDATION))

    with Versions.at(spark, output, "alerts").publish() as version:
        model_folder = version / "model"
        threshold_df = create_small_df(spark, [(threshold,)], _THRESHOLD_SCHEMA)
        run_concurrently(
            spark,
            lambda: trained.save(model_folder),
            lambda: model_folder.write("threshold", threshold_df),
        )
        history_scores = history_scores.select(
            "row_id",
            "split",
            "fraud",
            "score",
            (F.col("score") >= threshold).alias("is_alert"),
        )
        new_scores = (
            FraudDetector.load(model_folder)
            .flag(new_payments)
            .withColumn("split", F.lit(NEW))
        )
        scores = version.write(
            "scores", history_scores.union(new_scores.select(history_scores.columns))
        )

        eval_df = scores.where(
            F.col("split").isin(VALIDATION, NEW) & F.col("fraud").isin(0, 1)
        )
        version.write_all(
            alerts=scores.where((F.col("split") == NEW) & F.col("is_alert")).select(
                "row_id", "score"
            ),
            report=evaluate(eval_df, "split", threshold).withColumn(
                "threshold", F.lit(threshold)
            ),
        )
    log.info("Payments are flagged from a score of %s", threshold)
    return scores
