"""Streaming preprocessing and scoring of payments. Messages with unseen categories go to the `quarantine` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.models.classifier import FraudModel
from paysieve.operators.preprocessor import Preprocessor
from paysieve.plans.refresh import write_screened_messages
from paysieve.sources.folders import Folder
from paysieve.streaming.job import StreamJob, deduplicate_messages


class FeatureStream(StreamJob):
    """Appends each distinct message's `status` and features to the `features` table."""

    def __init__(self, feed: DataFrame, preprocessor: Preprocessor, folder: Folder):
        super().__init__(
            deduplicate_messages(feed, "row_id", *preprocessor.feature_names), folder
        )
        self._fitted = preprocessor

    def write(self, batch: DataFrame, version: Folder) -> None:
        write_screened_messages(
            batch, self._fitted.screen, self._fitted.feature_names, version, "features"
        )

    def result(self) -> DataFrame:
        return self.appended("features")


class ScoreStream(StreamJob):
    """Appends each distinct message's `status` and fraud `score` to the `scores` table."""

    def __init__(self, feed: DataFrame, model: FraudModel, folder: Folder):
        super().__init__(
            deduplicate_messages(feed, "row_id", *model.fitted.feature_names), folder
        )
        self._model = model

    def write(self, batch: DataFrame, version: Folder) -> None:
        write_screened_messages(batch, self._model.screen, ["score"], version, "scores")

    def result(self) -> DataFrame:
        return self.appended("scores")
