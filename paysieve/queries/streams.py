"""Streaming queries over the payment feed. Each processes all available files and returns the cumulative result.

Rerunning with the same `output` resumes from the last checkpoint and reuses any fitted state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.models.classifier import FraudModel
from paysieve.operators.cleaning import drop_unlabelled
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.preprocessor import Preprocessor
from paysieve.operators.scaling import Scaler
from paysieve.plans.experiments import train_tabular, with_binary_label
from paysieve.queries.profiling import LATEST_MESSAGES_SQL
from paysieve.queries.updates import (
    get_or_fit_preprocessor,
    get_or_fit_scaler,
    screened_sql,
)
from paysieve.roles import CATEGORICAL_FEATURES
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.tables import read_table, stream_feed, stream_verdicts
from paysieve.streaming.balance import ClassBalance
from paysieve.streaming.current import CurrentPayments
from paysieve.streaming.labelling import LabelledPaymentStream
from paysieve.streaming.monitors import (
    AmountDriftMonitor,
    MissingValueMonitor,
    UnseenValueMonitor,
)
from paysieve.streaming.serving import FeatureStream, ScoreStream

_MESSAGES_SQL = "SELECT DISTINCT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM payment_feed"


def stream_stage_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest state of each payment, handling duplicates, corrections and late-arriving messages."""
    return CurrentPayments(
        stream_feed(spark, data_dir), Folder.at(spark, output, "current-payments")
    ).catch_up()


CURRENT_PAYMENTS_SQL = f"""
SELECT row_id, message_id, n_messages, * EXCLUDE (row_id, message_id, n_messages, sent_at)
FROM ({LATEST_MESSAGES_SQL})
JOIN (SELECT row_id, count(DISTINCT message_id) AS n_messages FROM payment_feed GROUP BY row_id) USING (row_id)
"""


def stream_class_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily class counts and the imbalance ratio. A correction retracts the payment's previous count."""
    return ClassBalance(
        stream_feed(spark, data_dir), Folder.at(spark, output, "class-balance")
    ).catch_up()


DAILY_CLASS_BALANCE_SQL = f"""
SELECT step, count(*) FILTER (fraud = 0) AS n_legit, count(*) FILTER (fraud = 1) AS n_fraud,
       count(*) FILTER (fraud IS NULL) AS n_unlabelled, n_legit // greatest(n_fraud, 1) AS ratio
FROM ({LATEST_MESSAGES_SQL}) WHERE step IS NOT NULL GROUP BY step
"""


def stream_null_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing values in incoming payments, per column and day."""
    return MissingValueMonitor(
        stream_feed(spark, data_dir), Folder.at(spark, output, "missing-cells")
    ).catch_up()


DAILY_MISSING_CELLS_SQL = f"""
SELECT sent_date, column_name, n_missing, n_messages
FROM (
    UNPIVOT (SELECT sent_at::DATE AS sent_date, count(*) AS n_messages,
                    count(*) - count(COLUMNS(* EXCLUDE (message_id, row_id, sent_at)))
             FROM ({_MESSAGES_SQL}) GROUP BY 1)
    ON COLUMNS(* EXCLUDE (sent_date, n_messages)) INTO NAME column_name VALUE n_missing
) WHERE n_missing > 0
"""


def stream_amount_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the drift of incoming amounts against the historical scaler, over seven-day sliding windows."""
    root = Folder.at(spark, output, "amount-drift")
    return AmountDriftMonitor(
        stream_feed(spark, data_dir),
        Scaler.load(get_or_fit_scaler(root, data_dir)),
        root,
    ).catch_up()


AMOUNT_DRIFT_SQL = f"""
WITH history AS (SELECT amount FROM payments WHERE NOT isnan(amount))
SELECT window_start, count(*) AS n, avg(z) AS mean_z, stddev_pop(z) AS std_z
FROM (
    SELECT sent_at::DATE - unnest(range(7))::INT AS window_start,
           (amount - (SELECT avg(amount) FROM history))
           / (SELECT if(min(amount) = max(amount), 1, stddev_pop(amount)) FROM history) AS z
    FROM ({_MESSAGES_SQL})
) WHERE z IS NOT NULL GROUP BY window_start
"""


def stream_unseen_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report incoming categories missing from the labelled payments' vocabularies, with their first occurrence."""
    root = Folder.at(spark, output, "unseen-values")
    payments = drop_unlabelled(read_table(spark, data_dir, "payments"))
    vocab_dir = Versions(root / "fitted").publish_once(
        lambda version: Vocabulary.fit(payments, CATEGORICAL_FEATURES).save(version)
    )
    return UnseenValueMonitor(
        stream_feed(spark, data_dir),
        Vocabulary.load(vocab_dir, CATEGORICAL_FEATURES),
        root,
    ).catch_up()


UNSEEN_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS n_messages, first(message_id ORDER BY sent_at, message_id) AS first_message_id
FROM (FROM ({_MESSAGES_SQL}) UNPIVOT (value FOR column_name IN (age, gender, category)))
ANTI JOIN (FROM payments UNPIVOT (value FOR column_name IN (age, gender, category)) WHERE fraud IS NOT NULL)
USING (column_name, value) GROUP BY 1, 2
"""


def stream_transform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform incoming payments into model features using the preprocessor fitted on historical data."""
    root = Folder.at(spark, output, "feature-stream")
    preprocessor = Preprocessor.load(get_or_fit_preprocessor(root, data_dir))
    return FeatureStream(stream_feed(spark, data_dir), preprocessor, root).catch_up()


MESSAGE_FEATURES_SQL = f"""
SELECT message_id, row_id, status, age, gender, category, amount FROM ({screened_sql(_MESSAGES_SQL)})
"""


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming payments with the saved tabular classifier, training it on historical data on the first call."""
    root = Folder.at(spark, output, "score-stream")
    payments = with_binary_label(read_table(spark, data_dir, "payments"))
    model_dir = Versions(root / "model").publish_once(
        lambda version: train_tabular(payments).save(version)
    )
    return ScoreStream(
        stream_feed(spark, data_dir), FraudModel.load(model_dir), root
    ).catch_up()


def stream_label_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build labelled training rows by joining each message to the verdicts decided within the following 14 days."""
    feed = stream_feed(spark, data_dir)
    verdicts = stream_verdicts(spark, data_dir)
    return LabelledPaymentStream(
        feed, verdicts, Folder.at(spark, output, "labelled-payments")
    ).catch_up()


LABELLED_MESSAGES_SQL = f"""
SELECT DISTINCT message_id, verdict_id, row_id, age, gender, category, amount, v.fraud
FROM ({_MESSAGES_SQL}) JOIN fraud_verdicts v USING (row_id)
WHERE v.fraud IS NOT NULL AND decided_at BETWEEN sent_at AND sent_at + INTERVAL 14 DAYS
"""
