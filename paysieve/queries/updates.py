"""Incremental updates: merge new messages and verdicts, refit, and apply previously fitted transformers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import fill_missing_categories
from paysieve.operators.cleaning import drop_unlabelled
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.preprocessor import Preprocessor
from paysieve.operators.scaling import Scaler
from paysieve.plans import refresh
from paysieve.queries.cleaning import (
    LABELLED_PAYMENTS_SQL,
    impute_median_sql,
    impute_mode_sql,
)
from paysieve.queries.features import features_sql
from paysieve.queries.profiling import LATEST_MESSAGES_SQL, PAYMENTS_SQL
from paysieve.roles import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    PAYMENT_COLUMNS,
    TEXT_COLUMNS,
)
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.tables import read_table

LATEST_VERDICTS_SQL = """
SELECT row_id, verdict_id, fraud AS decided FROM fraud_verdicts WHERE fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY decided_at DESC, verdict_id DESC) = 1
"""


def get_or_fit_preprocessor(root: Folder, data_dir: str) -> Folder:
    """Return the saved preprocessor's folder under `root`, fitting it on the labelled payments on the first call."""
    payments = drop_unlabelled(read_table(root.spark, data_dir, "payments"))
    return Versions(root / "fitted").publish_once(
        lambda version: Preprocessor.fit(payments).save(version)
    )


def get_or_fit_scaler(root: Folder, data_dir: str) -> Folder:
    """Return the saved scaler's folder under `root`, fitting it on all payment amounts on the first call."""
    payments = read_table(root.spark, data_dir, "payments")
    return Versions(root / "fitted").publish_once(
        lambda version: Scaler.fit(payments, NUMERIC_FEATURES).save(version)
    )


def upsert_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently upsert new and corrected payments from the feed into a stored copy of the historical table."""
    payments = read_table(spark, data_dir, "payments")
    feed = read_table(spark, data_dir, "payment_feed")
    return refresh.upsert(payments, feed, output).select(
        "row_id", "action", "message_id", *PAYMENT_COLUMNS
    )


MERGED_PAYMENTS_SQL = f"""
SELECT row_id, if(row_id IN (SELECT row_id FROM payments), 'updated', 'inserted') AS action,
       * EXCLUDE (row_id, sent_at)
FROM ({LATEST_MESSAGES_SQL})
UNION ALL BY NAME
SELECT 'kept' AS action, * FROM ({PAYMENTS_SQL}) ANTI JOIN payment_feed USING (row_id)
"""


def merge_late_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge review verdicts into the historical labels and report the merge action for each payment."""
    payments = read_table(spark, data_dir, "payments")
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    relabelled_df = refresh.merge_verdicts(payments, verdicts, output)
    return relabelled_df.select("row_id", "old_fraud", "fraud", "verdict_id", "action")


RELABELLED_PAYMENTS_SQL = f"""
SELECT row_id, p.fraud AS old_fraud, coalesce(decided, p.fraud) AS fraud, verdict_id,
       CASE WHEN decided IS NULL THEN 'kept' WHEN p.fraud IS NULL THEN 'filled'
            WHEN p.fraud = decided THEN 'confirmed' ELSE 'changed' END AS action
FROM payments p LEFT JOIN ({LATEST_VERDICTS_SQL}) USING (row_id)
"""


def refresh_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the periodic refresh: merge the feed and verdicts into the history, refit, and rebuild the feature matrix."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("payments", "payment_feed", "fraud_verdicts")
    ]
    return refresh.refresh_features(*tables, output)


UP_TO_DATE_PAYMENTS_SQL = f"""
SELECT * REPLACE (coalesce(decided, fraud) AS fraud)
FROM ({MERGED_PAYMENTS_SQL}) LEFT JOIN ({LATEST_VERDICTS_SQL}) USING (row_id)
"""

REFRESHED_FEATURES_SQL = features_sql(
    f"FROM ({UP_TO_DATE_PAYMENTS_SQL}) WHERE fraud IS NOT NULL"
)


def refit_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the feed's values to the saved vocabularies and return the mapping from old to new codes.

    If `output` has no vocabulary yet, one is first fitted on historical data and saved there.
    """
    payments = fill_missing_categories(
        read_table(spark, data_dir, "payments"), TEXT_COLUMNS
    )
    feed = fill_missing_categories(
        read_table(spark, data_dir, "payment_feed"), TEXT_COLUMNS
    )
    versions = Versions.at(spark, output, "vocabularies")
    versions.publish_once(
        lambda version: Vocabulary.fit(payments, TEXT_COLUMNS).save(version)
    )
    return refresh.refit_vocabulary(versions, feed, TEXT_COLUMNS)


RECODING_SQL = """
WITH sides AS (SELECT true AS is_old, * FROM payments UNION ALL BY NAME SELECT false AS is_old, * FROM payment_feed),
known AS (
    SELECT column_name, coalesce(cell, 'nan') AS value, bool_or(is_old) AS is_old
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN (customer, age, gender, merchant, category))
    GROUP BY 1, 2
)
SELECT column_name, value,
       if(is_old, row_number() OVER (PARTITION BY column_name, is_old ORDER BY value) - 1, NULL) AS old_code,
       row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS new_code
FROM known
"""


def refit_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the saved historical amount scaler, producing one version per day of new payments."""
    root = Folder.at(spark, output, "scalers")
    payments = read_table(spark, data_dir, "payments")
    feed = read_table(spark, data_dir, "payment_feed")
    return refresh.refit_scaler(
        get_or_fit_scaler(root, data_dir), payments, feed, root.path
    ).drop("column_name")


DAILY_SCALERS_SQL = """
WITH added AS (
    SELECT sent_at::DATE AS since, amount FROM payment_feed ANTI JOIN payments USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at, message_id) = 1
), amounts AS (
    SELECT since, if(isnan(amount), NULL, amount) AS x FROM (FROM added UNION ALL SELECT NULL, amount FROM payments)
)
SELECT DISTINCT ON (since) since AS sent_date, count(x) OVER so_far AS n, avg(x) OVER so_far AS mean,
       if(min(x) OVER so_far = max(x) OVER so_far, 0, var_pop(x) OVER so_far) AS variance,
       if(variance = 0, 1, sqrt(variance)) AS scale
FROM amounts WINDOW so_far AS (ORDER BY since NULLS FIRST) QUALIFY since IS NOT NULL
"""


def screened_sql(messages_sql: str) -> str:
    """Build SQL that preprocesses `messages_sql` with the labelled payments' statistics and adds a `status` column."""
    impute_exprs = f"{impute_mode_sql('labelled', *CATEGORICAL_FEATURES)}, {impute_median_sql('labelled', 'amount')}"
    code_template = "list_position((SELECT list_sort(list_distinct(list({0}))) FROM history), {0}) - 1"
    code_exprs = [code_template.format(name) for name in CATEGORICAL_FEATURES]
    in_vocabulary = " AND ".join(
        f"({name} IS NULL OR {code} IS NOT NULL)"
        for name, code in zip(CATEGORICAL_FEATURES, code_exprs)
    )
    scale_sql = (
        "SELECT if(min(amount) = max(amount), 1, stddev_pop(amount)) FROM history"
    )
    feature_exprs = [
        *code_exprs,
        f"(amount - (SELECT avg(amount) FROM history)) / ({scale_sql})",
    ]
    masked_exprs = ", ".join(
        f"if(status = 'ok', {feature}, NULL) AS {name}"
        for name, feature in zip(FEATURES, feature_exprs)
    )
    return f"""
    WITH labelled AS ({LABELLED_PAYMENTS_SQL}), history AS (SELECT {impute_exprs} FROM labelled),
    arrived AS (SELECT * REPLACE ({impute_exprs}) FROM ({messages_sql}))
    SELECT * REPLACE ({masked_exprs}) FROM (SELECT *, if({in_vocabulary}, 'ok', 'unseen') AS status FROM arrived)
    """


def transform_new_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform feed payments with the saved historical preprocessor, quarantining rows with unseen categories."""
    root = Folder.at(spark, output, "transformed")
    feed = read_table(spark, data_dir, "payment_feed")
    features_df = refresh.transform_feed(
        get_or_fit_preprocessor(root, data_dir), feed, root.path
    )
    return features_df.select("row_id", "status", *FEATURES, "fraud")


NEW_PAYMENT_FEATURES_SQL = f"""
SELECT row_id, status, age, gender, category, amount, fraud FROM ({screened_sql(LATEST_MESSAGES_SQL)})
"""
