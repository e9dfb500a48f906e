"""Merge feed messages and review verdicts into the payment history.

Messages and verdicts are first deduplicated to one per payment with map-side partial aggregation, so a payment with
many of them costs no more to shuffle than any other. Out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import nan_as_null
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.roles import PAYMENT_COLUMNS

MESSAGE_ORDER = ("sent_at", "message_id")


def deduplicate_payments(
    df: DataFrame, order: Sequence[str], agg_func: Callable = F.max_by
) -> DataFrame:
    """Keep the last row by `order` for each row_id, or the first if `agg_func` is `min_by`."""
    value_cols = [name for name in df.columns if name != "row_id"]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order))
    return (
        df.groupBy("row_id")
        .agg(selected_row.alias("picked"))
        .select("row_id", "picked.*")
    )


def get_first_messages(
    feed_df: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """Return the earliest message sent for each payment, with the given columns and NaN converted to null."""
    return deduplicate_payments(
        nan_as_null(feed_df.select("row_id", *MESSAGE_ORDER, *columns)),
        MESSAGE_ORDER,
        F.min_by,
    )


def latest_messages(
    feed_df: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """Return the latest message sent for each payment, with the given columns and NaN converted to null."""
    return deduplicate_payments(
        nan_as_null(feed_df.select("row_id", *MESSAGE_ORDER, *columns)), MESSAGE_ORDER
    )


def get_latest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return the latest verdict for each payment, ignoring undecided reviews."""
    return deduplicate_payments(
        verdicts_df.where(F.col("fraud").isNotNull()), ["decided_at", "verdict_id"]
    )


def initial_merge(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed into the history with one full outer join. `action` is 'kept' for rows with no message."""
    columns = [name for name in PAYMENT_COLUMNS if name in history_df.columns]
    messages_df = latest_messages(feed_df, columns).select(
        "row_id", *MESSAGE_ORDER, F.struct(*columns).alias("_sent")
    )
    joined_df = (
        nan_as_null(history_df)
        .withColumn("action", F.lit("updated"))
        .join(messages_df, "row_id", "full")
    )
    is_kept = F.isnull("message_id")
    merged_cols = {
        name: F.when(is_kept, F.col(name)).otherwise(F.col("_sent")[name])
        for name in columns
    }
    action = F.when(is_kept, "kept").otherwise(F.coalesce("action", F.lit("inserted")))
    return joined_df.withColumns({**merged_cols, "action": action}).drop("_sent")


def get_pending_changes(merged_df: DataFrame, feed_df: DataFrame) -> SizedTable:
    """Return the feed rows to upsert into `merged_df`, with `action` set to 'inserted' or 'updated'.

    Each row records its source message and is only overwritten by a later one. The merge is therefore idempotent,
    and a feed can be applied in batches in any order with the same result.
    """
    messages = materialize(
        latest_messages(
            feed_df, [name for name in PAYMENT_COLUMNS if name in merged_df.columns]
        )
    )
    versions_df = merged_df.select(
        "row_id",
        F.col("action").alias("_action"),
        F.struct(*MESSAGE_ORDER).alias("_sent"),
    )
    matched = messages.bounding(
        lookup_join(
            versions_df, messages.select("row_id"), ["row_id"], "left_semi", unique=True
        )
    )
    prev_action = F.col("_action")
    return materialize(
        lookup_join(messages.rows, matched, ["row_id"], unique=True)
        .where(
            F.isnull("_sent.message_id") | (F.struct(*MESSAGE_ORDER) > F.col("_sent"))
        )
        .withColumn(
            "action",
            F.when(
                prev_action.isNull() | (prev_action == "inserted"), "inserted"
            ).otherwise("updated"),
        )
        .drop("_action", "_sent")
    )


def upsert_rows(df: DataFrame, updates: SizedTable) -> DataFrame:
    """Upsert `updates` into `df` by row_id, replacing matched rows and inserting the rest."""
    unchanged_df = lookup_join(
        df, updates.select("row_id"), ["row_id"], "left_anti", unique=True
    )
    return unchanged_df.unionByName(updates.rows, allowMissingColumns=True)


def apply_verdicts(df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Overwrite `fraud` with each payment's latest verdict.

    Adds `old_fraud`, the applied `verdict_id`, and `action`: 'kept', 'filled', 'confirmed' or 'changed'.
    """
    latest = materialize(
        get_latest_verdicts(verdicts_df).select(
            "row_id", "verdict_id", F.col("fraud").alias("_decided")
        )
    )
    old_label = F.col("fraud")
    new_label = F.col("_decided")
    action = (
        F.when(new_label.isNull(), "kept")
        .when(old_label.isNull(), "filled")
        .when(old_label == new_label, "confirmed")
        .otherwise("changed")
    )
    updated_cols = {
        "old_fraud": old_label,
        "fraud": F.coalesce(new_label, old_label),
        "action": action,
    }
    return (
        lookup_join(df, latest, ["row_id"], unique=True)
        .withColumns(updated_cols)
        .drop("_decided")
    )


def find_unmatched_rows(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the messages or verdicts whose row_id is not in the history.

    The history is first semi-joined to the IDs in `df`, so it is not shuffled if those are few enough to broadcast.
    """
    ids = materialize(df.select("row_id").distinct())
    matched_ids = ids.bounding(
        lookup_join(
            history_df.select("row_id"), ids, ["row_id"], "left_semi", unique=True
        )
    )
    return lookup_join(df, matched_ids, ["row_id"], "left_anti")
