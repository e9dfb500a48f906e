"""Recurring jobs that keep the payment history and the fitted preprocessing state up to date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paysieve.functions.columns import named
from paysieve.operators import merging
from paysieve.operators.cleaning import drop_unlabelled
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.measured import materialize, materialize_as_parquet
from paysieve.operators.preprocessor import UNSEEN, Preprocessor
from paysieve.operators.scaling import Scaler
from paysieve.plans.prepare import publish_features
from paysieve.roles import FEATURES
from paysieve.session import run_concurrently
from paysieve.sources.folders import Folder, Versions
from paysieve.sources.keyed import MergeOnReadTable


def upsert(history: DataFrame, feed: DataFrame, output: str | None = None) -> DataFrame:
    """Upsert `feed` into the `MergeOnReadTable` at `output` and return the table's contents.

    The first run writes the full merged `history`. Later runs write only changed rows, and publish no new version
    if the feed contains no changes.
    """
    table = MergeOnReadTable(
        Versions.at(history.sparkSession, output, "merged"), merging.MESSAGE_ORDER
    )
    if table.versions.latest() is None:
        table.versions.publish_once(
            partial(table.write, merging.initial_merge(history, feed))
        )
    elif (changes := merging.get_pending_changes(table.read(), feed)).n_rows:
        with table.versions.publish() as version:
            table.write(changes.rows, version)
    return table.read()


def merge_verdicts(
    history: DataFrame, verdicts: DataFrame, output: str | None = None
) -> DataFrame:
    """Publish the relabelled `payments` and the `unmatched_verdicts` if either has changed, and return `payments`."""
    versions = Versions.at(history.sparkSession, output, "relabelled")
    tables = {
        "payments": merging.apply_verdicts(history, verdicts),
        "unmatched_verdicts": merging.find_unmatched_rows(verdicts, history).distinct(),
    }
    latest = versions.latest()
    if latest and all(
        _compute_checksum(df) == _compute_checksum(latest.read(name))
        for name, df in tables.items()
    ):
        return latest.read("payments")
    with versions.publish() as version:
        return version.write_all(**tables)["payments"]


def _compute_checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum. This needs only a scan, whereas comparing rows needs a shuffle."""
    row_hash = F.xxhash64(
        *[expr for name in df.columns for expr in (named(name), named(name).isNull())]
    )
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first()


def refresh_features(
    history: DataFrame, feed: DataFrame, verdicts: DataFrame, output: str | None = None
) -> DataFrame:
    """Merge the feed and verdicts into the history, refit, and publish the new feature table and fitted state."""
    columns = (*FEATURES, "fraud")
    messages = materialize(
        merging.latest_messages(feed, columns).select("row_id", *columns)
    )
    merged_df = merging.apply_verdicts(
        merging.upsert_rows(history.select("row_id", *columns), messages), verdicts
    )
    # Fitting takes several passes, so materialize first to avoid recomputing the joins.
    return publish_features(
        materialize_as_parquet(
            drop_unlabelled(merged_df).select("row_id", *columns)
        ).rows,
        output,
    )


def refit_vocabulary(
    versions: Versions, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extend the vocabulary with the feed's values, publish it, and return the mapping from old to new codes.

    If the feed adds no values to an already refitted vocabulary, nothing is published and the previous refit's
    mapping is returned. This way a retry still gets the mapping needed to re-encode stored features.
    """
    current_version = versions.current()
    vocabulary, code_mapping = Vocabulary.load(current_version, columns).extend(feed)
    if (
        current_version.glob("recoding")
        and code_mapping.where(F.isnull("old_code")).isEmpty()
    ):
        return current_version.read("recoding")
    with versions.publish() as version:
        saved_mapping, _ = run_concurrently(
            version.spark,
            lambda: version.write("recoding", code_mapping),
            lambda: vocabulary.save(version),
        )
    return saved_mapping


def refit_scaler(
    state_dir: Folder, history: DataFrame, feed: DataFrame, output: str | None = None
) -> DataFrame:
    """Update the history's saved scaler with each day of new payments and publish the snapshots as `daily_scalers`.

    Each payment is counted once, using its first message. Only row ids are read from the history.
    """
    scaler = Scaler.load(state_dir)
    columns = [stats.column_name for stats in scaler.moments]
    first_messages = merging.get_first_messages(
        merging.find_unmatched_rows(feed, history), columns
    )
    daily_scalers = scaler.daily_versions(
        first_messages.withColumn("sent_date", F.to_date("sent_at")), "sent_date"
    )
    with Versions.at(state_dir.spark, output, "scalers").publish() as version:
        return version.write("daily_scalers", daily_scalers)


def transform_feed(
    state_dir: Folder, feed: DataFrame, output: str | None = None
) -> DataFrame:
    """Transform each payment's latest message with the saved preprocessor, then publish and return the features."""
    preprocessor = Preprocessor.load(state_dir)
    columns = (*preprocessor.feature_names, "fraud")
    with Versions.at(state_dir.spark, output, "transformed").publish() as version:
        return write_screened_messages(
            merging.latest_messages(feed, columns),
            preprocessor.screen,
            columns,
            version,
            "features",
        )


def write_screened_messages(
    messages: DataFrame,
    screen_fn: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    version: Folder,
    table_name: str,
) -> DataFrame:
    """Apply `screen_fn` to the messages and write their ids, `status` and `columns` to `table_name`.

    Messages with unseen values are also written unmodified to `quarantine`, so they can be replayed after a refit.
    """
    screened_df = screen_fn(
        materialize(messages).rows.withColumn("message", F.struct("*"))
    )
    tables = {
        table_name: screened_df.select("message_id", "row_id", "status", *columns),
        "quarantine": screened_df.where(F.col("status") == UNSEEN).select(
            "message.*", "unseen"
        ),
    }
    return version.write_all(**tables)[table_name]
