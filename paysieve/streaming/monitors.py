"""Data quality monitors for incoming payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import cells, named, population_variance
from paysieve.operators.encoding import Vocabulary
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.operators.merging import MESSAGE_ORDER
from paysieve.operators.scaling import Scaler
from paysieve.roles import PAYMENT_COLUMNS
from paysieve.sources.folders import Folder
from paysieve.streaming.job import StreamJob, deduplicate_messages


class Monitor(StreamJob):
    """A streaming aggregation whose complete result is written to the `report` table after every batch."""

    output_mode = "complete"

    def write(self, batch: DataFrame, version: Folder) -> None:
        version.write("report", batch)

    def result(self) -> DataFrame:
        return self.versions.current().read("report")


class MissingValueMonitor(Monitor):
    """Reports the null count and total message count per send date, for each column that has nulls."""

    def __init__(
        self, feed: DataFrame, folder: Folder, columns: Sequence[str] = PAYMENT_COLUMNS
    ):
        daily_counts = (
            deduplicate_messages(feed, "sent_at", *columns)
            .groupBy(F.to_date("sent_at").alias("sent_date"))
            .agg(
                F.count("*").alias("n_messages"),
                *[F.count_if(named(name).isNull()).alias(name) for name in columns],
            )
        )
        null_counts = cells(
            daily_counts, columns, "bigint", ["sent_date", "n_messages"]
        ).where(F.col("value") > 0)
        report = null_counts.select(
            "sent_date", "column_name", F.col("value").alias("n_missing"), "n_messages"
        )
        super().__init__(report, folder)


class AmountDriftMonitor(Monitor):
    """Reports the count, mean and standard deviation of amount z-scores over sliding windows of `days` days.

    A new window starts every midnight. Without drift, the mean stays near 0 and the standard deviation near 1.
    """

    def __init__(self, feed: DataFrame, scaler: Scaler, folder: Folder, days: int = 7):
        z = F.col("amount")
        window_stats = (
            scaler.apply(deduplicate_messages(feed, "sent_at", "amount"))
            .where(z.isNotNull())
            .groupBy(F.window("sent_at", f"{days} days", "1 day"))
            .agg(
                F.count(z).alias("n"),
                F.avg(z).alias("mean_z"),
                F.sqrt(population_variance(z)).alias("std_z"),
            )
        )
        report = window_stats.select(
            F.to_date("window.start").alias("window_start"), "n", "mean_z", "std_z"
        )
        super().__init__(report, folder)


class UnseenValueMonitor(Monitor):
    """Reports out-of-vocabulary values with their message count and the ID of the earliest-sent message."""

    def __init__(self, feed: DataFrame, vocabulary: Vocabulary, folder: Folder):
        columns = list(vocabulary.columns)
        self._known = materialize(vocabulary.table.select("column_name", "value"))
        values = cells(
            deduplicate_messages(feed, "sent_at", *columns), columns, keep=MESSAGE_ORDER
        ).dropna(subset="value")
        # Anti-join a large vocabulary only after aggregating, to avoid shuffling every row of a frequent value.
        counts = (
            (self._unknown(values) if self._known.is_small else values)
            .groupBy("column_name", "value")
            .agg(
                F.count("*").alias("n_messages"),
                F.min_by("message_id", F.struct(*MESSAGE_ORDER)).alias(
                    "first_message_id"
                ),
            )
        )
        super().__init__(counts, folder)

    def write(self, batch: DataFrame, version: Folder) -> None:
        super().write(self._unknown(materialize(batch).rows), version)

    def _unknown(self, values: DataFrame) -> DataFrame:
        return lookup_join(values, self._known, ["column_name", "value"], "left_anti")
