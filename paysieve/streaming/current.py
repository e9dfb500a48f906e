"""Tracks the current state of each payment in a feed with redeliveries, corrections and late messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.merging import MESSAGE_ORDER
from paysieve.roles import PAYMENT_COLUMNS
from paysieve.sources.folders import Folder
from paysieve.sources.keyed import COMPACT_AFTER, MergeOnReadTable
from paysieve.streaming.job import StreamJob, deduplicate_messages


class CurrentPayments(StreamJob):
    """Maintains a table with one row per payment: its latest message by send time and its distinct message count.

    The streaming state tracks the latest message, and each batch upserts only the affected payments.
    """

    output_mode = "update"

    def __init__(
        self,
        feed: DataFrame,
        folder: Folder,
        columns: Sequence[str] = PAYMENT_COLUMNS,
        compact_after: int = COMPACT_AFTER,
    ):
        latest = F.max_by(F.struct(*MESSAGE_ORDER, *columns), F.struct(*MESSAGE_ORDER))
        payments = (
            deduplicate_messages(feed, "row_id", "sent_at", *columns)
            .groupBy("row_id")
            .agg(latest.alias("latest"), F.count("*").alias("n_messages"))
            .select("row_id", "n_messages", "latest.*")
        )
        super().__init__(
            payments.select("row_id", *MESSAGE_ORDER, "n_messages", *columns), folder
        )
        self.table = MergeOnReadTable(self.versions, ["n_messages"], compact_after)

    def write(self, batch: DataFrame, version: Folder) -> None:
        self.table.write(batch, version)

    def result(self) -> DataFrame:
        return self.table.read().drop("sent_at")
