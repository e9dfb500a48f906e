"""Labels incoming payments by joining them with their subsequent verdicts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import many_to_many_join
from paysieve.operators.measured import SizedTable, materialize
from paysieve.roles import FEATURES
from paysieve.session import run_concurrently
from paysieve.sources.daily import MAX_FRAGMENTS, DailyTable
from paysieve.sources.folders import Folder
from paysieve.streaming.job import StreamJob, deduplicate_messages


@dataclass(frozen=True)
class _JoinSide:
    """One side of the join (messages or verdicts): this batch's rows, their daily counts, and the stored history."""

    new: SizedTable
    days: dict[date, int]
    stored: DailyTable

    def store(self, version: Folder) -> None:
        self.stored.append(self.new.rows, self.days, version)


class LabelledPaymentStream(StreamJob):
    """Appends to `labelled` one row per message and verdict of the same payment, decided within `days` of sending.

    Either side may arrive first and arbitrarily late, so a stream-stream join would keep both in state indefinitely,
    with each payment in a single task. Instead, both sides are stored in daily partitions, and a batch is joined with
    itself and only the partitions it can match. A late row adds only its own window (two weeks by default) to the
    scan, not the days in between.
    """

    def __init__(
        self,
        feed: DataFrame,
        verdicts: DataFrame,
        folder: Folder,
        days: int = 14,
        max_pieces: int = MAX_FRAGMENTS,
    ):
        messages = deduplicate_messages(feed, "row_id", "sent_at", *FEATURES)
        labels = deduplicate_messages(
            verdicts.dropna(subset="fraud"),
            "row_id",
            "decided_at",
            "fraud",
            key="verdict_id",
        )
        super().__init__(messages.unionByName(labels, allowMissingColumns=True), folder)
        self._columns = {"messages": messages.columns, "verdicts": labels.columns}
        self._delays = [timedelta(days=delay) for delay in range(days + 1)]
        self._max_pieces = max_pieces

    def write(self, batch: DataFrame, version: Folder) -> None:
        incoming = materialize(batch)
        messages = self._side(incoming, "messages", "sent_at")
        verdicts = self._side(incoming, "verdicts", "decided_at")
        joined = self._pair(messages.new.rows, verdicts.new)
        if days := messages.stored.days & {
            day - delay for day in verdicts.days for delay in self._delays
        }:
            joined = joined.union(self._pair(messages.stored.read(days), verdicts.new))
        if days := verdicts.stored.days & {
            day + delay for day in messages.days for delay in self._delays
        }:
            joined = joined.union(self._pair(verdicts.stored.read(days), messages.new))
        write_tasks = [partial(side.store, version) for side in (messages, verdicts)]
        run_concurrently(
            version.spark, partial(version.write, "labelled", joined), *write_tasks
        )
        incoming.release()

    def result(self) -> DataFrame:
        return self.appended("labelled")

    def _side(self, incoming: SizedTable, name: str, time_column: str) -> _JoinSide:
        new = incoming.where(F.isnotnull(time_column)).select(*self._columns[name])
        day_counts = dict(new.rows.groupBy(F.to_date(time_column)).count().collect())
        return _JoinSide(
            new,
            day_counts,
            DailyTable(
                self.versions, name, new.rows.schema, time_column, self._max_pieces
            ),
        )

    def _pair(self, left: DataFrame, right: SizedTable) -> DataFrame:
        within_window = F.col("decided_at").between(
            F.col("sent_at"), F.col("sent_at") + F.lit(self._delays[-1])
        )
        joined = many_to_many_join(left, right, ["row_id"]).where(within_window)
        return joined.select("message_id", "verdict_id", "row_id", *FEATURES, "fraud")
