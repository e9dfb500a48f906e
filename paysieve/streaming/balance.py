"""Daily class counts for a feed in which corrections retract earlier counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paysieve.operators.imbalance import label_count_aggs, legit_to_fraud_ratio
from paysieve.sources.folders import Folder
from paysieve.streaming.job import StreamJob, get_state_partition_count

_COUNT_COLUMNS = ("n_legit", "n_fraud", "n_unlabelled")
# Payments in the same block share one state entry, and therefore one Python call.
_BLOCKS_PER_PARTITION = 32
# IDs that differ only in this many low bits map to the same block, so sequential new IDs rewrite few blocks.
_RUN_BITS = 10
# Messages are encoded as integer rows. Labels other than 0 and 1 use these sentinel values.
_UNLABELLED, _COUNTS_NOWHERE = 2, 3
_MESSAGE_COLUMNS = ("row_id", "sent", "message_id", "step", "label")


class ClassBalance(StreamJob):
    """Maintains daily class counts and the imbalance ratio in the `report` table.

    The streaming state tracks each payment's current day and label, and only count deltas are emitted. A batch
    therefore reads only its own messages, their state entries and the previous report.

    Payments are hashed into `n_blocks` state entries, at 40 bytes per payment, regardless of the ID distribution. The
    default scales with the number of state partitions. Both values are fixed permanently when the job first starts.
    """

    def __init__(self, feed: DataFrame, folder: Folder, n_blocks: int | None = None):
        if not folder.glob("blocks=*"):
            folder.touch(
                f"blocks={n_blocks or _BLOCKS_PER_PARTITION * get_state_partition_count(folder.spark)}"
            )
        (marker,) = folder.glob("blocks=*")
        super().__init__(
            _stream_count_deltas(feed, int(marker.rpartition("=")[2])), folder
        )

    def write(self, batch: DataFrame, version: Folder) -> None:
        counts = (
            batch.dropna(subset="step")
            .groupBy("step")
            .agg(*label_count_aggs(F.col("fraud"), F.col("change")))
        )
        if previous := self.versions.latest():
            counts = counts.union(previous.read("report").drop("ratio"))
        report = counts.groupBy("step").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        version.write(
            "report",
            report.where(F.greatest(*_COUNT_COLUMNS) > 0).withColumn(
                "ratio", legit_to_fraud_ratio()
            ),
        )

    def result(self) -> DataFrame:
        return self.versions.current().read("report")


def _stream_count_deltas(feed: DataFrame, n_blocks: int) -> DataFrame:
    """Return a stream of (step, fraud, change) deltas. Redelivered or superseded messages have no effect."""
    fraud, label = F.col("fraud"), F.col("label")
    messages = feed.select(
        F.pmod(F.xxhash64(F.shiftright("row_id", _RUN_BITS)), F.lit(n_blocks)).alias(
            "block"
        ),
        "row_id",
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)").alias(
            "sent"
        ),
        "message_id",
        F.zeroifnull("step").alias("step"),
        F.when(F.isnull("step") | ~fraud.isin(0, 1), _COUNTS_NOWHERE)
        .otherwise(fraud)
        .alias("label"),
    ).fillna({"label": _UNLABELLED})
    deltas = (
        messages.mapInArrow(_deduplicate_batches, messages.schema)
        .groupBy("block")
        .applyInPandasWithState(
            _update_block_state,
            outputStructType="step bigint, label bigint, change bigint",
            stateStructType="latest_messages binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    valid_deltas = deltas.where(label != _COUNTS_NOWHERE)
    return valid_deltas.select(
        "step", F.nullif(label, F.lit(_UNLABELLED)).alias("fraud"), "change"
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest message per payment in each Arrow batch, so hot keys do not skew the shuffle."""
    for batch in batches:
        yield batch.filter(
            _latest_message_mask(
                np.column_stack([batch[name] for name in _MESSAGE_COLUMNS])
            )
        )


def _update_block_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert new messages into a block's state, emitting -1 for each superseded message and +1 for each new latest."""
    previous = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_MESSAGE_COLUMNS)
    )
    new_chunks = [
        np.column_stack([pdf[name].to_numpy() for name in _MESSAGE_COLUMNS])
        for pdf in arrivals
    ]
    messages = np.concatenate([previous, *new_chunks], dtype="<i8")
    is_latest = _latest_message_mask(messages)
    state.update((bytearray(messages[is_latest].tobytes()),))
    delta = is_latest.astype(np.int64) - (np.arange(len(messages)) < len(previous))
    yield pd.DataFrame(
        np.column_stack([messages[:, -2:], delta])[delta != 0],
        columns=["step", "label", "change"],
    )


def _latest_message_mask(messages: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the latest message per payment, ordered by send time and then message ID."""
    row_id, sent_at, message_id = messages.T[:3]
    order = np.lexsort([message_id, sent_at, row_id])
    is_latest = np.ones(len(messages), bool)
    is_latest[order[:-1]] = row_id[order[:-1]] != row_id[order[1:]]
    return is_latest
