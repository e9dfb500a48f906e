"""Base class and helpers for streaming jobs that publish one version per micro-batch, exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.columns import nan_as_null
from paysieve.session import default_settings, is_local
from paysieve.sources.folders import Folder, Versions

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_state_partition_count(spark: SparkSession) -> int:
    """Return a new stream's state partition count. It cannot change later, so it is only inferred in local mode."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def deduplicate_messages(
    feed: DataFrame, *columns: str, key: str = "message_id"
) -> DataFrame:
    """Select `key` and `columns`, replace NaN with null, and deduplicate by `key`. Only the keys are kept in state.

    On a stream, `dropDuplicates` shuffles every duplicate to the task that owns its key. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a heavily redelivered message cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    messages = nan_as_null(feed.select(key, *columns))
    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """A streaming job that publishes its micro-batches to `folder` as versions 1, 2, 3 and so on.

    After a restart, Spark replays the last batch with the same ID. That batch is either already published and
    skipped, or was never visible and is rewritten. A job created on the same folder therefore resumes without losing
    or duplicating rows, even when a batch writes several tables.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: Folder):
        self._stream = stream
        self._folder = folder
        self.versions = Versions(folder / "batches")

    @abstractmethod
    def write(self, batch: DataFrame, version: Folder) -> None:
        """Write one micro-batch. If the stream is stateful, `batch` must be evaluated exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches published so far. Safe to read while the job is running."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as `processingTime="1 minute"`."""
        spark = self._stream.sparkSession
        checkpoint = self._folder / "progress"
        if self.versions.next_number() > 1 and not checkpoint.glob("offsets"):
            raise RuntimeError(
                f"{checkpoint.path} is lost, so the published batches cannot be continued."
            )
        settings = {
            **_STATE_SETTINGS,
            _SHUFFLE_PARTITIONS_KEY: str(get_state_partition_count(spark)),
        }
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._publish)
            .trigger(**trigger)
        )
        with default_settings(spark, settings):
            return writer.start(checkpointLocation=checkpoint.path)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        # If no data has ever arrived, publish an empty version 0 so that the result has a schema.
        spark = self._stream.sparkSession
        schema = self._stream.schema
        self.versions.publish_once(
            lambda version: self.write(spark.createDataFrame([], schema), version)
        )
        return self.result()

    def appended(self, name: str) -> DataFrame:
        """Return the union of table `name` across all batches."""
        return self.versions.appended(name)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        version_no = batch_id + 1
        if version_no < self.versions.next_number():
            # Spark only rebuilds the state of a replayed batch if its rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        with self.versions.publish(version_no) as version:
            self.write(batch, version)
