"""Incremental ingestion of CSV files as they arrive in a folder.

Spark's file source lists the whole directory tree on the driver for every batch, tracks every path there, and skips
some file names. The stream here therefore serves only as a timer. On each trigger the executors list the tree and join
it with a stored manifest, so only new files are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.columns import integer_divide
from paysieve.operators.measured import SizedTable, materialize
from paysieve.operators.running import add_running_total
from paysieve.sources.delivery import open_files
from paysieve.sources.dialect import DEFAULT_DIALECT, Dialect
from paysieve.sources.folders import Folder, ScratchFolder, Versions, scratch_scope
from paysieve.sources.listing import LISTING_SCHEMA, list_files
from paysieve.sources.manifest import Manifest
from paysieve.sources.payment_csv import validate_lines, get_valid_rows
from paysieve.sources.staging import write_validated_lines
from paysieve.sources.tables import BATCH_BYTES, create_small_df

# Maximum number of files per batch when processing a backlog. Their paths are held in driver memory.
BATCH_FILES = 10_000

_COUNTER_SCHEMA = "last_row_id bigint"


class CsvIngest:
    """Stages each CSV file under `source`, recursively, exactly once. Files must appear atomically, e.g. by a rename.

    Each batch publishes one version containing its typed `lines`, its `rejected` lines, a `ledger` with one row per
    file that has data, and its manifest part. A file is thus marked as ingested if and only if its rows are visible,
    even after an interruption. Row IDs continue across batches, and a trigger with no new files publishes nothing.
    """

    def __init__(self, source: str, folder: Folder, dialect: Dialect = DEFAULT_DIALECT):
        self._spark = folder.spark
        self._source = source
        self._dialect = dialect
        self.versions = Versions(folder / "batches")

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as `processingTime="1 minute"`."""
        manifest = Manifest.of(self.versions)

        def stage_new_files(*_) -> None:
            nonlocal manifest
            with scratch_scope():
                backlog = self._backlog(manifest)
                for batch_no in range(backlog.totals["n_batches"] or 0):
                    with scratch_scope(), self.versions.publish(
                        manifest.n_batches + 1
                    ) as version:
                        files = backlog.rows.where(F.col("batch") == batch_no).select(
                            "file_path", "file_size"
                        )
                        self._stage(files, _read_last_row_id(manifest), version)
                        updated_manifest = manifest.with_batch(files, version)
                    manifest = updated_manifest

        # Progress is tracked in the published versions, so the timer stream uses a fresh checkpoint on every start.
        timer = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        writer = timer.writeStream.foreachBatch(stage_new_files).trigger(**trigger)
        return writer.start(checkpointLocation=ScratchFolder.create(self._spark).path)

    def catch_up(self) -> DataFrame:
        """Stage all available files, stop, and return the ledger."""
        self.start(availableNow=True).awaitTermination()
        # If no file has ever arrived, publish an empty version 0 so that the tables have a schema.
        empty_listing = create_small_df(self._spark, [], LISTING_SCHEMA)
        self.versions.publish_once(
            lambda version: self._stage(empty_listing, 0, version)
        )
        return self.result()

    def result(self) -> DataFrame:
        """Return the ledger of all files staged so far. Safe to read while the job is running."""
        return self.appended("ledger")

    def payments(self) -> DataFrame:
        """Return all payments staged so far."""
        return get_valid_rows(self.appended("lines"))

    def appended(self, name: str) -> DataFrame:
        """Return the union of table `name` across all batches."""
        return self.versions.appended(name)

    def _backlog(self, manifest: Manifest) -> SizedTable:
        """Return new files with their `batch` number. Files are weighted by size, with a floor to cap files per batch."""
        dialect = self._dialect
        listing = list_files(
            self._spark,
            self._source,
            lambda path: dialect.is_plain(path) or dialect.is_packed(path),
        )
        new_files = materialize(manifest.newcomers(listing.rows))
        weight = F.least(
            F.greatest("file_size", F.lit(-(-BATCH_BYTES // BATCH_FILES))),
            F.lit(BATCH_BYTES),
        )
        totals = add_running_total(
            new_files.rows,
            "so_far",
            weight,
            by=[],
            order=["file_path"],
            n_rows=new_files.n_rows,
        )
        batched = totals.withColumn(
            "batch", integer_divide(F.col("so_far") - weight, F.lit(BATCH_BYTES))
        )
        return materialize(batched, n_batches=F.max("batch") + 1)

    def _stage(self, files: DataFrame, last_row_id: int, version: Folder) -> None:
        with open_files(
            self._spark, self._source, dict(files.collect()), self._dialect
        ) as delivery:
            validated = validate_lines(delivery).withColumn(
                "row_id", F.col("row_id") + last_row_id
            )
            lines = write_validated_lines(validated, delivery, version)
        is_staged = F.isnull("reason")
        ledger = lines.groupBy("file_path").agg(
            F.count_if(is_staged).alias("n_staged"),
            F.count_if(~is_staged).alias("n_rejected"),
            F.count_if(is_staged & (F.col("fraud") == 1)).alias("n_fraud"),
            F.count_if(is_staged & F.isnull("fraud")).alias("n_unlabelled"),
        )
        last_row_id += delivery.files.totals["n_lines"] or 0
        version.write_all(
            ledger=ledger,
            counter=create_small_df(self._spark, [(last_row_id,)], _COUNTER_SCHEMA),
        )


def _read_last_row_id(manifest: Manifest) -> int:
    return (
        manifest.parts[manifest.n_batches].read("counter", _COUNTER_SCHEMA).first()[0]
        if manifest.parts
        else 0
    )
